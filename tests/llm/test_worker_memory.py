"""Test that a Python worker returns memory freed by its last batch to the OS."""

import numpy as np
import psutil

from loanrisk.llm.batches import release_memory


def test_release_memory_trims_fragmented_c_heap():
    arrays = [np.ones(8_000) for _ in range(2_000)]
    live_arrays = arrays[::50]
    del arrays
    rss_before = psutil.Process().memory_info().rss
    release_memory()
    assert (
        psutil.Process().memory_info().rss < rss_before - 80e6 and live_arrays[-1].all()
    )
