"""Compute Hilbert curve indices using the algorithm from Skilling (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index. A row has ``bits`` bits per axis, at most 63 in total.

    Cells with consecutive keys are adjacent along one axis.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= low_mask * is_set | swap_mask
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the key's Gray code.
    keys, bit = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            bit ^= (axis >> level) & 1
            keys = keys << 1 | bit
    return keys
