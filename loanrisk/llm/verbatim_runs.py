"""Exact-match stage of the passage search: match runs of words (n-grams) by hash.

Seed chains point to the first document containing each seed, which may not contain the rest of the
passage. However, two documents can share a run only if they share all of its seeds. Only those
candidate runs are hashed, and only the ones not already attributed to a source by an alignment are
shuffled. A passage repeated in a million documents therefore has its runs shuffled roughly once,
from the first document.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    dense_rank,
    inline,
    lit,
    struct,
)

from loanrisk.llm.batches import concat_ranges
from loanrisk.llm.checkpoints import settle
from loanrisk.llm.skew import salted_join
from loanrisk.llm.words import Words, hash_spans
from loanrisk.operators.small_tables import prepare_lookup

# Parallel arrays describing one document's runs: hash, word position, and span in code points.
RUN_FIELDS = "run array<bigint>, place array<int>, start array<int>, end array<int>"

_MARKED_RUN_PATTERN = re.compile(b"\1+")


class RunStarts:
    """Candidate start positions in one document for runs shared with another document."""

    def __init__(
        self, seed_ranges: Iterable[tuple[int, int]], window: int, run_windows: int
    ) -> None:
        """``seed_ranges`` holds the inclusive position ranges that may contain shared seeds."""
        self._marks = bytearray()
        for first, last in sorted(seed_ranges):
            self._fill(max(first - window + 1, 0), last + 1, b"\1")
        for start, end in self.left():
            self._fill(max(start, end - run_windows + 1), end, b"\0")

    def take(self, low: int, high: int) -> list[tuple[int, int]]:
        """Remove and return the candidate ranges within ``[low, high)``, relative to ``low``."""
        marks = self._marks[low : max(low, high)]
        self._fill(low, low + len(marks), b"\0")
        return [match.span() for match in _MARKED_RUN_PATTERN.finditer(marks)]

    def left(self) -> list[tuple[int, int]]:
        """Return the candidate ranges not yet consumed by ``take``."""
        return [match.span() for match in _MARKED_RUN_PATTERN.finditer(self._marks)]

    def _fill(self, start: int, end: int, mark: bytes) -> None:
        self._marks += bytes(max(end - len(self._marks), 0))
        self._marks[start:end] = mark * (end - start)


class Runs:
    """Hashed runs of ``size`` words starting in the given position ranges of the given texts."""

    def __init__(
        self,
        words: Words,
        size: int,
        rows: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> None:
        counts = np.maximum(
            np.minimum(high, np.diff(words.bounds)[rows] - size + 1) - low, 0
        )
        self.rows = np.repeat(rows, counts)
        self.places = concat_ranges(low, counts)
        self.first_words = words.bounds[self.rows] + self.places
        self.hashes = hash_spans(
            words.hashes, self.first_words, self.first_words + size
        )

    def occur_in(self, other: "Runs") -> np.ndarray:
        """Return a mask of the runs that also occur in the same row of ``other``."""
        keys, other_keys = (
            runs.hashes + runs.rows.astype(np.uint64) for runs in (self, other)
        )
        return pc.is_in(pa.array(keys), pa.array(other_keys)).to_numpy(
            zero_copy_only=False
        )


def find_verbatim_passages(doc_runs: DataFrame, size: int) -> DataFrame:
    """Match each run to the first document containing it, and merge runs consecutive in both.

    ``doc_runs`` must contain ``doc_id`` and the ``RUN_FIELDS`` columns. It is scanned twice.
    """
    runs = doc_runs.select("doc_id", inline(arrays_zip("run", "place", "start", "end")))
    duplicate_runs = settle(
        runs.groupBy("run")
        .agg(
            F.min(struct("doc_id", "place", "start", "end")).alias("source"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("count"),
        )
        .filter("source.doc_id < last_doc_id")
    )
    matches = (
        salted_join(runs, prepare_lookup(duplicate_runs), "run", counts=duplicate_runs)
        .filter("source.doc_id < doc_id")
        .selectExpr(
            "*", "source.doc_id AS source_doc_id", "place - source.place AS shift"
        )
    )
    diagonal = "doc_id", "source_doc_id", "shift"
    island_id = col("place") - dense_rank().over(
        Window.partitionBy(*diagonal).orderBy("place")
    )
    return (
        matches.withColumn("piece", island_id)
        .groupBy(*diagonal, "piece")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source.start").alias("source_start"),
            F.max("source.end").alias("source_end"),
            (F.max("place") - F.min("place") + size).alias("n_words"),
            lit(0).alias("n_edits"),
        )
        .drop("shift", "piece")
    )
