"""Checkpointing with shuffle file cleanup to free disk space."""

from pyspark.sql import DataFrame

from loanrisk.workspace import checkpoint


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and remove its upstream shuffle files.

    The files are never read again, but would otherwise stay on disk until garbage collection.
    """
    checkpointed = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
