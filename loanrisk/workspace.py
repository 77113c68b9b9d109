"""Manage the shared folder used for checkpoints and as the default location for job output."""

import logging
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and ensure it is Spark's checkpoint directory.

    It must be configured on a cluster. Only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if f"{urlparse(configured_dir).path.rstrip('/')}/" not in (
                current_dir or ""
            ):
                sc.setCheckpointDir(configured_dir)
            return configured_dir
        if current_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanrisk-"))
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/loanrisk-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given; otherwise log a warning and return a scratch folder."""
    if not out_dir:
        out_dir = scratch_folder(spark)
        _log.warning(
            "Writing to the scratch folder %s; name an out_dir to keep the results",
            out_dir,
        )
    return out_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
