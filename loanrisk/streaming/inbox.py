"""The landing folder for deliveries, and helpers for starting the streams that read it."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanrisk.schema import TAPE_SCHEMA
from loanrisk.session import changed_settings
from loanrisk.sources import files, inputs, tape_files
from loanrisk.sources.growing_files import FileCheckpoint, read_new_lines

MAX_BATCH_BYTES = 16 * 2**30

# Split even a smaller backlog into a few batches, so an interruption loses only part of the work.
BACKLOG_BATCHES = 3

# Seconds a CSV file must stay unmodified before an unterminated last record is read as is.
WHOLE_AFTER_SETTING = "spark.loanrisk.tape.wholeAfterSeconds"
DEFAULT_WHOLE_AFTER = 3600

# Keep state on disk and checkpoint only each batch's changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A Parquet file source with the tape schema and a per-batch byte limit."""

    path: str
    bytes_per_batch: int = MAX_BATCH_BYTES

    @classmethod
    def of_tape(cls, spark: SparkSession, data_dir: str, folder: str) -> "Inbox":
        """Create the inbox through which the stream in ``folder`` reads the tape in ``data_dir``.

        A folder of Parquet files is read in place, regardless of file count. Spark cannot stream a
        single file, or CSV files that grow and have differing headers. For those sources, rows
        added since the last call are first staged in ``folder``. This method can be called again
        while the stream is running, and the stream will pick up the newly staged rows.
        """
        path = inputs.table_path(data_dir, "loan_tape")
        staging_area = _StagingArea(spark, f"{folder}/inbox")
        if inputs.is_csv(spark, data_dir, "loan_tape"):
            _check_source_format(spark, folder, "CSV files")
            path = staging_area.catch_up_on_csv(
                inputs.table_path(data_dir, "loan_tape", "csv")
            )
        elif files.is_folder(spark, path):
            _check_source_format(spark, folder, "a folder of Parquet files")
        else:
            _check_source_format(spark, folder, "one Parquet file")
            path = staging_area.catch_up_on_parquet(path)
        return cls(path, batch_bytes(files.list_files(spark, path)))

    def arrived(self, spark: SparkSession) -> DataFrame:
        """Read the inbox's current rows as a batch DataFrame."""
        return spark.read.schema(TAPE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the inbox as a streaming DataFrame."""
        reader = spark.readStream.schema(TAPE_SCHEMA).options(
            **source_options(self.bytes_per_batch)
        )
        return reader.parquet(self.path)


def batch_bytes(backlog: Sequence[files.FileInfo]) -> int:
    """Return a size that splits the backlog into a few batches, capped at ``MAX_BATCH_BYTES``."""
    target_bytes = math.ceil(sum(file.size for file in backlog) / BACKLOG_BATCHES)
    return min(target_bytes, MAX_BATCH_BYTES) or MAX_BATCH_BYTES


def source_options(bytes_per_batch: int) -> dict[str, object]:
    """Return the options for a streaming file source.

    ``maxFileAge`` is raised because by default Spark skips files a week older than the newest one.
    """
    return {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in ``folder``.

    With a trigger interval such as '5 minutes' the query keeps running. Without one, it processes
    the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_stateful_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Like ``start``, but for a query that keeps state for every loan.

    That state outgrows the heap, so RocksDB is used unless the session configures a state store.
    The query copies the settings on startup, and the session's configuration is then restored.
    """
    defaults = _LARGE_STATE_SETTINGS.items()
    with changed_settings(
        spark, {key: spark.conf.get(key, value) for key, value in defaults}
    ):
        return start(writer, folder, every)


def run_stream(
    start_query: Callable[[str | None], StreamingQuery],
    poll_source: Callable[[], object],
    interval_seconds: int | None,
) -> None:
    """Call ``start_query`` with a trigger interval and block until the query terminates.

    Without ``interval_seconds`` the query stops once it has caught up. Otherwise it keeps running,
    and ``poll_source`` is called at that interval to handle changes to known files, which a file
    source never detects. If ``poll_source`` raises, the query is stopped.
    """
    query = start_query(f"{interval_seconds} seconds" if interval_seconds else None)
    try:
        while interval_seconds and not query.awaitTermination(interval_seconds):
            poll_source()
        query.awaitTermination()
    finally:
        query.stop()


def stream_id(spark: SparkSession, folder: str) -> str:
    """Return a started query's id, which is stable across restarts.

    Combined with a batch id, it uniquely identifies a batch.
    """
    return json.loads(files.read_text(spark, f"{folder}/checkpoint/metadata"))["id"]


def _check_source_format(spark: SparkSession, folder: str, source_format: str) -> None:
    """Record the source format on first use and raise if it later changes.

    A checkpoint tracks files by path, so it cannot tell which data is new in a different source.
    """
    path = f"{folder}/tape_form.txt"
    if not files.exists(spark, path):
        files.write_text(spark, path, source_format)
    elif (previous_format := files.read_text(spark, path)) != source_format:
        raise ValueError(
            f"The stream in {folder} follows {previous_format}, but the tape is now {source_format}"
        )


class _StagingArea:
    """Stages new rows as numbered copies and tracks source progress in a manifest.

    Each copy is written to a draft folder, recorded in the manifest, and only then published to
    the path that streams read. A copy that is rewritten after an interruption has therefore never
    been visible, even to a running stream.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = f"{folder}/_staged.json"
        self._copies, self._marks = 0, {}
        if files.exists(spark, self._ledger):
            manifest = json.loads(files.read_text(spark, self._ledger))
            self._copies = manifest["copies"]
            self._marks = manifest["marks"]
            self._show_last_copy()

    def catch_up_on_csv(self, path: str) -> str:
        """Stage newly appended CSV lines and return a glob matching all staged copies."""
        idle_seconds = float(
            self._spark.conf.get(WHOLE_AFTER_SETTING, str(DEFAULT_WHOLE_AFTER))
        )
        new_lines = read_new_lines(
            self._spark,
            path,
            self._marks,
            multiline=tape_files.is_multiline(self._spark, "loan_tape"),
            whole_after=timedelta(seconds=idle_seconds),
        )
        if new_lines:
            bytes_before = sum(
                FileCheckpoint(*checkpoint).bytes for checkpoint in self._marks.values()
            )
            bytes_after = sum(
                checkpoint.bytes for checkpoint in new_lines.marks.values()
            )
            tape_df = new_lines.as_tape(f"{self._folder}/report-{self._copies}")
            self._copy(tape_df, bytes_after - bytes_before, new_lines.marks)
        elif not self._copies:
            raise FileNotFoundError(f"No loan files at {path}")
        return f"{self._folder}/copy-*"

    def catch_up_on_parquet(self, path: str) -> str:
        """Stage a Parquet file's new rows and return a glob matching all staged copies."""
        (file,) = files.list_files(self._spark, path)
        if (checkpoints := {file.name: [file.size, file.modified]}) != self._marks:
            reader = self._spark.read.schema(TAPE_SCHEMA)
            staged_df = reader.parquet(
                *(f"{self._folder}/copy-{n}" for n in range(self._copies))
            )
            new_df = reader.parquet(file.pattern).join(
                staged_df.select("row_no"), "row_no", "left_anti"
            )
            self._copy(new_df, file.size, checkpoints)
        return f"{self._folder}/copy-*"

    def _copy(self, df: DataFrame, size_bytes: int, checkpoints: dict) -> None:
        repartitioned_df = df.repartition(BACKLOG_BATCHES + size_bytes // 2**27)
        repartitioned_df.write.parquet(
            f"{self._folder}/draft-{self._copies}", mode="overwrite"
        )
        self._copies, self._marks = self._copies + 1, checkpoints
        manifest_json = json.dumps({"copies": self._copies, "marks": checkpoints})
        files.write_text(self._spark, self._ledger, manifest_json)
        self._show_last_copy()

    def _show_last_copy(self) -> None:
        draft_path, published_path = (
            f"{self._folder}/{prefix}-{self._copies - 1}"
            for prefix in ("draft", "copy")
        )
        if files.exists(self._spark, draft_path):
            files.hand_over(self._spark, draft_path, published_path)
