"""Stream raw CSV deliveries into the loan table, loading each file once and independently."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanrisk.jobs.compaction import compact_if_needed
from loanrisk.operators import cleaning
from loanrisk.operators.partitioning import cached
from loanrisk.sources import files, tape_files
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.growing_files import RewrittenFileError
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming.inbox import batch_bytes, source_options, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_loading(
    csv_dir: str,
    prefixes: DataFrame,
    table: StoredTable,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that enriches new loans from ``census_by_zip3`` and appends them to the table.

    The stream only discovers new files; each micro-batch then reads them in parallel blocks. File
    names are committed together with their rows, so replaying a batch is idempotent. Rejected lines
    are reported per batch under ``folder``.

    Files must be complete on arrival, and the stream fails to start if a loaded file has changed
    size. Use ``growing_tapes`` for files that are appended to.
    """
    spark = table.spark
    backlog = unchanged_files(csv_dir, table)
    root = files.qualify_path(spark, csv_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed = table.deliveries()
        batch_files = {
            _delivery_id(file, root): file for file in files.collect_file_info(batch_df)
        }
        if new_files := {
            name: file for name, file in batch_files.items() if name not in committed
        }:
            validated_df = tape_files.read_checked_lines(
                spark, list(new_files.values())
            )
            tape_df = tape_files.as_tape(validated_df, f"{folder}/batch={batch_id}")
            parsed_df = cleaning.with_standard_titles(
                cleaning.parse_tape(tape_df, ["file_id"])
            )
            with cached(parsed_df):
                loans_df = cleaning.with_census(
                    cleaning.impute_by_group(parsed_df, "file_id"), prefixes
                )
                table.append(loans_df.drop("file_id"), *new_files)
            compact_if_needed(table)
        register_loan_table(table)

    options = source_options(batch_bytes(backlog))
    file_stream = spark.readStream.load(
        csv_dir, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    writer = file_stream.selectExpr(*files.FILE_FIELDS).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, folder, every)


def unchanged_files(csv_dir: str, table: StoredTable) -> list[files.FileInfo]:
    """List the files in ``csv_dir``. Raise ``RewrittenFileError`` if a loaded file changed size."""
    root = files.qualify_path(table.spark, csv_dir)
    csv_files = files.list_files(table.spark, csv_dir)
    ids_by_path = {
        delivery_id.rpartition(":")[0]: delivery_id
        for delivery_id in table.deliveries()
    }
    for file in csv_files:
        delivery_id = _delivery_id(file, root)
        if ids_by_path.get(delivery_id.rpartition(":")[0], delivery_id) != delivery_id:
            raise RewrittenFileError(file.path)
    return csv_files


def _delivery_id(file: files.FileInfo, root: str) -> str:
    return f"file:{file.path.removeprefix(root)}:{file.size}"
