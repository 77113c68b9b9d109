"""Incrementally load the loan table from CSV files that senders are still appending to.

Spark's file source tracks files by name and never rereads them. Here each run reads the newly
appended lines, then stores the rows and the file checkpoints in a single table commit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from loanrisk.jobs.compaction import compact_if_needed
from loanrisk.operators import cleaning
from loanrisk.operators.small_tables import literal_table, prepare_lookup
from loanrisk.operators.tape_lines import file_columns
from loanrisk.schema import LOAN_COLUMNS, LOAN_SCHEMA
from loanrisk.sources import tape_files
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.growing_files import read_new_lines
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming.inbox import start

# Lineage columns that identify the source of each stored row.
SOURCE_METADATA_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "line_no": "bigint",
    "run_no": "int",
}


@dataclass(frozen=True)
class TapeTailer:
    """Tails the files in ``csv_dir``, with fixed fill rules and enrichment from ``census_by_zip3``.

    Each run's rejected and pending lines are reported in ``folder``. Tailers that load different
    folders into the same table each need a unique ``name``.
    """

    csv_dir: str
    rules: cleaning.FillRules
    prefixes: DataFrame
    table: StoredTable
    folder: str
    name: str = "growing_tapes"

    def run(self) -> int:
        """Append the loans from lines completed since the last run and return their count.

        Runs that find a modified file are numbered from 1; other runs are no-ops. If a file's
        already loaded content has changed, ``RewrittenFileError`` is raised before any write.
        """
        spark = self.table.spark
        progress = self.table.progress().get(self.name, {"runs": 0, "marks": {}})
        multiline = tape_files.is_multiline(spark, "tape_lines")
        new_lines = read_new_lines(
            spark, self.csv_dir, progress["marks"], multiline=multiline
        )
        if new_lines is None:
            return 0
        run_no = progress["runs"] + 1
        tape_df = new_lines.as_tape(f"{self.folder}/run={run_no}").selectExpr(
            "*", f"{run_no} AS run_no"
        )
        previous_count = self._stored_rows()
        new_count = tape_df.filter(cleaning.is_loan_row()).count()
        self.table.append(
            self._cleaned(tape_df, new_lines.headers),
            f"{self.name}-{run_no}",
            notes=list(SOURCE_METADATA_TYPES),
            progress={self.name: {"runs": run_no, "marks": new_lines.marks}},
        )
        compact_if_needed(self.table)
        if (stored_count := self._stored_rows()) != previous_count + new_count:
            raise RuntimeError(
                f"Run {run_no} left {stored_count} stored rows instead of {previous_count + new_count}"
            )
        register_loan_table(self.table)
        return new_count

    def start(self, every: str) -> StreamingQuery:
        """Run at an interval such as '5 minutes', until the stream is stopped or a run fails."""
        trigger_df = self.table.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return start(
            trigger_df.writeStream.foreachBatch(lambda *_: self.run()),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Read the table with leading lineage columns, which are null for rows loaded another way."""
        metadata_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in SOURCE_METADATA_TYPES.items()
        )
        empty_df = literal_table(
            self.table.spark, [], f"{metadata_schema}, {LOAN_SCHEMA}"
        )
        if not self.table.exists():
            return empty_df
        if self.name not in self.table.progress():
            return empty_df.unionByName(self.table.read(), allowMissingColumns=True)
        return self.table.read(*SOURCE_METADATA_TYPES).select(
            *SOURCE_METADATA_TYPES, *LOAN_COLUMNS
        )

    def _cleaned(self, tape_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Parse the tape, fill missing values and add census data.

        An empty ZIP field is filled like any other text field. Rows from a file with no ZIP column
        get ``NO_ZIP_PREFIX``.
        """
        parsed_df = cleaning.with_standard_titles(
            cleaning.parse_tape(tape_df, list(SOURCE_METADATA_TYPES))
        )
        zip_columns_df = file_columns(headers_df).filter(
            "is_loaded AND column_name = 'zip_code'"
        )
        zip_prefix = when(col("is_loaded"), col("zip_code")).otherwise(
            cleaning.NO_ZIP_PREFIX
        )
        filled_df = self.rules.apply(parsed_df).join(
            prepare_lookup(zip_columns_df), "file_id", "left"
        )
        loans_df = filled_df.withColumn("zip_code", zip_prefix).select(
            parsed_df.columns
        )
        return cleaning.with_census(loans_df, self.prefixes)

    def _stored_rows(self) -> int:
        return self.table.read().count() if self.table.exists() else 0
