"""Loan ingestion plans: census preparation, tape cleaning, loading and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanrisk.jobs import compaction, loading, scripts
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators import census, cleaning, deliveries, exploration, tape_lines
from loanrisk.operators.partitioning import cached, spread
from loanrisk.operators.small_tables import materialize
from loanrisk.schema import LOAN_COLUMNS, LOAN_TABLE, TAPE_FIELDS
from loanrisk.sources import tape_files
from loanrisk.sources.database import Database
from loanrisk.sources.inputs import (
    read_census,
    read_checked_lines,
    read_loans,
    read_tape,
    read_tape_headers,
    table_path,
)

MERGE_SUMMARY_COLUMNS = (
    "id",
    "change_type",
    "member_id",
    "grade",
    "loan_status",
    "issue_d",
    "funded_amnt",
    "total_pymnt",
    "last_pymnt_d",
    "zip_code",
    "median_income_2024",
)

_BOOK_SUMMARY_SQL_TEMPLATE = """
    SELECT
        {column} AS segment,
        count(*) AS total_loans,
        100D * count(*) / sum(count(*)) OVER () AS pct_of_portfolio,
        sum(loan_amnt) AS total_loan_amount,
        avg(loan_amnt) AS avg_loan_amount
    FROM loans_master
    GROUP BY {column};
"""
BOOK_BY_GRADE_AND_STATUS_SQL = _BOOK_SUMMARY_SQL_TEMPLATE.format(
    column="grade"
) + _BOOK_SUMMARY_SQL_TEMPLATE.format(column="loan_status")


def census_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of yearly income and housing cost per ZIP area, preserving missing values."""
    return census.census_panel(read_census(spark, data_dir))


def prepare_census_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest income, housing cost and income growth for each ZIP area."""
    return loading.prepare_census(
        read_census(spark, data_dir), Outputs.at(spark, out_dir)
    )


def census_by_zip3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the census features by three-digit ZIP prefix, the join key to loans."""
    return census.census_by_zip3(census.census_features(read_census(spark, data_dir)))


def census_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and quartiles of income growth to help detect misparsed census files."""
    features_df = census.census_features(read_census(spark, data_dir))
    with cached(features_df):
        return materialize(census.census_growth_summary(features_df))


def read_tape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines of raw loan files into fields and flag malformed lines.

    See ``rejected_tape_lines`` for rejection reasons and ``tape_file_columns`` for each file's
    header columns.
    """
    return tape_lines.records(read_checked_lines(spark, data_dir))


def read_multiline_tape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Read one CSV tape with multiline quoted fields, adding record and line numbers.

    Reads ``csv_path`` (default: ``loan_tape.csv`` in ``data_dir``) in parallel. Malformed records
    keep their record numbers, but are excluded from the result and written to ``load/``.
    """
    path = csv_path or table_path(data_dir, "loan_tape", "csv")
    loan_files = tape_files.list_loan_files(spark, path)
    fields = ("borrower_note", *TAPE_FIELDS)
    if len(loan_files) > 1:
        raise ValueError(f"{path} holds {len(loan_files)} files; name one of them")
    checked_df = tape_files.read_checked_lines(
        spark, loan_files, multiline=True, fields=fields
    )
    valid_df = tape_files.accepted(
        checked_df, Outputs.at(spark, out_dir).folder("load")
    )
    return valid_df.select(
        "record_no", col("line_no").alias("first_line"), "last_line", *fields
    )


def tape_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw loan file's columns and whether the load uses them."""
    return tape_lines.file_columns(read_tape_headers(spark, data_dir))


def rejected_tape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed lines in raw loan files with rejection reasons to report to the sender."""
    rejected_df = tape_lines.rejected_lines(read_checked_lines(spark, data_dir))
    return rejected_df.select("file_id", "line_no", "fault", "line_text")


def approx_tape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: missing values, maximum length and approximate distinct count."""
    return exploration.approx_tape_profile(read_tape(spark, data_dir))


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw job titles to show what the normalization keywords must cover."""
    return exploration.top_job_titles(read_tape(spark, data_dir))


def normalize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized job title for each tape row."""
    return cleaning.with_standard_titles(
        read_tape(spark, data_dir).select("row_no", "emp_title")
    )


def parse_tape_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter the tape to loan rows and cast their fields, setting unparseable values to null.

    The dropped row count is logged as a warning and written to ``load/dropped_rows.json``.
    """
    return loading.store_parsed_tape(
        read_tape(spark, data_dir), Outputs.at(spark, out_dir)
    )


def tape_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the load would null out or impute each column, and with which median."""
    parsed_df = cleaning.with_standard_titles(
        cleaning.parse_tape(spread(read_tape(spark, data_dir)))
    )
    with cached(parsed_df):
        return materialize(cleaning.column_profile(parsed_df))


def load_loans_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trial_rows: int | None = None,
) -> DataFrame:
    """Run a full load of the loan table from the raw tape and census files.

    Set ``trial_rows`` to load only the first N tape rows when testing a new sender's files.
    """
    tape_df, census_by_year, out = _prepare_delivery(spark, data_dir, out_dir)
    tape_df = (
        tape_df if trial_rows is None else tape_df.orderBy("row_no").limit(trial_rows)
    )
    return loading.load_loans(tape_df, census_by_year, out)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan table's row count and five sample loans as a sanity check."""
    return deliveries.load_audit(read_loans(spark, data_dir))


def append_tape_to_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append the tape to the stored loan table and count rows per issue year."""
    tape_df, census_by_year, out = _prepare_delivery(spark, data_dir, out_dir)
    loading.init_loan_table(data_dir, out)
    return loading.append_delivery(tape_df, census_by_year, out)


def merge_tape_into_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the tape into the stored loan table by loan id and return the changes."""
    tape_df, census_by_year, out = _prepare_delivery(spark, data_dir, out_dir)
    loading.init_loan_table(data_dir, out)
    return loading.merge_delivery(tape_df, census_by_year, out).select(
        *MERGE_SUMMARY_COLUMNS
    )


def compact_loans_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the stored loan table's small files and audit each issue year partition."""
    out = Outputs.at(spark, out_dir)
    loading.init_loan_table(data_dir, out)
    return compaction.compact_and_audit(out.loans())


def run_sql_on_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script: str = BOOK_BY_GRADE_AND_STATUS_SQL,
) -> DataFrame:
    """Run a SQL script on the stored loan table before and after the tape is merged into it.

    Results are unioned by column name and tagged with ``stage`` and ``statement_no``. 'before'
    always uses the loans in ``data_dir``, even if an earlier run has changed the stored table.
    """
    tape_df, census_by_year, out = _prepare_delivery(spark, data_dir, out_dir)
    baseline = (
        Outputs(spark, out.folder("sql")).loans()
        if out.loans().exists()
        else out.loans()
    )
    baseline.replace(read_loans(spark, data_dir).select(*LOAN_COLUMNS))
    before = scripts.run_script(script, out, "before", baseline)
    loading.merge_delivery(tape_df, census_by_year, out)
    return scripts.union_results(
        {"before": before, "after": scripts.run_script(script, out, "after")}
    )


def database_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the book into the database of ``spark.loanrisk.jdbc.url`` and read it from there.

    A local session without that setting uses a database embedded in its own process.
    """
    loans_df = read_loans(spark, data_dir).select(*LOAN_COLUMNS)
    database = Database.from_settings(spark) or Database.embedded(
        spark, Outputs.at(spark, out_dir).folder("database")
    )
    database.publish(loans_df, LOAN_TABLE)
    return database.read(spark, LOAN_TABLE)


def _prepare_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, loading.Census, Outputs]:
    """Return the tape, yearly census data and outputs, recording malformed lines in ``load/``."""
    census_by_year = read_census(spark, data_dir)
    out = Outputs.at(spark, out_dir)
    return read_tape(spark, data_dir, out.folder("load")), census_by_year, out
