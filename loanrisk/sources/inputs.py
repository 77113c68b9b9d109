"""Readers for the input tables in a data directory.

Each table is a file or directory named ``<table>.parquet``. The raw inputs (the loan tape and the
yearly census data) may instead be CSV with a header, named ``<table>.csv``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import tape_lines
from loanrisk.schema import CENSUS_YEARS, LOAN_TABLE
from loanrisk.sources import files, tape_files
from loanrisk.sources.stored_table import loan_table


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.{extension}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book, one row per loan, preferring the stored loan table if it exists."""
    table = loan_table(spark, data_dir)
    return table.read() if table.exists() else read_table(spark, data_dir, LOAN_TABLE)


def read_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book with a ``pd_score`` and a ``recovery_score`` for each loan."""
    return read_table(spark, data_dir, "scored_loans")


def read_factor_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read equally likely economic scenarios: ``scenario_id`` and a standard normal ``factor``."""
    return read_table(spark, data_dir, "factor_scenarios")


def read_stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst-defined stress multipliers: ``scenario``, ``pd_shock`` and ``lgd_shock``."""
    return read_table(spark, data_dir, "stress_scenarios")


def read_census(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Read the raw census data for each year, with all columns as strings."""

    def read_year(name: str) -> DataFrame:
        if not is_csv(spark, data_dir, name):
            return read_table(spark, data_dir, name)
        return spark.read.csv(
            table_path(data_dir, name, "csv"), header=True, escape='"'
        )

    return {year: read_year(f"census_{year}") for year in CENSUS_YEARS}


def read_checked_lines(
    spark: SparkSession, data_dir: str, name: str = "tape_lines"
) -> DataFrame:
    """Read and validate loan file lines, from CSV or from a Parquet table of raw lines."""
    if is_csv(spark, data_dir, name):
        csv_files = tape_files.list_loan_files(spark, table_path(data_dir, name, "csv"))
        return tape_files.read_checked_lines(
            spark, csv_files, tape_files.is_multiline(spark, name)
        )
    return tape_lines.validate_lines(read_table(spark, data_dir, name))


def read_tape_headers(
    spark: SparkSession, data_dir: str, name: str = "tape_lines"
) -> DataFrame:
    """Read the header line of each loan file."""
    if is_csv(spark, data_dir, name):
        csv_files = tape_files.list_loan_files(spark, table_path(data_dir, name, "csv"))
        return tape_files.read_headers(spark, csv_files)
    return tape_lines.headers(read_table(spark, data_dir, name))


def read_tape(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Read the deliveries awaiting ingestion, split into string fields but not cleaned.

    For CSV input, malformed lines are written to ``report_dir`` if it is given.
    """
    if is_csv(spark, data_dir, "loan_tape"):
        return tape_files.as_tape(
            read_checked_lines(spark, data_dir, "loan_tape"), report_dir
        )
    return read_table(spark, data_dir, "loan_tape")


def is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a raw input is CSV rather than Parquet. Raise if neither exists."""
    if files.exists(spark, table_path(data_dir, name)):
        return False
    if files.exists(spark, table_path(data_dir, name, "csv")):
        return True
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {data_dir}")
