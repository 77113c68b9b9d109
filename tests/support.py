"""Helpers for building small DataFrames and comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from loanrisk.operators.small_tables import literal_table
from loanrisk.schema import CENSUS_YEARS, LOAN_SCHEMA, TAPE_SCHEMA

SCORED_SCHEMA = (
    "id bigint, grade string, sub_grade string, term string, purpose string, loan_status string, "
    "funded_amnt double, total_pymnt double, pd_score double, recovery_score double"
)
CENSUS_SCHEMA = "geo_id string, s2503_c01_013e string, s2503_c01_024e string"

POLICY_PAID = "Does not meet the credit policy. Status:Fully Paid"
POLICY_CHARGED_OFF = "Does not meet the credit policy. Status:Charged Off"


def data_folder(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as 'sf0.01'."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def table(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from dicts, filling omitted columns with null."""
    columns = StructType.fromDDL(schema).names
    return literal_table(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def make_loans_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a loans DataFrame. IDs default to a sequence starting at 1."""
    return table(
        spark, LOAN_SCHEMA, ({"id": n, **row} for n, row in enumerate(rows, 1))
    )


def make_scored_loans_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a scored loans DataFrame. IDs default to a sequence starting at 1."""
    return table(
        spark, SCORED_SCHEMA, ({"id": n, **row} for n, row in enumerate(rows, 1))
    )


def make_tape_df(
    spark: SparkSession, rows: Iterable[dict], first: int = 1
) -> DataFrame:
    """Build a raw loan tape. Row numbers and IDs default to a sequence starting at ``first``."""
    defaults = {"file_id": 1, "received_at": datetime(2025, 1, 1, tzinfo=UTC)}
    records = (
        {**defaults, "row_no": n, "id": str(n), **row}
        for n, row in enumerate(rows, first)
    )
    return table(spark, TAPE_SCHEMA, records)


def make_census_dfs(
    spark: SparkSession, *yearly_rows: list[tuple]
) -> dict[int, DataFrame]:
    """Build raw DataFrames for the three census years from (area ID, income, housing cost) rows."""
    return {
        year: literal_table(spark, rows, CENSUS_SCHEMA)
        for year, rows in zip(CENSUS_YEARS, yearly_rows, strict=True)
    }


def make_single_area_census(spark: SparkSession) -> dict[int, DataFrame]:
    """Build census data for ZIP prefix 047: income grows 20% then 10% to 66,000; housing costs 900."""
    return make_census_dfs(
        spark,
        *(
            [("8600000US04712", income, "900")]
            for income in ("50000", "60000", "66000")
        ),
    )


def read_csv(directory: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory without Spark."""
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute AUC by brute force over all pairs of a default and a non-default."""
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def duckdb_rows(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def collect_by_key(df: DataFrame, *key_cols: str) -> dict[object, Row]:
    """Collect rows into a dict by unique key: one column's value, or a tuple for a composite key."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not a key"
    return rows_by_key


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
