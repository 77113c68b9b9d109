"""Export reports for users and downstream tools. Each write overwrites the previous report."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_list, lit, sort_array, struct, to_json

from loanrisk.concurrency import run_together
from loanrisk.operators.small_tables import compact_partitions
from loanrisk.sources import files

# Use standard CSV quoting and preserve whitespace: ' 36 months' and '36 months' are distinct.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_rows(df: DataFrame, folder: str, name: str, file_format: str = "csv") -> None:
    """Write a DataFrame to ``folder/name`` without repartitioning, one file per task."""
    options = CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(f"{folder}/{name}", file_format, "overwrite", **options)


def materialize_rows(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to avoid recomputation."""
    write_rows(df, folder, name, "parquet")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def write_report(
    report: DataFrame, folder: str, name: str, file_format: str = "csv"
) -> None:
    """Write a report in as few files as its size allows, each sorted by the first three columns."""
    sorted_df = compact_partitions(report).sortWithinPartitions(*report.columns[:3])
    write_rows(sorted_df, folder, name, file_format)


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write the reports concurrently as CSV, each to a subfolder with its name."""
    run_together(
        spark, (partial(write_report, reports[name], folder, name) for name in reports)
    )


def as_records(report: DataFrame) -> Column:
    """Aggregate a report's rows into a sorted array of structs for nesting in a document."""
    return report.agg(sort_array(collect_list(struct("*")))).scalar()


def to_name_value_array(metrics: Mapping[str, Column]) -> Column:
    """Convert metrics to an array of (``field_name``, ``field_value``) structs."""
    return array(
        *(
            struct(
                lit(name).alias("field_name"), value.cast("double").alias("field_value")
            )
            for name, value in metrics.items()
        )
    )


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a JSON file."""
    json_text = df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).first()[
        0
    ]
    files.write_text(df.sparkSession, path, json_text + "\n")


def read_json_document(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a JSON document as a single-row DataFrame, inferring the schema if none is given."""
    return spark.read.json(path, schema)
