"""Streaming metrics that are updated as deliveries arrive.

Loans can arrive years late, and be resent or restated at any time. No watermark would be safe, so
a monitor keeps a few values per loan in state. It overwrites its metrics table after each batch;
a batch that is retried after an interruption writes the same metrics again.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from loanrisk.operators.cleaning import parse_tape
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming.inbox import Inbox, start_stateful_stream, stream_id

_NUMERIC_COLUMNS = ("loan_amnt", "funded_amnt", "int_rate")


def start_issuance(
    spark: SparkSession, inbox: Inbox, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track loan issuance per month, deduplicating on id, issue date, amounts and rate."""
    totals_table = StoredTable(spark, f"{folder}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not totals_table.exists():
            raise FileNotFoundError(
                f"The stream in {folder} has lost its table of totals"
            )
        batch_name = f"{stream_id(spark, folder)}-{batch_id}"
        if batch_name in totals_table.deliveries():
            # The totals are already committed, but the batch must still run to update the state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            deltas_df = (
                _aggregate_deltas(batch_df).unionByName(totals_table.read())
                if batch_id
                else _aggregate_deltas(batch_df)
            )
            sums = (
                F.sum(column).alias(column)
                for column in deltas_df.drop("issue_month").columns
            )
            totals_table.replace(
                deltas_df.groupBy("issue_month").agg(*sums), batch_name
            )
        metrics_table(spark, folder).replace(
            _build_issuance_report(totals_table.read())
        )

    # The state store compares doubles bitwise; adding zero normalizes -0.0 to 0.0.
    numeric_columns = ((col(name) + 0.0).alias(name) for name in _NUMERIC_COLUMNS)
    loans_df = parse_tape(inbox.stream(spark)).select("id", "issue_d", *numeric_columns)
    writer = _deduplicate_stream(
        loans_df.dropna(subset="issue_d")
    ).writeStream.outputMode("update")
    return start_stateful_stream(
        spark, writer.foreachBatch(process_batch), folder, every
    )


def metrics_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the metrics table for the stream in ``folder``."""
    return StoredTable(spark, f"{folder}/table")


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    Streaming ``dropDuplicates`` would send all copies of a heavily duplicated row to one task,
    whereas an aggregation combines them before the shuffle. Batches are identified by their
    timestamp, which Spark records and reuses when a batch is retried.
    """
    return (
        df.withColumn("_batch", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .select(*df.columns)
    )


def _aggregate_deltas(loans_df: DataFrame) -> DataFrame:
    """Return each loan's contribution to the totals for its issue month."""
    non_null_counts = (
        col(name).isNotNull().cast("long").alias(f"n_{name}")
        for name in _NUMERIC_COLUMNS
    )
    month = col("issue_d").alias("issue_month")
    loan_count = lit(1).cast("long").alias("loans_issued")
    return loans_df.select(month, loan_count, *_NUMERIC_COLUMNS, *non_null_counts)


def _build_issuance_report(totals_df: DataFrame) -> DataFrame:
    def mean(name: str) -> Column:
        return try_divide(name, f"n_{name}")

    return totals_df.select(
        "issue_month",
        "loans_issued",
        col("loan_amnt").alias("total_amount"),
        mean("loan_amnt").alias("avg_amount"),
        col("funded_amnt").alias("total_funded"),
        mean("int_rate").alias("avg_int_rate"),
    )
