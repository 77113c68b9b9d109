"""Incrementally compute risk metrics per grade over the latest version of every loan.

The stream maintains a table of each loan's latest version. When a newer version arrives, the old
one is subtracted and the new one is added. Each batch applies these deltas exactly once to a small
table of totals, so the cost scales with the incoming data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, signum, when
from pyspark.sql.streaming import StreamingQuery

from loanrisk.functions.loans import is_mature, measure
from loanrisk.operators.cleaning import parse_tape
from loanrisk.operators.deliveries import VERSION_ORDER
from loanrisk.operators.expected_loss import historical_rates
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming.inbox import Inbox, start, stream_id
from loanrisk.streaming.loan_versions import LoanVersions
from loanrisk.streaming.monitors import metrics_table

_LOAN_COLUMNS = ("id", "grade", "loan_status", "funded_amnt", "total_pymnt")
_MEASURES = ("funded_amnt", "lgd", "recovery")
_KEYS = ("grade", "loan_status", "funded_amnt")


def start_grade_risk(
    spark: SparkSession, inbox: Inbox, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each grade's PD, LGD and expected loss in the folder's ``metrics_table``."""
    totals_table = StoredTable(spark, f"{folder}/totals")
    versions = LoanVersions(spark, f"{folder}/versions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Commit the totals before the versions, so a retried batch computes the same changes."""
        if batch_id and not versions.table.exists():
            raise FileNotFoundError(
                f"The stream in {folder} has lost its table of loan versions"
            )
        batch_name = f"{stream_id(spark, folder)}-{batch_id}"
        with versions.updating(batch_df, batch_name) as changes_df:
            if batch_name not in totals_table.deliveries():
                deltas_df = _aggregate_deltas(changes_df)
                deltas_df = (
                    deltas_df.unionByName(totals_table.read())
                    if batch_id
                    else deltas_df
                )
                sums = (
                    F.sum(column).alias(column)
                    for column in deltas_df.drop(*_KEYS).columns
                )
                totals_table.replace(
                    deltas_df.groupBy(*_KEYS).agg(*sums).filter("_loans > 0"),
                    batch_name,
                )
        metrics_table(spark, folder).replace(
            historical_rates(_to_condensed_table(totals_table.read()))
        )

    loans_df = parse_tape(inbox.stream(spark), VERSION_ORDER).select(
        *_LOAN_COLUMNS, *VERSION_ORDER
    )
    return start(loans_df.writeStream.foreachBatch(process_batch), folder, every)


def _aggregate_deltas(changes_df: DataFrame) -> DataFrame:
    """Return each change's signed contribution to the totals for its grade and outcome.

    Sums use decimals so that retracting a value leaves no rounding error. Only values of 1e16 or
    more, which overflow the decimal type, are summed separately as doubles.
    """
    sign, delta_columns = col("sign"), []
    for name in _MEASURES:
        signed_value = measure(name) * sign
        decimal_value = signed_value.try_cast("decimal(30, 14)")
        delta_columns += [
            coalesce(decimal_value, lit(0)).alias(f"_exact_{name}"),
            coalesce(when(decimal_value.isNull(), signed_value), lit(0.0)).alias(
                f"_huge_{name}"
            ),
            when(signed_value.isNull(), 0).otherwise(sign).alias(f"_count_{name}"),
        ]
    return changes_df.select(
        "grade",
        when(is_mature(), col("loan_status")).alias("loan_status"),
        signum("funded_amnt").alias("funded_amnt"),
        sign.alias("_loans"),
        *delta_columns,
    )


def _to_condensed_table(totals_df: DataFrame) -> DataFrame:
    """Convert the totals to a condensed table, which reports accept in place of loan-level rows."""
    return totals_df.withColumns(
        {
            f"_sum_{name}": col(f"_exact_{name}") + col(f"_huge_{name}")
            for name in _MEASURES
        }
    )
