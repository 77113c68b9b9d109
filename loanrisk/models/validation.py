"""Evaluate predictions against observed outcomes, regardless of which model produced them.

Default scores are rows with ``is_default`` and ``predicted_pd``. Recovery estimates are rows with
``recovery_rate`` and ``predicted_recovery``.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from loanrisk.functions.numeric import clip, or_zero, ratio_or_zero
from loanrisk.models.boosting import DEFAULT_THRESHOLD
from loanrisk.models.samples import SEED, default_outcomes, recovery_outcomes
from loanrisk.operators.partitioning import with_duplicate_index
from loanrisk.operators.quantiles import exact_quantiles, quantiles_by_measure
from loanrisk.operators.segments import (
    SEGMENT_KEYS,
    unpivot_dimensions,
    report_total,
    combine_reports,
)

MAX_SCORE_RANGES = 4_096

# Recovery rates within this distance of zero are excluded from MAPE.
MIN_RECOVERY_FOR_MAPE = 1e-6


def provided_default_scores(scored: DataFrame) -> DataFrame:
    """Return default scores from a portfolio's existing ``pd_score`` column."""
    return default_outcomes(scored.dropna(subset="pd_score")).withColumnRenamed(
        "pd_score", "predicted_pd"
    )


def provided_recovery_estimates(scored: DataFrame) -> DataFrame:
    """Return recovery estimates from the existing ``recovery_score``, clipped to [0, 1]."""
    outcomes = recovery_outcomes(scored.dropna(subset="recovery_score"))
    return outcomes.withColumn("predicted_recovery", clip(col("recovery_score")))


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score threshold."""
    return _cumulative_counts(scores).select(
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "all_defaults").alias("tpr"),
        try_divide("fp", "all_others").alias("fpr"),
    )


def confusion_counts(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix as one row, with default as the positive class."""
    actual = col("is_default") == 1
    predicted = col("predicted_pd") >= threshold
    return scores.agg(
        count_if(actual & predicted).alias("tp"),
        count_if(~actual & predicted).alias("fp"),
        count_if(actual & ~predicted).alias("fn"),
        count_if(~actual & ~predicted).alias("tn"),
    )


def classification_metrics(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row with the confusion counts, derived metrics and exact AUC."""
    # For each non-default, take the fraction of defaults scored higher, counting ties as half.
    concordance = try_divide(col("tp") - col("defaults") / 2, "all_defaults")
    auc = _cumulative_counts(scores).agg(
        try_divide(F.sum(col("others") * concordance), F.sum("others")).alias("auc_roc")
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    return combine_reports([], confusion_counts(scores, threshold), auc).select(
        total.alias("n_loans"),
        *(tp, fp, fn, tn),
        ratio_or_zero(tp + fn, total).alias("default_rate"),
        "auc_roc",
        ratio_or_zero(tp + tn, total).alias("accuracy"),
        *(score.alias(name) for name, score in _class_scores(tp, fp, fn).items()),
    )


def classification_report(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus their macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    positive = _class_scores(tp, fp, fn)
    negative = _class_scores(tn, fn, fp)

    def build_row(
        label: str, neg_weight: Column, pos_weight: Column, support: Column
    ) -> Column:
        means = (
            ratio_or_zero(
                neg_weight * negative[name] + pos_weight * positive[name],
                neg_weight + pos_weight,
            ).alias(name)
            for name in positive
        )
        return struct(lit(label).alias("label"), *means, support.alias("support"))

    one = lit(1)
    zero = lit(0)
    total = tp + fp + fn + tn
    report_rows = array(
        build_row("Non-Default", one, zero, tn + fp),
        build_row("Default", zero, one, tp + fn),
        build_row("macro avg", one, one, total),
        build_row("weighted avg", tn + fp, tp + fn, total),
    )
    return confusion_counts(scores, threshold).select(inline(report_rows))


def pd_calibration(
    scores: DataFrame, dimensions: Sequence[str] = ("grade", "term")
) -> DataFrame:
    """Compare each segment's actual default rate with its mean and median predicted PD."""
    segments = unpivot_dimensions(scores, *dimensions).dropna(subset="segment")
    means = segments.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("loan_count"),
        avg("is_default").alias("actual_default_rate"),
        avg("predicted_pd").alias("predicted_avg_pd"),
    )
    medians = exact_quantiles(
        segments, SEGMENT_KEYS, "predicted_pd", {"predicted_median_pd": 0.5}
    )
    abs_error = F.abs(col("actual_default_rate") - col("predicted_avg_pd"))
    return combine_reports(SEGMENT_KEYS, means, medians).withColumn(
        "abs_error", abs_error
    )


def regression_metrics(estimates: DataFrame) -> DataFrame:
    """Return one row of recovery RMSE, MAE, R-squared and MAPE. RMSE and MAE also apply to LGD."""
    actual = col("recovery_rate")
    error = actual - col("predicted_recovery")
    mse = avg(error * error)
    r_squared = 1 - try_divide(mse, var_pop(actual))
    rel_error = when(
        F.abs(actual) > MIN_RECOVERY_FOR_MAPE, F.abs(try_divide(error, actual))
    )
    return estimates.agg(
        count("*").alias("n_loans"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) < F.max(actual), r_squared).alias("r2"),
        or_zero(100 * avg(rel_error)).alias("mape"),
    )


def lgd_calibration(estimates: DataFrame) -> DataFrame:
    """Compare the mean and median of actual and predicted LGD for each grade."""
    losses = estimates.dropna(subset="grade").select(
        "grade",
        (1 - col("recovery_rate")).alias("actual"),
        (1 - col("predicted_recovery")).alias("predicted"),
    )
    means = losses.groupBy("grade").agg(
        count("*").alias("loan_count"),
        avg("actual").alias("actual_lgd_mean"),
        avg("predicted").alias("predicted_lgd_mean"),
    )
    measures = ["actual", "predicted"]
    medians = quantiles_by_measure(losses, ["grade"], measures, {"median": 0.5}).select(
        "grade",
        *(
            when(col("measure") == measure, col("median")).alias(
                f"{measure}_lgd_median"
            )
            for measure in measures
        ),
    )
    abs_error = F.abs(col("actual_lgd_mean") - col("predicted_lgd_mean"))
    return combine_reports(["grade"], means, medians).withColumn("abs_error", abs_error)


def prediction_sample(
    estimates: DataFrame, size: int = 5_000, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample of predicted and actual recovery rates."""
    pairs = estimates.select(
        "id",
        col("predicted_recovery").alias("predicted"),
        col("recovery_rate").alias("actual"),
    )
    indexed = with_duplicate_index(pairs)
    hash_ordered = indexed.orderBy(
        xxhash64(*indexed.columns, lit(seed)), *indexed.columns
    )
    return hash_ordered.limit(size).drop("copy_no")


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _cumulative_counts(scores: DataFrame) -> DataFrame:
    """Count ``defaults`` and ``others`` at each distinct score, at or above it, and in total.

    A global running sum would execute in a single task. Instead, the window is partitioned by
    score range, and each range is offset by the counts of the higher ranges.
    """
    # Adding zero normalizes -0.0 to 0.0 so that a range boundary cannot separate them.
    threshold = (col("predicted_pd") + 0.0).alias("threshold")
    bucketed = _with_score_range(scores.select("is_default", threshold))
    counts = [
        F.sum("is_default").alias("defaults"),
        F.sum(1 - col("is_default")).alias("others"),
    ]

    def sum_higher_ranges(name: str) -> Column:
        return F.sum(name).over(Window.orderBy(desc("range"))) - col(name)

    # One row per range, so at most MAX_SCORE_RANGES rows.
    range_offsets = (
        bucketed.groupBy("range")
        .agg(*counts)
        .select(
            "range",
            sum_higher_ranges("defaults").alias("tp"),
            sum_higher_ranges("others").alias("fp"),
            report_total("defaults").alias("all_defaults"),
            report_total("others").alias("all_others"),
        )
    )
    range_window = Window.partitionBy("range").orderBy(desc("threshold"))
    return (
        bucketed.groupBy("range", "threshold")
        .agg(*counts)
        .join(broadcast(range_offsets), "range")
        .withColumn("tp", col("tp") + F.sum("defaults").over(range_window))
        .withColumn("fp", col("fp") + F.sum("others").over(range_window))
    )


def _with_score_range(scores: DataFrame) -> DataFrame:
    """Bucket scores by approximate quantile. The splits affect partitioning, not results."""
    n_partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(4 * n_partitions, MAX_SCORE_RANGES)
    cuts = scores.approxQuantile(
        "threshold", [i / n_ranges for i in range(1, n_ranges)], 1 / n_ranges
    )
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol="threshold", outputCol="range").transform(
        scores
    )
