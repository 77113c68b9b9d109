"""Validation of the model scores provided with a purchased portfolio."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.models import validation
from loanrisk.sources.inputs import read_scored_loans


def pd_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of classification metrics for the PD scores (defaulted vs. repaid)."""
    return validation.classification_metrics(_read_default_scores(spark, data_dir))


def pd_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class (repaid, defaulted) and average metrics for the PD scores."""
    return validation.classification_report(_read_default_scores(spark, data_dir))


def pd_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve: true and false positive rates at every PD score threshold."""
    return validation.roc_curve(_read_default_scores(spark, data_dir))


def pd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PD scores with observed default rates by grade and term."""
    return validation.pd_calibration(_read_default_scores(spark, data_dir))


def lgd_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of regression metrics for predicted vs. actual recovery."""
    return validation.regression_metrics(_read_recovery_estimates(spark, data_dir))


def lgd_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual loss given default by grade."""
    return validation.lgd_calibration(_read_recovery_estimates(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 5,000 predicted and actual recovery pairs for plotting."""
    return validation.prediction_sample(_read_recovery_estimates(spark, data_dir))


def _read_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.provided_default_scores(read_scored_loans(spark, data_dir))


def _read_recovery_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.provided_recovery_estimates(read_scored_loans(spark, data_dir))
