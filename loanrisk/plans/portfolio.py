"""Portfolio composition and geographic distribution."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import geography, profile
from loanrisk.sources.inputs import read_loans


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize portfolio size, pricing and borrower metrics in a single row."""
    return profile.portfolio_snapshot(read_loans(spark, data_dir))


def portfolio_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan volume, interest rates and borrower metrics by grade."""
    return profile.portfolio_by_grade(read_loans(spark, data_dir))


def portfolio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portfolio by term, home ownership and loan status."""
    return profile.portfolio_by_segment(read_loans(spark, data_dir))


def portfolio_by_grade_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan volume and pricing by grade and term."""
    return profile.portfolio_by_grade_term(read_loans(spark, data_dir))


def portfolio_by_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan size and pricing by employment length."""
    return profile.portfolio_by_emp_length(read_loans(spark, data_dir))


def funded_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of funded amounts in $2,000 buckets."""
    return profile.funded_histogram(read_loans(spark, data_dir))


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans by borrower income in $20,000 buckets."""
    return profile.income_histogram(read_loans(spark, data_dir))


def issuance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly trends in issuance volume and pricing."""
    return profile.issuance_trend(read_loans(spark, data_dir))


def grade_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of interest rate, credit score, debt and income by grade."""
    return profile.grade_distributions(read_loans(spark, data_dir))


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rate, debt, income and LGD by grade in a single pass."""
    return profile.approx_grade_quantiles(read_loans(spark, data_dir))


def credit_flags_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers with prior delinquencies or many recent credit inquiries by grade."""
    return profile.credit_flags_by_grade(read_loans(spark, data_dir))


def verification_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income verification rates by grade."""
    return profile.verification_by_grade(read_loans(spark, data_dir))


def top_purposes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans for the 15 most common loan purposes."""
    return profile.top_purposes(read_loans(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 states by loan count."""
    return geography.top_states(read_loans(spark, data_dir))


def zip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lending and local income for the top 500 ZIP prefixes by loan count."""
    return geography.zip_summary(read_loans(spark, data_dir))


def census_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local income and housing cost with pricing and credit scores by ZIP prefix."""
    return geography.census_enrichment(read_loans(spark, data_dir))
