"""Exploratory profiling of the raw loan tape before cleaning. Invalid rows are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
)

from loanrisk.functions.parsing import parse_text
from loanrisk.operators.segments import rank, top_rows, fill_missing_groups

# A HyperLogLog sketch with 2^15 registers estimates distinct counts with a 0.6% standard error.
SKETCH_BITS = 15


def top_job_titles(tape: DataFrame, top: int = 20) -> DataFrame:
    """Return the most frequent job titles, grouped by exact text and ranked from 1."""
    titles = tape.select(parse_text(col("emp_title")).alias("emp_title")).dropna()
    counts = titles.groupBy("emp_title").agg(count("*").alias("title_count"))
    return top_rows(counts, top, "title_count", "emp_title").withColumn(
        "title_rank", rank("title_count", "emp_title")
    )


def approx_tape_profile(tape: DataFrame) -> DataFrame:
    """Profile each string column: missing count, maximum length and approximate distinct count."""
    string_cols = [name for name, dtype in tape.dtypes if dtype == "string"]
    profile = (
        tape.unpivot([], string_cols, "column_name", "text")
        .withColumn("text", parse_text(col("text")))
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            (count("*") - count("text")).alias("missing_count"),
            F.max(length("text")).alias("max_length"),
            hll_sketch_estimate(hll_sketch_agg("text", SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
    )
    count_cols = ["n_rows", "missing_count", "approx_distinct"]
    return fill_missing_groups(profile, "column_name", string_cols, count_cols)
