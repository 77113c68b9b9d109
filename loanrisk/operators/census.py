"""Income and housing cost features by ZIP area and ZIP prefix, from the yearly census files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    get,
    lit,
    max_by,
    split,
    substring,
    try_divide,
    when,
)

from loanrisk.functions.parsing import parse_number
from loanrisk.operators.quantiles import QUARTILES, describe
from loanrisk.operators.segments import fill_missing_groups
from loanrisk.schema import CENSUS_MEASURES, CENSUS_YEARS

# Source column names for the area id, median household income and median monthly housing cost.
AREA = "geo_id"
INCOME = "s2503_c01_013e"
HOUSING_COST = "s2503_c01_024e"

# Matches ZIP area ids such as '8600000US04712'. The files also contain states and counties.
ZIP_AREA_PATTERN = r"(?s)860.*US[0-9]{5}"

GROWTH_MEASURES = ("income_growth_22_23", "income_growth_23_24")
PREFIX_LENGTH = 3


def census_panel(census_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Return one row per ZIP area found in any year, with each year's income and housing cost.

    Years with no id matching ``ZIP_AREA_PATTERN`` fall back to all ids containing 'US'. Duplicate
    areas in a year resolve to the highest id. One aggregation deduplicates and pivots by year.
    """
    df = reduce(
        DataFrame.union,
        (_parse_zip_areas(census_by_year, year) for year in CENSUS_YEARS),
    )
    is_zip_area = col(AREA).rlike(ZIP_AREA_PATTERN)
    years_with_zip_ids = df.filter(is_zip_area).agg(collect_set("year")).scalar()
    yearly_measures = [
        max_by(measure, when(col("year") == year, col(AREA))).alias(f"{measure}_{year}")
        for year in CENSUS_YEARS
        for measure in ("median_income", "housing_cost")
    ]
    areas = df.filter(is_zip_area | ~array_contains(years_with_zip_ids, col("year")))
    return areas.groupBy("zip_code").agg(*yearly_measures)


def census_features(census_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Return each ZIP area's latest income, housing cost and income growth, with nulls set to 0."""
    return (
        census_panel(census_by_year)
        .withColumns(
            {
                "income_growth_22_23": _income_growth(2023),
                "income_growth_23_24": _income_growth(2024),
            }
        )
        .select("zip_code", *CENSUS_MEASURES)
        .fillna(0.0)
    )


def census_by_zip3(features: DataFrame) -> DataFrame:
    """Compute unweighted feature means by ZIP prefix, since loans only include the prefix."""
    by_prefix = features.groupBy(
        substring("zip_code", 1, PREFIX_LENGTH).alias("zip_code")
    )
    means = (avg(name).alias(name) for name in CENSUS_MEASURES)
    return by_prefix.agg(count("*").alias("area_count"), *means)


def census_growth_summary(features: DataFrame) -> DataFrame:
    """Summarize each growth measure across all areas as a sanity check on parsing."""
    summary = describe(features, [], GROWTH_MEASURES, QUARTILES)
    stat_cols = [
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    ]
    report = summary.select("measure", col("row_count").alias("area_count"), *stat_cols)
    return fill_missing_groups(report, "measure", GROWTH_MEASURES, ["area_count"])


def _parse_zip_areas(census_by_year: Mapping[int, DataFrame], year: int) -> DataFrame:
    if year not in census_by_year:
        raise ValueError(f"The census file of {year} is missing")
    raw = census_by_year[year].toDF(
        *(name.lower() for name in census_by_year[year].columns)
    )
    if missing_cols := sorted({AREA, INCOME, HOUSING_COST} - set(raw.columns)):
        raise ValueError(f"The census file of {year} lacks the columns {missing_cols}")
    return raw.filter(col(AREA).contains("US")).select(
        lit(year).alias("year"),
        AREA,
        get(split(AREA, "US"), 1).alias("zip_code"),
        parse_number(col(INCOME)).alias("median_income"),
        parse_number(col(HOUSING_COST)).alias("housing_cost"),
    )


def _income_growth(year: int) -> Column:
    previous = col(f"median_income_{year - 1}")
    current = col(f"median_income_{year}")
    return try_divide(current - previous, previous)
