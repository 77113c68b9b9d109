"""Test column functions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanrisk.functions import numeric, parsing
from loanrisk.functions.normal import with_normal_cdf, with_normal_quantile
from loanrisk.functions.titles import STANDARD_TITLES, standard_title
from loanrisk.operators.small_tables import literal_table


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def applied(spark, request):
    """Yield a helper that applies a column function to values, with ANSI mode on and off."""

    def apply(column_func, values, data_type="string"):
        df = literal_table(
            spark, [(value,) for value in values], f"x {data_type}"
        ).repartition(2)
        return dict(df.select("x", column_func(col("x"))).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield apply
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_number_accepts_only_finite_decimals(applied):
    valid = {"+11": 11, ".5": 0.5, "5.": 5, "7.5E4": 75000, " 12 ": 12, "-1e-2": -0.01}
    castable = ["14d", "1f", "nan", "Infinity", "1e999", "0x1p3", "3\n"]
    expected = valid | dict.fromkeys(
        [*castable, "52,000", "$5", "0x10", ".", "", "1 2", "٣", None]
    )
    assert applied(parsing.parse_number, expected) == expected


def test_parse_percent_strips_all_percent_signs(applied):
    expected = {
        "12.5%": 12.5,
        " 12.5 %": 12.5,
        "%1%2": 12,
        "7": 7,
        "%": None,
        "9,5%": None,
    }
    assert applied(parsing.parse_percent, expected) == expected


def test_parse_identifier_accepts_only_up_to_18_ascii_digits(applied):
    invalid = ["9" * 19, "L123", " 123", "123.0", "-1", "12\n", "١٢", "", None]
    expected = {"00123": 123, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid)
    assert applied(parsing.parse_identifier, expected) == expected


def test_parse_tenure_extracts_first_integer(applied):
    expected = {
        "< 1 year": 0,
        "<1 year": 1,
        "10+ years": 10,
        "2.5 years": 2,
        "about 12": 12,
    }
    expected |= dict.fromkeys(["retired", "n/a", "9" * 400, None])
    assert applied(parsing.parse_tenure, expected) == expected


def test_parse_month_accepts_only_mmm_yyyy_format(applied):
    expected = {
        date(2018, month, 1).strftime("%b-%Y"): date(2018, month, 1)
        for month in range(1, 13)
    }
    expected |= {"DEC-2019": date(2019, 12, 1), "jan-1950": date(1950, 1, 1)}
    invalid = [
        "Mar-19",
        "2018-12-01",
        "Sept-2017",
        " Dec-2018",
        "Dez-2018",
        "n|f-2018",
        "Dec-0000",
    ]
    expected |= dict.fromkeys([*invalid, None])
    assert applied(parsing.parse_month, expected) == expected


def test_parse_text_nulls_only_exact_missing_markers(applied):
    expected = dict.fromkeys(parsing.MISSING_MARKERS) | {
        " NA": " NA",
        "none": "none",
        " ": " ",
    }
    assert applied(parsing.parse_text, expected) == expected


def test_standard_title_uses_last_matching_keyword_in_rank_order(applied):
    expected = {
        "Sales Manager": "Sales",
        "MANAGER, sales": "Sales",
        "Admin Assistant": "Assistant",
        "ICU-RN": "Nurse",
        "Senior Software Engineer": "Engineer",
        "x " * 3000 + "programmer": "Developer",
        "n/a": "Unknown",
        None: "Unknown",
    }
    unmatched = [
        " Attorney ",
        "Hörn",
        "managers",
        "rn2",
        "sales_rep",
        "𠀀manager",
        "整備士",
    ]
    expected |= {title: title for title in [*unmatched, *STANDARD_TITLES.values()]}
    assert applied(standard_title, expected) == expected


def test_quoted_rate_rounds_half_away_from_zero(applied):
    expected = {
        0.03125: 0.0313,
        -0.03125: -0.0313,
        1 - 0.87655: 0.1235,
        0.123449: 0.1234,
    }
    assert applied(numeric.quoted_rate, expected, "double") == expected


def test_bucket_includes_lower_bound(applied):
    expected = {
        -1e300: 0,
        -0.01: 0,
        0.0: 1,
        4.99: 1,
        5.0: 2,
        49.99: 10,
        50.0: 11,
        1e300: 11,
    }
    expected[None] = None
    assert (
        applied(lambda x: numeric.bucket(x, 0, 5, 10), expected, "double") == expected
    )


def test_clip_preserves_nulls(applied):
    expected = {-2.0: 0, 0.3: 0.3, 7.0: 1, None: None}
    assert applied(numeric.clip, expected, "double") == expected


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    values = [(float(x),) for x in np.linspace(-30, 9, 1561)] + [(None,)]
    rows = with_normal_cdf(
        literal_table(spark, values, "x double"), "p", col("x")
    ).collect()
    probabilities = dict(rows)
    assert probabilities.pop(None) is None
    for x, p in probabilities.items():
        assert p == pytest.approx(math.erfc(-x / math.sqrt(2)) / 2, rel=1e-12, abs=0)


def test_normal_quantile_is_accurate_and_finite_at_boundaries(spark):
    tail = np.logspace(-10, -1, 200)
    values = [(float(p),) for p in (*tail, *np.linspace(0, 1, 401), *(1 - tail))]
    df = with_normal_quantile(literal_table(spark, values, "p double"), "z", col("p"))
    for p, z in df.collect():
        assert z == pytest.approx(
            NormalDist().inv_cdf(min(max(p, 1e-10), 1 - 1e-10)), abs=1e-14
        )
