"""Test census features and loan tape imputation and profiling against hand-computed results."""

import pytest
from pyspark.sql import Observation

from loanrisk.functions.parsing import MISSING_MARKERS
from loanrisk.operators import census, cleaning, exploration
from loanrisk.operators.cleaning import FillRules
from loanrisk.schema import TAPE_FIELDS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_census_dfs,
    make_single_area_census,
    make_tape_df,
)


def parse_and_fill_tape(tape):
    parsed = cleaning.with_standard_titles(cleaning.parse_tape(tape))
    return FillRules.fit(parsed).apply(parsed)


def test_growth_is_zero_when_yearly_value_is_missing_or_zero(spark):
    census_by_year = make_census_dfs(
        spark,
        [
            ("8600000US00601", "100", "1"),
            ("8600000US00602", "0", "1"),
            ("0400000US01", "5", "5"),
        ],
        [(f"860Z200US0060{n}", "110", "1") for n in (1, 2, 3)],
        [
            ("8600000US00601", " 121 ", "30"),
            ("8600000US00603", "250,000+", "-"),
            ("Geography", "", ""),
        ],
    )
    features = census.census_features(census_by_year)
    expected = [
        ("00601", 121.0, 30.0, 0.1, 0.1),
        *((zip_code, 0.0, 0.0, 0.0, 0.0) for zip_code in ("00602", "00603")),
    ]
    assert_same_rows(features.collect(), expected)
    zip3_rows = census.census_by_zip3(features).collect()
    assert_same_rows(zip3_rows, [("006", 3, 121 / 3, 10.0, 0.1 / 3, 0.1 / 3)])


def test_census_panel_falls_back_to_nonstandard_ids_and_deduplicates_by_max_id(spark):
    census_by_year = make_census_dfs(
        spark,
        [("1US00601US9", "100", "1"), ("us00602", "100", "1")],
        [("8600000US00601", "110", "1"), ("860Z200US00601", "-", "2")],
        [],
    )
    panel = census.census_panel(census_by_year).collect()
    assert panel == [("00601", 100.0, 1.0, None, 2.0, None, None)]


def test_missing_census_year_or_column_raises(spark):
    census_by_year = make_single_area_census(spark)
    with pytest.raises(ValueError, match="2023"):
        census.census_features({2022: census_by_year[2022], 2024: census_by_year[2024]})
    with pytest.raises(ValueError, match="s2503_c01_024e"):
        census.census_features(
            {**census_by_year, 2022: census_by_year[2022].drop("s2503_c01_024e")}
        )


def test_growth_summary_of_empty_census_has_zero_counts(spark):
    summary = census.census_growth_summary(
        census.census_features(make_census_dfs(spark, [], [], []))
    )
    assert_same_rows(
        summary.collect(), [(name, 0, *[None] * 7) for name in census.GROWTH_MEASURES]
    )


def test_tape_is_parsed_and_imputed(spark):
    columns = (
        "int_rate",
        "emp_length",
        "emp_title",
        "issue_d",
        "earliest_cr_line",
        "zip_code",
    )
    rows = [
        ("14.5%", "10+ years", "Lead Data Engineer", "Nov-2017", "Jan-2001", "047xx"),
        ("9%", "< 1 year", "school nurse", "Mar-2020", "Apr-2011", " 12xx"),
        ("n/a", "4 years", None, "May-2021", "Jun-2021", None),
    ]
    tape = make_tape_df(
        spark, [*(dict(zip(columns, row)) for row in rows), {"id": "Total funded: 3"}]
    )
    zip3_census = census.census_by_zip3(
        census.census_features(make_single_area_census(spark))
    )
    loans = cleaning.with_census(parse_and_fill_tape(tape), zip3_census).select(
        "int_rate",
        "emp_length",
        "emp_title",
        "credit_history_months",
        "zip_code",
        "housing_cost_2024",
    )
    expected = [
        (14.5, 10.0, "Engineer", 202.0, "047", 900.0),
        (9.0, 0.0, "Nurse", 107.0, " 12", None),
        (11.75, 4.0, "Unknown", 154.5, "Unk", None),
    ]
    assert_same_rows(loans.collect(), expected)
    observation = Observation()
    assert (
        len(
            cleaning.parse_tape(
                cleaning.observe_dropped_rows(tape, observation)
            ).collect()
        )
        == 3
    )
    assert observation.get == {"dropped_rows": 1}


def test_only_columns_more_than_half_null_are_nulled_out(spark):
    large_id = 10**17
    rows = [
        {
            "dti": "1",
            "member_id": str(large_id + 1),
            "grade": "A",
            "issue_d": "Dec-2018",
            "zip_code": "1",
        },
        {"dti": "4", "member_id": str(large_id + 4)},
        {},
        {},
    ]
    loans = collect_by_key(
        parse_and_fill_tape(make_tape_df(spark, rows).drop("purpose")), "id"
    )
    assert (loans[3].dti, loans[3].member_id) == (2.5, large_id + 2)
    assert {(r.grade, r.issue_d, r.purpose, r.zip_code) for r in loans.values()} == {
        (None, None, None, "000")
    }


def test_profile_of_empty_tape_lists_all_columns(spark):
    profile = cleaning.column_profile(
        cleaning.parse_tape(make_tape_df(spark, []))
    ).collect()
    assert len(profile) == 37
    assert {row[1:] for row in profile} == {(0, 0, None, False, None)}


def test_approx_profile_has_exact_counts_and_cardinality_within_tolerance(spark):
    rows = [
        {
            "grade": "AaB "[n % 4],
            "emp_title": "𝔁" * (n % 30),
            "dti": MISSING_MARKERS[n % 9],
        }
        for n in range(20_000)
    ]
    tape = make_tape_df(spark, rows)
    profile = collect_by_key(exploration.approx_tape_profile(tape), "column_name")
    arrow_table = tape.toArrow()
    assert set(profile) == set(TAPE_FIELDS)
    for name, row in profile.items():
        values = [
            v
            for v in arrow_table[name].to_pylist()
            if v is not None and v not in MISSING_MARKERS
        ]
        assert (row.n_rows, row.missing_count) == (len(rows), len(rows) - len(values))
        assert row.max_length == max(map(len, values), default=None)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.02)
