"""Test the output written by the export jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from loanrisk.jobs.book import Book
from loanrisk.jobs.table_sets import BI, CHARTS, DASHBOARD
from loanrisk.plans import risk
from loanrisk.sources import exports, files
from loanrisk.sources.inputs import read_loans
from tests.support import assert_same_rows, data_folder, make_loans_df, read_csv


def subfolders(folder):
    return {path.name for path in Path(folder).iterdir() if path.is_dir()}


def test_csv_preserves_spaces_quotes_and_line_breaks(spark, tmp_path):
    terms = [" 36 months", "36 months ", 'say "a, b"', "two\nlines", "back\\slash"]
    report = make_loans_df(spark, [{"term": term} for term in terms]).select(
        "id", "term"
    )
    exports.write_reports(spark, {"terms": report.repartition(3)}, str(tmp_path))
    assert [row["term"] for row in read_csv(tmp_path / "terms")] == terms
    assert len(list((tmp_path / "terms").glob("*.csv"))) == 1


@pytest.mark.parametrize(
    "table_set", [BI, DASHBOARD, CHARTS], ids=["bi", "dashboard", "charts"]
)
def test_prepared_book_tables_match_direct_queries_without_scanning_files(
    spark, table_set
):
    edge_values = [
        -1e9,
        -0.01,
        0.0,
        1999.99,
        2_000.0,
        39_999.0,
        40_000.0,
        299_999.0,
        300_000.0,
        None,
    ]
    edge_cases = [
        {
            "loan_status": "Default",
            "funded_amnt": x,
            "annual_inc": x,
            "dti": x,
            "fico_range_low": x,
        }
        for x in edge_values
    ]
    loans = read_loans(spark, data_folder("sf0.01")).union(
        make_loans_df(spark, edge_cases)
    )
    prepared_book = Book.prepared(loans, table_set.groupings, table_set.spreads)
    for build_table in table_set.tables.values():
        actual = build_table(prepared_book)
        expected = build_table(Book(loans))
        assert expected.inputFiles() and not actual.inputFiles()
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual.collect(), expected.collect())


def test_risk_job_output_matches_individual_reports(spark, out):
    data_dir = data_folder("sf0.001")
    risk.risk_scorecard(spark, data_dir, out.root)
    for plan in (
        risk.concentration_summary,
        risk.raroc_by_grade,
        risk.stress_test,
        risk.status_migration_matrix,
    ):
        report = plan(spark, data_dir)
        written = spark.read.csv(
            out.folder(f"risk/{plan.__name__}"), report.schema, header=True
        )
        assert_same_rows(written.collect(), report.collect())
    status_rows = read_csv(out.folder("risk/loans_by_status"))
    expected = (
        read_loans(spark, data_dir).fillna("").groupBy("loan_status").count().collect()
    )
    assert {row["loan_status"]: int(row["total_loans"]) for row in status_rows} == dict(
        expected
    )
