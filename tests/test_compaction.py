"""Test that compaction rewrites the loan table's files without affecting readers or later loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from loanrisk.jobs import compaction, loading
from loanrisk.operators.census import census_by_zip3, census_features
from loanrisk.operators.cleaning import FillRules
from loanrisk.operators.small_tables import materialize
from loanrisk.sources import files
from loanrisk.streaming.growing_tapes import TapeTailer
from tests.support import (
    assert_same_rows,
    make_loans_df,
    make_single_area_census,
    make_tape_df,
)

ISSUE_DATES = (date(2019, 3, 1), date(2020, 3, 1), None)


@pytest.fixture
def book(spark, out):
    """Build a table of three deliveries, each with one loan per issue date and a copy of loan 99."""
    for batch_id in range(3):
        rows = [
            {"id": 10 * n + batch_id, "issue_d": day}
            for n, day in enumerate(ISSUE_DATES)
        ]
        loans = make_loans_df(
            spark, [{**row, "funded_amnt": 100.0} for row in (*rows, {"id": 99})]
        )
        out.loans().append(
            loans.withColumn("row_no", lit(batch_id)), str(batch_id), notes=["row_no"]
        )
    return out.loans()


@pytest.fixture
def follower(spark, out, tmp_path):
    (tmp_path / "tapes").mkdir()
    zip3_census = materialize(
        census_by_zip3(census_features(make_single_area_census(spark)))
    )
    rules = FillRules([], {})
    output_dir = out.folder("following")
    return TapeTailer(
        str(tmp_path / "tapes"), rules, zip3_census, out.loans(), output_dir
    )


def test_compacts_to_one_file_per_year_preserving_rows_and_metadata(spark, book):
    snapshot = book.read("row_no", "first_part")
    deliveries = book.deliveries()
    assert_same_rows(
        compaction.compact_and_audit(book).collect(),
        [
            (year, 3, 1, n, n, 100.0 * n, 100.0 * n)
            for year, n in ((2019, 3), (2020, 3), (None, 6))
        ],
    )
    assert_same_rows(book.read("row_no", "first_part").collect(), snapshot.collect())
    assert (len(book.describe().parts), book.describe().retired_files) == (1, [])
    assert book.deliveries() == deliveries
    assert spark.newSession().sql("SELECT count(*) FROM loans_master").first()[0] == 12
    assert compaction.compact(book) == 0


def test_compaction_skips_large_files(spark, book):
    large_batch = make_loans_df(spark, [{"issue_d": ISSUE_DATES[0]}]).withColumn(
        "id", explode(sequence(lit(1000).cast("long"), lit(30_999)))
    )
    small_files = book.data_files()
    book.append(large_batch, "large")
    large_files = book.data_files() - small_files
    assert compaction.compact(book, target_bytes=200_000) == len(small_files)
    assert large_files < book.data_files() and not small_files & book.data_files()
    assert book.read().count() == 30_012


def test_output_above_target_size_is_range_partitioned_by_id(spark, out):
    table = out.loans()
    base_loan = make_loans_df(spark, [{"issue_d": ISSUE_DATES[0]}])
    for batch_id in range(6):
        ids = sequence(lit(batch_id).cast("long"), lit(5999), lit(6))
        table.append(base_loan.withColumn("id", explode(ids)), str(batch_id))
    max_bytes = max(
        file.size for file in files.list_files(spark, f"{table.path}/*/*/*.parquet")
    )
    assert compaction.compact(table, target_bytes=4 * max_bytes + 1) == 6
    id_ranges = (
        table.read("data_file").groupBy("data_file").agg(F.min("id"), F.max("id"))
    )
    (first_min, first_max), (second_min, second_max) = sorted(
        row[1:] for row in id_ranges.collect()
    )
    assert (first_min, first_max + 1, second_max, table.read().count()) == (
        0,
        second_min,
        5999,
        6000,
    )


def test_interrupted_compaction_leaves_table_unchanged(book, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    rows = book.read().collect()
    files_before = book.data_files()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write_text", fail_write)
        compaction.compact(book)
    assert book.data_files() == files_before
    assert compaction.compact(book) == len(files_before)
    assert_same_rows(book.read().collect(), rows)


def test_compacting_empty_table_is_noop(spark, out):
    out.loans().replace(make_loans_df(spark, []))
    assert compaction.compact_and_audit(out.loans()).collect() == []


def test_append_stays_idempotent_after_compaction(spark, out, book):
    tape = make_tape_df(spark, [{"issue_d": "Mar-2019"}] * 2, 500)
    census = make_single_area_census(spark)
    audit = loading.append_delivery(tape, census, out).collect()
    assert compaction.compact(book) == 10
    assert_same_rows(loading.append_delivery(tape, census, out).collect(), audit)
    assert sum(row.rows_added for row in audit) == 2


def test_tailer_auto_compacts_and_merge_preserves_lineage_of_unchanged_rows(
    spark, out, follower, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "PARTS_BETWEEN_RUNS", 3)
    text = "id,grade\n"
    for loan_id in (1, 2, 3):
        text += f"{loan_id},A\n"
        (tmp_path / "tapes" / "t.csv").write_text(text)
        assert follower.run() == 1
    assert (len(out.loans().data_files()), follower.run()) == (1, 0)
    loading.merge_delivery(
        make_tape_df(spark, [{"id": "2", "grade": "B"}]),
        make_single_area_census(spark),
        out,
    )
    assert_same_rows(
        follower.read().select("id", "grade", "line_no", "run_no").collect(),
        [(1, "A", 2, 1), (2, "B", None, None), (3, "A", 4, 3)],
    )


def test_compaction_of_compressible_data_bounds_task_rows_and_is_idempotent(
    spark, out, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_ROWS_PER_TASK", 1_500, raising=False)
    table = out.loans()
    base_loan = make_loans_df(spark, [{"issue_d": ISSUE_DATES[0]}])
    for batch_id in range(13):
        ids = sequence(lit(batch_id).cast("long"), lit(4_499), lit(13))
        table.append(base_loan.withColumn("id", explode(ids)), str(batch_id))
    assert compaction.compact(table) == 13
    row_counts = [
        n for _, n in table.read("data_file").groupBy("data_file").count().collect()
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 4_500 and max(row_counts) < 2_000
    assert compaction.compact(table) == 0
