"""Tests for the state table of latest loan versions used by the grade-risk stream."""

import random
from datetime import UTC, datetime

import pytest

from loanrisk.operators.small_tables import literal_table
from loanrisk.session import changed_settings
from loanrisk.sources.stored_table import StoredTable
from loanrisk.streaming import loan_versions
from loanrisk.streaming.loan_versions import BUCKETS_SETTING, LoanVersions

SCHEMA = "id bigint, grade string, received_at timestamp, row_no bigint"


@pytest.fixture
def versions(spark, tmp_path):
    with changed_settings(spark, {BUCKETS_SETTING: "6"}):
        return LoanVersions(spark, str(tmp_path / "versions"))


def make_versions_df(spark, rows):
    """Build a DataFrame from (id, grade, day received, row number) tuples."""
    timestamped_rows = [
        (loan_id, grade, datetime(2025, 1, day, tzinfo=UTC), n)
        for loan_id, grade, day, n in rows
    ]
    return literal_table(spark, timestamped_rows, SCHEMA)


def test_changes_track_latest_version_across_compactions(spark, versions, monkeypatch):
    monkeypatch.setattr(loan_versions, "MAX_WRITES_PER_BUCKET", 2)
    rng, latest = random.Random(3), {}
    for batch in range(5):
        row_numbers = range(100 * batch, 100 * batch + 80)
        rows = [
            (rng.randrange(40), rng.choice("ABC"), rng.randint(1, 3), n)
            for n in row_numbers
        ]
        before = dict(latest)
        for row in rows:
            latest[row[0]] = max(
                latest.get(row[0], row), row, key=lambda version: version[2:]
            )
        expected = [
            (*row[:2], -1) for loan_id, row in before.items() if latest[loan_id] != row
        ]
        expected += [
            (*row[:2], 1)
            for loan_id, row in latest.items()
            if before.get(loan_id) != row
        ]
        with versions.updating(
            make_versions_df(spark, rows), f"batch-{batch}"
        ) as changes:
            assert sorted(changes.select("id", "grade", "sign").collect()) == sorted(
                expected
            )
    assert versions.table.read().count() < 2 * len(latest)
    with versions.updating(make_versions_df(spark, rows), "again") as changes:
        assert changes.count() == 0


def test_small_batch_reads_and_writes_one_bucket_without_python_udfs(
    spark, versions, monkeypatch
):
    with versions.updating(
        make_versions_df(spark, [(n, "A", 1, n) for n in range(300)]), "first"
    ):
        pass
    reopened = LoanVersions(spark, versions.table.path)
    files_before = versions.table.data_files()
    files_read, original_read = [], StoredTable.read

    def spy_read(table, *args, data_files=None):
        files_read.extend(data_files)
        return original_read(table, *args, data_files=data_files)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    with reopened.updating(
        make_versions_df(spark, [(7, "B", 2, 0)] * 50), "second"
    ) as changes:
        assert sorted(changes.select("sign", "grade").collect()) == [
            (-1, "A"),
            (1, "B"),
        ]
        plan = changes._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in ("Python", "Pandas", "Arrow") if node in plan]
    (new_file,) = reopened.table.data_files() - files_before
    assert len({path.split("/")[1] for path in files_before}) == 6
    assert {path.split("/")[1] for path in files_read} == {new_file.split("/")[1]}


def test_update_is_not_committed_on_exception(spark, versions):
    with pytest.raises(OSError), versions.updating(
        make_versions_df(spark, [(1, "A", 1, 1)]), "first"
    ):
        raise OSError("stopped")
    assert not versions.table.exists()
