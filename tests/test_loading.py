"""Full loads, appends, merges and the tables they store, also after a stopped run."""

import json
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from loanrisk import cli
from loanrisk.jobs import loading, scripts
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators.deliveries import id_pushdown_filter, list_tape_files
from loanrisk.plans import ingest, portfolio
from loanrisk.schema import CENSUS_YEARS, LOAN_COLUMNS
from loanrisk.session import changed_settings
from loanrisk.sources import files
from loanrisk.sources.database import Database
from tests.support import (
    assert_same_rows,
    make_loans_df,
    make_single_area_census,
    read_csv,
    make_tape_df,
)


class SimulatedCrash(Exception):
    """Stands for the job being killed."""


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Runs an action so that it ends after writing its rows but before making them count."""

    def stop(*_):
        raise SimulatedCrash

    def run(action):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(files, "write_text", stop)
            action()

    return run


@pytest.fixture
def book(spark, out):
    stored = [
        {"id": 1, "grade": "A", "issue_d": date(2018, 3, 1), "funded_amnt": 10.0},
        {"id": 2, "grade": "B", "issue_d": date(2018, 4, 1), "funded_amnt": 20.0},
        {"id": 2, "grade": "B", "issue_d": date(2018, 4, 1), "funded_amnt": 20.0},
        {"id": 3, "grade": "C"},
        {"id": 3, "grade": "C"},
    ]
    out.loans().replace(make_loans_df(spark, stored))
    return out.loans()


@pytest.fixture
def delivery(spark):
    early = datetime(2025, 1, 1, tzinfo=UTC)
    late = datetime(2025, 2, 1, tzinfo=UTC)
    loan = {"issue_d": "Apr-2018", "funded_amnt": "5"}
    rows = [
        {**loan, "id": "002", "grade": "D", "received_at": late},
        {**loan, "id": "2", "grade": "E", "received_at": early},
        {**loan, "id": "9", "grade": "F"},
        {**loan, "id": "9", "grade": "G"},
    ]
    return make_tape_df(spark, rows)


@pytest.fixture
def csv_data(tmp_path):
    """Raw CSV inputs. The footer and the broken line are made up for the tests."""
    folder = tmp_path / "data"
    (folder / "loan_tape.csv").mkdir(parents=True)
    (folder / "loan_tape.csv" / "first.csv").write_text(
        'id,funded_amnt,zip_code,issue_d\n1,100,047xx,Dec-2018\n2,"1\nTotal: 100\n'
    )
    (folder / "loan_tape.csv" / "second.csv").write_text(
        'issue_d,zip_code,note,id\nJan-2019,999xx,"a, b",3\n'
    )
    for year in CENSUS_YEARS:
        (folder / f"census_{year}.csv").write_text(
            f'GEO_ID,S2503_C01_013E,S2503_C01_024E\nGeography,x,y\n8600000US04712,{year},"2,500-"\n'
        )
    return folder


def test_a_load_from_csv_is_stored_audited_and_queryable(spark, csv_data, out):
    for _ in range(2):
        loans = ingest.load_loans_master(spark, str(csv_data), out.root)
        shown = loans.select(
            "row_no", "id", "funded_amnt", "zip_code", "median_income_2024"
        )
        assert_same_rows(
            shown.collect(), [(2, 1, 100.0, "047", 2024.0), (6, 3, 100.0, "999", None)]
        )
    assert loans.columns == ["row_no", *LOAN_COLUMNS]
    assert spark.table("loans_master").columns == list(LOAN_COLUMNS)
    assert spark.sql(
        "SELECT id FROM loans_master_by_year WHERE issue_year = 2019"
    ).first() == (3,)
    audit = read_csv(out.folder("load/audit"))
    assert [(r["id"], r["stored_rows"], r["dropped_rows"]) for r in audit] == [
        ("1", "2", "1"),
        ("3", "2", "1"),
    ]
    (rejected,) = read_csv(out.folder("load/rejected_lines"))
    assert rejected["file_path"].endswith("first.csv") and rejected["line_no"] == "3"


def test_a_loaded_table_takes_deliveries_and_serves_reports(spark, csv_data, out):
    loading.load_loans(
        make_tape_df(spark, [{"id": "3"}, {"id": "4"}]),
        make_single_area_census(spark),
        out,
    )
    ingest.merge_tape_into_master(spark, str(csv_data), out.root)
    assert portfolio.portfolio_snapshot(spark, out.root).first().total_loans == 3
    ingest.append_tape_to_master(spark, str(csv_data), out.root)
    assert portfolio.portfolio_snapshot(spark, out.root).first().total_loans == 5


def test_an_absent_input_fails_before_anything_is_written(
    spark, csv_data, tmp_path, out
):
    partial = tmp_path / "partial"
    shutil.copytree(csv_data, partial, ignore=shutil.ignore_patterns("census_2023.csv"))
    with pytest.raises(FileNotFoundError, match="census_2023"):
        ingest.load_loans_master(spark, str(partial), out.root)
    assert not Path(out.root).exists()


def test_census_features_replace_those_of_an_earlier_run(spark, csv_data, out):
    loading.prepare_census(make_single_area_census(spark), out)
    features = ingest.prepare_census_features(spark, str(csv_data), out.root)
    assert_same_rows(features.collect(), [("04712", 2024.0, 0.0, 1 / 2022, 1 / 2023)])


def test_a_delivery_is_appended_once_despite_stops_and_repeats(
    spark, book, delivery, out, stop_before_commit
):
    census = make_single_area_census(spark)
    stop_before_commit(lambda: loading.append_delivery(delivery, census, out))
    assert book.read().count() == 5
    for tape in (delivery, delivery.repartition(3)):
        audit = loading.append_delivery(tape, census, out).collect()
        assert_same_rows(audit, [(2018, 3, 4, 7, 3, 70.0), (None, 2, 0, 2, 1, None)])
    assert (
        list_tape_files(delivery)[0].delivery
        != list_tape_files(delivery.replace("G", "A"))[0].delivery
    )


def test_a_merge_takes_the_newest_row_and_can_be_repeated(
    spark, book, delivery, out, stop_before_commit
):
    census = make_single_area_census(spark)
    before = book.read().collect()
    stop_before_commit(lambda: loading.merge_delivery(delivery, census, out))
    assert_same_rows(book.read().collect(), before)

    merged = loading.merge_delivery(delivery, census, out).select(
        "id", "grade", "change_type"
    )
    expected = [
        (1, "A", "kept"),
        (2, "D", "updated"),
        (9, "G", "inserted"),
        *[(3, "C", "kept")] * 2,
    ]
    assert_same_rows(merged.collect(), expected)
    once = book.read().collect()
    loading.merge_delivery(delivery, census, out)
    assert_same_rows(book.read().collect(), once)
    assert book.read().columns == list(LOAN_COLUMNS)


def test_a_growing_folder_is_appended_file_by_file(spark, csv_data, out):
    out.loans().replace(make_loans_df(spark, []))
    ingest.append_tape_to_master(spark, str(csv_data), out.root)
    (csv_data / "loan_tape.csv" / "earlier.csv").write_text("id\n7\n7\n")
    for _ in range(2):
        ingest.append_tape_to_master(spark, str(csv_data), out.root)
        assert sorted(row.id for row in spark.table("loans_master").collect()) == [
            1,
            3,
            7,
            7,
        ]


def test_a_merge_writes_only_the_files_that_hold_a_restated_loan(spark, book, out):
    def held():
        return {(row.id, row.data_file) for row in book.read("data_file").collect()}

    census, before = make_single_area_census(spark), held()
    loading.merge_delivery(make_tape_df(spark, [{"id": "3"}]), census, out)
    assert {id for id, _ in before - held()} == {3}
    before = held()
    merged = loading.merge_delivery(make_tape_df(spark, [{"id": "8"}]), census, out)
    assert before < held()
    changes = dict(merged.select("id", "change_type").collect())
    assert changes == {1: "kept", 2: "kept", 3: "kept", 8: "inserted"}


def test_a_script_is_divided_at_semicolons_outside_comments_and_quotes():
    first = "-- it's; one\nSELECT ';', \"a\\\";\""
    second = "SELECT 1 /* ; */ AS `b;`"
    assert scripts.split_statements(f"{first};;\n{second}; -- the end;\n/* ; */") == [
        first,
        second,
    ]


def test_a_session_that_ran_no_load_queries_the_current_table(
    spark, book, delivery, out, tmp_path
):
    other = Outputs.at(spark.newSession(), out.root)
    script = "SELECT count(*) AS n FROM loans_master; SELECT * FROM loans_master WHERE id = 9"
    assert [result.first() for result in scripts.run_script(script, other)] == [
        (5,),
        None,
    ]
    loading.merge_delivery(
        delivery.filter("id = '9'"), make_single_area_census(spark), out
    )
    counted, new = scripts.run_script(script, other)
    assert (counted.first().n, new.first().grade, new.columns) == (
        6,
        "G",
        list(LOAN_COLUMNS),
    )

    (tmp_path / "mine.sql").write_text(script)
    assert cli.main(["sql", str(tmp_path / "mine.sql"), "--out", out.root]) == 0
    assert read_csv(out.folder("sql/mine/statement_1")) == [{"n": "6"}]
    for name, folder in (("absent.sql", out.root), ("mine.sql", str(tmp_path))):
        with pytest.raises(FileNotFoundError):
            cli.main(["sql", str(tmp_path / name), "--out", folder])


def test_comments_may_be_nested(spark, book, out):
    script = "/* a /* b */ ; c */ SELECT count(*) FROM loans_master; /* only /* a; */ comment */"
    assert [result.first() for result in scripts.run_script(script, out)] == [(5,)]
    with pytest.raises(ValueError, match="within a comment"):
        scripts.split_statements("SELECT 1; /* a /* b */")


def test_plain_sql_in_any_session_follows_every_write(spark, delivery, out):
    other = spark.newSession()
    census = make_single_area_census(spark)

    def grades():
        return "".join(sorted(grade for (grade,) in other.sql(query).collect()))

    query = "SELECT grade FROM loans_master"
    loading.load_loans(
        make_tape_df(spark, [{"grade": "A"}, {"grade": "B"}]), census, out
    )
    assert grades() == "AB"
    loading.append_delivery(delivery.filter("id = '9'"), census, out)
    assert grades() == "ABFG"
    loading.merge_delivery(delivery, census, out)
    assert grades() == "ADG"
    assert not other.catalog.getTable("loans_master").isTemporary
    assert other.table("loans_master").dtypes == out.loans().read().dtypes
    assert (
        other.table("loans_master_by_year").filter("issue_year IS NULL").first().grade
        == "A"
    )


def test_a_retired_file_of_a_part_still_in_use_is_hidden_from_sql(
    spark, book, delivery, out
):
    loading.merge_delivery(delivery, make_single_area_census(spark), out)
    assert book.describe().retired_files
    assert_same_rows(
        spark.newSession().table("loans_master").collect(), book.read().collect()
    )


def test_any_script_runs_on_a_fresh_copy_before_the_merge_also_in_a_rerun(
    spark, csv_data, out
):
    stored = [
        {"id": n, "loan_amnt": 10.0 * n, "issue_d": date(2020, 1, 1)} for n in (1, 5, 9)
    ]
    make_loans_df(spark, stored).write.parquet(str(csv_data / "loans_master.parquet"))
    script = """
        SELECT 'all' AS segment, count(*) AS n, percentile(id, array(0.0, 1.0)) AS ends
        FROM loans_master;
        SELECT min(year(issue_d)) AS segment, 1 AS stage, 2 AS n, 3 AS N, NULL AS ends
        FROM loans_master
    """
    for _ in range(2):
        result = ingest.run_sql_on_book(spark, str(csv_data), out.root, script)
        assert result.columns == [
            "stage",
            "statement_no",
            "segment",
            "n",
            "ends",
            "stage_2",
            "N_2",
        ]
        assert [row[:5] for row in result.collect()] == [
            ("before", 1, "all", 3, [1.0, 9.0]),
            ("before", 2, "2020", 2, None),
            ("after", 1, "all", 4, [1.0, 9.0]),
            ("after", 2, "2018", 2, None),
        ]
    assert read_csv(out.folder("sql/after/statement_1"))[0]["ends"] == "[1.0,9.0]"


@pytest.mark.parametrize(
    "delivered", [[77_777], range(50_000, 53_000)], ids=["one", "a stretch"]
)
def test_a_merge_reads_only_the_stored_ids_near_those_delivered(spark, out, delivered):
    scattered = spark.range(200_000).selectExpr(
        "id * 7919 % 200000 AS id", "date'2020' AS issue_d"
    )
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        out.loans().replace(scattered)
        ids = make_loans_df(spark, [{"id": id} for id in delivered])
        near = out.loans().read().filter(id_pushdown_filter(ids))
        assert sorted(row.id for row in near.collect()) == list(delivered)
    scan = near._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


@pytest.mark.parametrize(
    "rows, dropped", [([], 0), ([{"id": "x"}], 1), ([{}, {"id": None}], 1)]
)
def test_the_dropped_rows_are_counted_in_the_only_pass_over_the_tape(
    spark, out, rows, dropped
):
    readings = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            readings.add(len(batch))
            yield batch

    tape = make_tape_df(spark, rows)
    loading.load_loans(
        tape.mapInArrow(counted, tape.schema), make_single_area_census(spark), out
    )
    assert readings.value == len(rows)
    report = Path(out.folder("load/dropped_rows.json"))
    assert json.loads(report.read_text()) == {"dropped_rows": dropped}
    assert loading.store_parsed_tape(tape, out).count() == len(rows) - dropped
    assert json.loads(report.read_text()) == {"dropped_rows": dropped}


def test_a_trial_load_takes_only_the_first_rows(spark, csv_data, out):
    loans = ingest.load_loans_master(spark, str(csv_data), out.root, trial_rows=2)
    assert [row.id for row in loans.collect()] == [1]


def test_another_schema_is_refused(spark, book):
    rows = make_loans_df(spark, [{}])
    for wrong in (rows.drop("dti"), rows.withColumn("id", rows.id.cast("int"))):
        with pytest.raises(ValueError, match="differ"):
            book.append(wrong, "wrong")
    assert book.read().count() == 5


def test_an_exchange_remembers_deliveries_and_a_replacement_forgets_them(spark, book):
    rows = make_loans_df(spark, [{}])
    book.append(rows, "monday")
    book.exchange(
        {row.data_file for row in book.read("data_file").collect()}, book.read()
    )
    book.append(rows, "monday")
    assert book.read().count() == 6
    book.replace(rows.limit(0))
    assert book.read().count() == 0
    book.append(rows, "monday")
    assert book.read().count() == 1


def test_a_table_that_was_never_stored_cannot_be_read(out):
    with pytest.raises(FileNotFoundError):
        out.loans().read()


def test_the_database_returns_odd_values_unchanged(spark, tmp_path):
    odd = {
        "id": 2**63 - 1,
        "emp_title": " Ünï 𝔁 'quoted' " * 3000,
        "zip_code": "007",
        "term": " 36 months ",
        "grade": "",
        "issue_d": date(1901, 2, 28),
        "dti": 0.1 + 0.2,
        "annual_inc": 1.7e308,
    }
    loans = make_loans_df(spark, [odd, odd, {}])
    database = Database.embedded(spark, str(tmp_path))
    database.publish(loans.limit(1), "loans")
    database.publish(loans, "loans")
    stored = database.read(spark, "loans")
    assert stored.dtypes == loans.dtypes
    assert sorted(stored.collect()) == sorted(loans.collect())
    assert spark.read.jdbc(database.url, "loans").columns == list(LOAN_COLUMNS)
    indexes = "(SELECT conglomeratename FROM sys.sysconglomerates) names"
    assert ("LOANS_BY_ID",) in spark.read.jdbc(database.url, indexes).collect()


def test_the_database_comes_from_settings_and_must_open(spark, tmp_path):
    assert Database.from_settings(spark) is None
    session = spark.newSession()
    session.conf.set("spark.loanrisk.jdbc.url", f"jdbc:nosuchdatabase:{tmp_path}")
    session.conf.set("spark.loanrisk.jdbc.connections", "3")
    database = Database.from_settings(session)
    assert database.connections == 3
    with pytest.raises(Py4JJavaError):
        database.publish(make_loans_df(spark, [{}]), "loans")


def test_a_wrong_row_count_in_the_database_is_an_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Database, "count", lambda *_: 2)
    with pytest.raises(RuntimeError, match="1 rows"):
        Database.embedded(spark, str(tmp_path)).publish(
            make_loans_df(spark, [{}]), "loans"
        )


@pytest.mark.parametrize("fault", ["while writing", "in the count", "in the renaming"])
def test_a_failed_publish_leaves_the_earlier_table_and_no_draft(
    spark, tmp_path, monkeypatch, fault
):
    database = Database.embedded(spark, str(tmp_path))
    seen = []
    database.publish(make_loans_df(spark, [{"id": 1}]), "risk.loans")

    def write_one_file(_, writes, __):
        writes[0]()
        seen.append(database.count(spark, "risk.loans"))
        raise SimulatedCrash

    target, stand_in, error = {
        "while writing": ("run_together", write_one_file, SimulatedCrash),
        "in the count": ("Database.count", lambda *_: 9, RuntimeError),
        "in the renaming": (
            "_renaming",
            lambda *_: "RENAME TABLE absent TO x",
            Py4JJavaError,
        ),
    }[fault]
    later = make_loans_df(spark, [{"id": 2}, {"id": 3}])
    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(f"loanrisk.sources.database.{target}", stand_in)
        database.publish(later, "risk.loans")
    assert seen == ([1] if error is SimulatedCrash else [])
    assert [row.id for row in database.read(spark, "risk.loans").collect()] == [1]
    tables = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    assert spark.read.jdbc(database.url, tables).collect() == [("LOANS",)]
    database.publish(later, "risk.loans")
    assert sorted(row.id for row in database.read(spark, "risk.loans").collect()) == [
        2,
        3,
    ]
