import pytest

from loanrisk.jobs.outputs import Outputs
from loanrisk.session import create_spark_session
from tests.support import POLICY_CHARGED_OFF, POLICY_PAID, make_loans_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def out(spark, tmp_path):
    return Outputs.at(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def ten_loans(spark):
    """A portfolio small enough to check by hand. Grade C has no defaults; D has no mature loans."""
    rows = [
        ("A", "Fully Paid", 1000.0, 1100.0),
        ("A", POLICY_PAID, 2000.0, 2200.0),
        ("A", "Charged Off", 3000.0, 1200.0),
        ("A", "Current", 4000.0, 500.0),
        ("B", "Default", 1000.0, 1100.0),
        ("B", POLICY_CHARGED_OFF, 2000.0, 600.0),
        ("B", "Charged Off", 0.0, 0.0),
        ("B", "Fully Paid", 1000.0, 1200.0),
        ("C", "Fully Paid", 5000.0, 5500.0),
        ("D", "Late (31-120 days)", 1000.0, 100.0),
    ]
    columns = ("grade", "loan_status", "funded_amnt", "total_pymnt")
    return make_loans_df(spark, [dict(zip(columns, row)) for row in rows])
