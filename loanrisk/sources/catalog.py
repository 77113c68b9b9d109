"""Register the loan table in the Spark catalog.

An external table covers all files under the table path, and a view filters it to the active files.
Replacing the view is atomic, so queries never see a partial write. The catalog is shared by all
sessions in an application and by all applications that use the same metastore.
"""

import hashlib
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from loanrisk.schema import LOAN_TABLE
from loanrisk.sources import files
from loanrisk.sources.stored_table import DATA_FILE_PATTERN, StoredTable

# Config key for the target catalog database; defaults to the session's current database.
DATABASE_SETTING = "spark.loanrisk.catalog.database"

# View of the same rows that also exposes ``issue_year`` for partition pruning.
LOAN_TABLE_BY_YEAR = f"{LOAN_TABLE}_by_year"

_lock = threading.Lock()


def register_loan_table(loans: StoredTable) -> None:
    """Register the table's current snapshot as ``loans_master``, visible to all sessions."""
    spark, metadata = loans.spark, loans.describe()
    location = files.qualify_path(spark, loans.path)
    database = spark.conf.get(DATABASE_SETTING, None) or spark.catalog.currentDatabase()
    digest = hashlib.sha256(location.encode()).hexdigest()[:16]
    external_table = f"{database}.{LOAN_TABLE}_files_{digest}"
    schema_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in metadata.columns.items()
    )
    columns = ", ".join(f"`{name}`" for name in metadata.columns)
    active_filter = f"part IN ({_to_sql_literals(metadata.parts)})"
    if metadata.retired_files:
        file_expr = f"regexp_extract(_metadata.file_path, {_to_sql_literals([DATA_FILE_PATTERN])}, 0)"
        active_filter += (
            f" AND {file_expr} NOT IN ({_to_sql_literals(metadata.retired_files)})"
        )
    with _lock:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({schema_ddl}, part string, issue_year int) "
            f"USING parquet PARTITIONED BY (part, issue_year) LOCATION {_to_sql_literals([location])}"
        )
        spark.catalog.recoverPartitions(external_table)
        for name, select_list in (
            (LOAN_TABLE, columns),
            (LOAN_TABLE_BY_YEAR, f"{columns}, issue_year"),
        ):
            query = f"SELECT {select_list} FROM {external_table} WHERE {active_filter}"
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


@contextmanager
def held_still(loans: StoredTable) -> Iterator[None]:
    """Pin the loan views to the current snapshot within the block, isolated from other sessions."""
    snapshot_df = loans.read("issue_year")
    snapshot_df.createOrReplaceTempView(LOAN_TABLE_BY_YEAR)
    snapshot_df.drop("issue_year").createOrReplaceTempView(LOAN_TABLE)
    try:
        yield
    finally:
        for name in (LOAN_TABLE, LOAN_TABLE_BY_YEAR):
            loans.spark.catalog.dropTempView(name)


def _to_sql_literals(values: Iterable[str]) -> str:
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
