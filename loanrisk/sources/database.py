"""Publish tables to a relational database over JDBC and read loan tables in parallel."""

import logging
import math
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from loanrisk.concurrency import run_together
from loanrisk.schema import LOAN_COLUMNS, LOAN_TABLE, LOAN_TYPES
from loanrisk.sources import files
from loanrisk.workspace import is_local, scratch_folder

SETTINGS_PREFIX = "spark.loanrisk.jdbc."

# Config key that overrides the default loan table name in the database.
TABLE_SETTING = "spark.loanrisk.database.table"

ROWS_PER_TRANSACTION = 500_000

# Number of id histogram buckets used to split reads into ranges with similar row counts.
_ID_STEPS = 4096

# Rename syntax for dialects without the usual statement. ``name`` is the unqualified table name.
_RENAME_SQL_TEMPLATES = {
    "db2": "RENAME TABLE {old} TO {name}",
    "derby": "RENAME TABLE {old} TO {name}",
    "mariadb": "RENAME TABLE {old} TO {new}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{name}'",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL, Spark JDBC options and a connection limit."""

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database named by ``spark.loanrisk.jdbc.url``, if any.

        Other settings with that prefix, such as ``user`` and ``connections``, go with it.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = options.pop("connections", cls.connections)
        return cls(url, options, int(connections))

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> "Database":
        """Return an embedded Derby database in a local folder, accessible only to this process."""
        location = urlparse(folder)
        if not is_local(spark) or location.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database every executor can reach"
            )
        # Derby would otherwise write its log to the working directory.
        log_path = f"{location.path}/derby.log"
        if not files.exists(spark, log_path):
            files.write_text(spark, log_path, "")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_path
        )
        return cls(f"jdbc:derby:{location.path}/derby;create=true")

    def publish(self, df: DataFrame, table: str, max_attempts: int = 2) -> None:
        """Overwrite the table with ``df``, verify the row count and create an index on ``id``.

        Rows are staged in size-limited files without a shuffle, and each file is inserted in one
        transaction. If an executor is lost just after committing, its file is inserted twice;
        the row count check detects this and the whole write is retried.

        Rows are loaded into a staging table that replaces the target only once it is complete.
        A failed publish therefore leaves the target unchanged, and readers never see partial data.
        """
        spark = df.sparkSession
        expected_count = df.count()
        staging_dir = scratch_folder(spark)
        staging_table = _unique_table_name(table)
        rows_per_file = min(
            ROWS_PER_TRANSACTION, math.ceil(expected_count / self.connections)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)

        def insert_file(file: files.FileInfo) -> None:
            batch_df = spark.read.schema(df.schema).parquet(file.pattern).coalesce(1)
            batch_df.write.jdbc(self.url, staging_table, "append", self.options)

        insert_tasks = [
            partial(insert_file, file) for file in files.list_files(spark, staging_dir)
        ]
        try:
            for _ in range(max_attempts):
                df.limit(0).write.jdbc(
                    self.url, staging_table, "overwrite", self.options
                )
                run_together(spark, insert_tasks, self.connections)
                if (actual_count := self.count(spark, staging_table)) == expected_count:
                    return self._take_over(spark, staging_table, table)
                _log.warning(
                    "%s holds %d rows instead of %d",
                    staging_table,
                    actual_count,
                    expected_count,
                )
            raise RuntimeError(
                f"{table} was left as it is: its {expected_count} rows did not all arrive"
            )
        finally:
            if self._exists(spark, staging_table):
                self._run(spark, [f"DROP TABLE {staging_table}"])

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._ask(spark, f"SELECT COUNT(*) AS n FROM {table}")[0][0]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the loan columns from any table without modifying the database.

        Column names are matched case-insensitively and values are cast to the loan schema.
        Predicate pushdown is disabled because string comparison differs between databases.
        Raises ValueError if a column is missing.
        """
        options = {"fetchsize": "10000", **self.options, "pushDownPredicate": "false"}
        columns = {
            c.lower(): c
            for c in spark.read.jdbc(self.url, table, properties=options).columns
        }
        if missing_columns := [name for name in LOAN_COLUMNS if name not in columns]:
            raise ValueError(f"{table} lacks the columns {missing_columns}")
        predicates = self._id_ranges(spark, table, self._quoted(spark, columns["id"]))
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return df.select(
            *(
                col(name).cast(LOAN_TYPES.get(name, "double")).alias(name)
                for name in LOAN_COLUMNS
            )
        )

    def _id_ranges(self, spark: SparkSession, table: str, id_col: str) -> list[str]:
        """Build JDBC partition predicates. Each row matches exactly one, even if its id is null."""
        [(min_id, max_id)] = self._ask(
            spark, f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}"
        )
        bucket_width = (int(max_id or 0) - int(min_id or 0)) // _ID_STEPS + 1
        bucket_sql = f"SELECT {id_col} AS k, FLOOR({id_col} / {bucket_width}) AS s FROM {table} WHERE {id_col} IS NOT NULL"
        buckets = self._ask(
            spark,
            f"SELECT MIN(k) AS lo, COUNT(*) AS n FROM ({bucket_sql}) ids GROUP BY s",
        )
        rows_per_partition = sum(count for _, count in buckets) / self.connections
        bounds = []
        cumulative_rows = 0
        for first_id, count in sorted(buckets):
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(first_id)
            cumulative_rows += count
        if not bounds:
            return ["1 = 1"]
        inner_predicates = (
            f"{id_col} >= {start} AND {id_col} < {end}"
            for start, end in pairwise(bounds)
        )
        return [
            f"{id_col} < {bounds[0]} OR {id_col} IS NULL",
            *inner_predicates,
            f"{id_col} >= {bounds[-1]}",
        ]

    def _take_over(self, spark: SparkSession, staging_table: str, table: str) -> None:
        """Swap in the staging table and index ``id`` to avoid a full table scan per reader."""
        unqualified_name = table.rpartition(".")[2]
        self._run(
            spark,
            [
                *([f"DROP TABLE {table}"] if self._exists(spark, table) else []),
                _renaming(self.url, staging_table, table),
                f"CREATE INDEX {unqualified_name}_by_id ON {table} ({self._quoted(spark, 'id')})",
            ],
        )

    def _run(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements in one transaction. Atomicity requires transactional DDL support."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _exists(self, spark: SparkSession, table: str) -> bool:
        jdbc_utils = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        with self._connection(spark) as connection:
            return jdbc_utils.tableExists(connection, self._jdbc_options(spark, table))

    def _connection(self, spark: SparkSession) -> closing[JavaObject]:
        """Open a driver-side connection using Spark's JDBC connection factory."""
        options = self._jdbc_options(spark, LOAN_TABLE)
        return closing(self._dialect(spark).createConnectionFactory(options).apply(-1))

    def _jdbc_options(self, spark: SparkSession, table: str) -> JavaObject:
        jvm = spark._jvm
        options = self.options | {"url": self.url, "dbtable": table}
        jdbc_package = jvm.org.apache.spark.sql.execution.datasources.jdbc
        return jdbc_package.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(options))

    def _ask(self, spark: SparkSession, query: str) -> list[Row]:
        return spark.read.jdbc(
            self.url, f"({query}) asked", properties=self.options
        ).collect()

    def _quoted(self, spark: SparkSession, identifier: str) -> str:
        return self._dialect(spark).quoteIdentifier(identifier)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)


def _unique_table_name(table: str) -> str:
    """Generate a unique table name in the same schema as ``table``."""
    return f"{table}_{uuid.uuid4().hex[:12]}"


def _renaming(url: str, old_name: str, new_name: str) -> str:
    template = _RENAME_SQL_TEMPLATES.get(
        url.split(":")[1], "ALTER TABLE {old} RENAME TO {name}"
    )
    return template.format(old=old_name, new=new_name, name=new_name.rpartition(".")[2])
