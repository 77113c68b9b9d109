"""A manifest-based Parquet table with atomic commits.

    <path>/_table.json
    <path>/part=<name>/issue_year=<year>/...

Each write creates a new part, which becomes visible once it is listed in the manifest, so an
interrupted job leaves the table unchanged. Concurrent writers are not supported. Unreferenced files
remain available to active readers until the table's owner removes them.

``notes`` are lineage columns that record how rows were ingested. They are stored with the rows of
a write, but are excluded from the table schema and read only on request.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_extract, spark_partition_id

from loanrisk.schema import LOAN_TABLE
from loanrisk.sources import files

# Matches a data file's path relative to the table root.
DATA_FILE_PATTERN = "part=[0-9a-f]{32}/.+"

# The part a row was first written to. Stored as a lineage column when the row is rewritten.
FIRST_PART = "first_part"


@dataclass
class TableManifest:
    """A table's schema and parts, and the progress of the jobs that write to it."""

    columns: dict[str, str]
    notes: dict[str, str] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    retired_files: list[str] = field(default_factory=list)
    deliveries: dict[str, str] = field(default_factory=dict)
    progress: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A handle to the table stored at a path.

    ``folders`` maps partition columns to integer SQL expressions. Within a partition, rows are
    sorted by ``key``, so filters on it can skip most data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    folders: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._description_path)

    def describe(self) -> TableManifest:
        """Read the current manifest."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return TableManifest(
            **json.loads(files.read_text(self.spark, self._description_path))
        )

    def deliveries(self) -> dict[str, str]:
        """Map each delivery committed since the last overwrite to the part it was written to."""
        return self.describe().deliveries if self.exists() else {}

    def progress(self) -> dict[str, dict]:
        """Return the latest progress committed by each job since the last overwrite."""
        return self.describe().progress if self.exists() else {}

    def replace(
        self, df: DataFrame, *deliveries: str, notes: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with the given rows."""
        manifest = TableManifest(dict(df.drop(*notes).dtypes))
        self._add_part(manifest, self._in_key_ranges(df), notes, deliveries)

    def append(
        self,
        df: DataFrame,
        *deliveries: str,
        notes: Sequence[str] = (),
        progress: Mapping[str, dict] | None = None,
    ) -> None:
        """Append rows and record job progress, unless all the deliveries are already committed."""
        manifest = (
            self.describe()
            if self.exists()
            else TableManifest(dict(df.drop(*notes).dtypes))
        )
        if manifest.parts and set(deliveries) <= set(manifest.deliveries):
            return
        manifest.progress |= progress or {}
        rebalanced_df = self._filed(df).hint("rebalance", *self.folders)
        self._add_part(manifest, rebalanced_df, notes, deliveries)

    def exchange(
        self,
        data_files: Collection[str],
        df: DataFrame,
        notes: Sequence[str] = (),
        num_partitions: int | None = None,
    ) -> str:
        """Replace only the given data files with ``df`` and return the ID of the new part.

        Parts with no remaining files are dropped from the manifest so readers stop listing them.
        """
        manifest = self.describe()
        active_parts = {
            part_of(name) for name in self.data_files().difference(data_files)
        }
        manifest.parts = [part for part in manifest.parts if part in active_parts]
        retired_files = (*manifest.retired_files, *data_files)
        manifest.retired_files = [
            name for name in retired_files if part_of(name) in active_parts
        ]
        return self._add_part(
            manifest, self._in_key_ranges(df, num_partitions), notes, ()
        )

    def data_files(self) -> set[str]:
        """Return the paths of the active data files, relative to the table root."""
        return self._data_files(self.describe())

    def read(
        self, *extra_cols: str, data_files: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given data files.

        ``extra_cols`` may name lineage columns, partition columns, ``part``, ``first_part`` and
        ``data_file``.
        """
        manifest = self.describe()
        if data_files is None and manifest.retired_files:
            data_files = self._data_files(manifest)
        data_file = regexp_extract("_metadata.file_path", DATA_FILE_PATTERN, 0)
        lineage = {"data_file": data_file, FIRST_PART: coalesce(FIRST_PART, "part")}
        return (
            self._scan(manifest, data_files)
            .withColumns(lineage)
            .select(*manifest.columns, *extra_cols)
        )

    def read_to_rewrite(
        self, data_files: Collection[str]
    ) -> tuple[DataFrame, list[str]]:
        """Read data files with ``data_file`` and the lineage columns a rewrite must preserve.

        Return the DataFrame and the names of those lineage columns.
        """
        lineage_cols = sorted({*self.describe().notes, FIRST_PART})
        return (
            self.read("data_file", *lineage_cols, data_files=data_files),
            lineage_cols,
        )

    def _scan(
        self, manifest: TableManifest, paths: Collection[str] | None = None
    ) -> DataFrame:
        paths = [f"part={part}" for part in manifest.parts] if paths is None else paths
        dtypes = (
            manifest.columns | manifest.notes | {FIRST_PART: "string", "part": "string"}
        )
        dtypes |= dict.fromkeys(self.folders, "int")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{path}" for path in sorted(paths)))

    def _data_files(self, manifest: TableManifest) -> set[str]:
        paths = {
            re.search(DATA_FILE_PATTERN, uri)[0]
            for uri in self._scan(manifest).inputFiles()
        }
        return paths.difference(manifest.retired_files)

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: expr(sql) for name, sql in self.folders.items()})

    def _in_key_ranges(
        self, df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Range-partition so each file covers a key range. Split hot keys by input partition ID."""
        if not self.key:
            return self._filed(df)
        salted_df = self._filed(df).withColumn("_task", spark_partition_id())
        count_arg = [num_partitions] if num_partitions else []
        return salted_df.repartitionByRange(
            *count_arg, *self.folders, self.key, "_task"
        ).drop("_task")

    def _add_part(
        self,
        manifest: TableManifest,
        df: DataFrame,
        notes: Sequence[str],
        deliveries: Sequence[str],
    ) -> str:
        actual = df.drop(*notes, *self.folders).dtypes
        expected = list(manifest.columns.items())
        if actual != expected:
            schema_diff = sorted(set(actual) ^ set(expected)) or "their order"
            raise ValueError(
                f"The rows' columns differ from those of {self.path} in {schema_diff}"
            )
        part = uuid.uuid4().hex
        sorted_df = df.sortWithinPartitions(*self.folders, self.key) if self.key else df
        sorted_df.write.partitionBy(*self.folders).parquet(f"{self.path}/part={part}")
        manifest.parts.append(part)
        manifest.notes |= dict(df.select(*notes).dtypes)
        manifest.deliveries |= dict.fromkeys(deliveries, part)
        files.write_text(
            self.spark, self._description_path, json.dumps(asdict(manifest))
        )
        return part

    @property
    def _description_path(self) -> str:
        return f"{self.path}/_table.json"


def loan_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the loan table that load, append, merge and streaming jobs share in ``output_dir``."""
    return StoredTable(
        spark, f"{output_dir}/{LOAN_TABLE}", {"issue_year": "year(issue_d)"}, "id"
    )


def part_of(data_file: str) -> str:
    """Return a data file's part ID, which identifies the write that produced it."""
    return data_file.partition("/")[0].removeprefix("part=")
