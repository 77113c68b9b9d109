"""Track the latest version of every loan a stream has seen, in a table bucketed by id.

A batch reads only the buckets its loans hash to and appends only new or newer versions. Superseded
versions remain until their bucket has accumulated enough writes to be compacted.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from loanrisk.operators.deliveries import (
    VERSION_ORDER,
    id_pushdown_filter,
    latest_versions,
)
from loanrisk.operators.partitioning import cached
from loanrisk.sources import files
from loanrisk.sources.stored_table import StoredTable, part_of

# Number of buckets for a new table. Defaults to the session's shuffle partition count.
BUCKETS_SETTING = "spark.loanrisk.stream.buckets"

MAX_WRITES_PER_BUCKET = 16


class LoanVersions:
    """A table of loan versions with ``id``, the ``VERSION_ORDER`` columns and any other columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        bucket_count_path = f"{folder}/_buckets.txt"
        if not files.exists(spark, bucket_count_path):
            default_buckets = spark.conf.get("spark.sql.shuffle.partitions")
            files.write_text(
                spark,
                bucket_count_path,
                spark.conf.get(BUCKETS_SETTING, default_buckets),
            )
        self._bucket = (
            f"int(pmod(xxhash64(id), {int(files.read_text(spark, bucket_count_path))}))"
        )
        self.table = StoredTable(spark, folder, {"bucket": self._bucket}, "id")

    @contextmanager
    def updating(self, batch_df: DataFrame, batch_name: str) -> Iterator[DataFrame]:
        """Yield the batch's changes, then commit the new versions once the ``with`` block succeeds.

        A change is a version with a ``sign``: -1 if it is retracted, and 1 if it is now the latest.
        Rows that are no newer than the stored version are ignored, so retries are idempotent.
        """
        latest_df = latest_versions(batch_df, batch_df.columns)
        with cached(latest_df), cached(self._changes(latest_df)) as changes_df:
            yield changes_df
            self.table.append(changes_df.filter("sign = 1").drop("sign"), batch_name)
        self._tidy()

    def _changes(self, latest_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return latest_df.withColumn("sign", lit(1))
        files_by_bucket = self._files_by_bucket()
        affected_buckets = latest_df.selectExpr(self._bucket).distinct().collect()
        stored_df = self.table.read(
            data_files=[
                name
                for (bucket,) in affected_buckets
                for name in files_by_bucket[bucket]
            ]
        )
        matched_df = stored_df.filter(id_pushdown_filter(latest_df)).join(
            latest_df.select("id"), "id", "left_semi"
        )
        current_df = latest_versions(matched_df, latest_df.columns)

        version_key = struct(*VERSION_ORDER)
        record = struct(*latest_df.columns)
        old_df = current_df.select(
            "id", version_key.alias("old_age"), record.alias("old")
        )
        return (
            latest_df.select("id", version_key.alias("age"), record.alias("new"))
            .join(old_df, "id", "left")
            .filter("old IS NULL OR age > old_age")
            .selectExpr("stack(2, -1, old, 1, new) AS (sign, version)")
            .filter("version IS NOT NULL")
            .select("version.*", "sign")
        )

    def _tidy(self) -> None:
        files_to_compact = [
            name
            for bucket_files in self._files_by_bucket().values()
            if len(set(map(part_of, bucket_files))) > MAX_WRITES_PER_BUCKET
            for name in bucket_files
        ]
        if files_to_compact:
            versions_df = self.table.read(data_files=files_to_compact)
            self.table.exchange(
                files_to_compact, latest_versions(versions_df, versions_df.columns)
            )

    def _files_by_bucket(self) -> dict[int, list[str]]:
        files_by_bucket = defaultdict(list)
        for name in self.table.data_files():
            files_by_bucket[int(re.search("/bucket=([0-9]+)/", name)[1])].append(name)
        return files_by_bucket
