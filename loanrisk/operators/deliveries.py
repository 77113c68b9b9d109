"""Upsert a cleaned delivery into the stored loans and audit the result."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    struct,
    unix_micros,
    xxhash64,
    year,
)

from loanrisk.operators.small_tables import (
    literal_table,
    prepare_lookup,
    collect_within_limit,
)
from loanrisk.schema import LOAN_COLUMNS, TAPE_FIELDS

# Columns that order the versions of a loan; higher values are newer.
VERSION_ORDER = ("received_at", "row_no")

# Filter with an IN list for up to MAX_LISTED_IDS ids, and with about ID_RANGES ranges beyond that.
MAX_LISTED_IDS, ID_RANGES = 1000, 64


class TapeFile(NamedTuple):
    """Metadata for one tape file: its id, name, row range and content digest."""

    file_id: int | None
    name: str
    first_row: int
    last_row: int
    digest: int

    @property
    def delivery(self) -> str:
        """Delivery id built from the file's name and digest, independent of other tape files."""
        return f"{self.name}-{self.digest % 2**64:016x}"


def list_tape_files(tape: DataFrame) -> list[TapeFile]:
    """List the tape's files, named by id and earliest arrival time if ``file_name`` is absent."""
    fallback_name = concat_ws("@", "file_id", unix_micros(F.min("received_at")))
    name = F.min("file_name") if "file_name" in tape.columns else fallback_name
    file_stats = tape.groupBy("file_id").agg(
        name, F.min("row_no"), F.max("row_no"), _digest(tape)
    )
    return [TapeFile(*fields, int(digest)) for *fields, digest in file_stats.collect()]


def with_ingested_flag(df: DataFrame, last_rows: Mapping[int | None, int]) -> DataFrame:
    """Filter to the given files and flag rows up to each ``row_no`` offset as ``is_taken``."""
    offsets = literal_table(
        df.sparkSession, last_rows.items(), "_file bigint, _last bigint"
    )
    joined = df.join(prepare_lookup(offsets), col("file_id").eqNullSafe(col("_file")))
    return joined.withColumn("is_taken", col("row_no") <= col("_last")).drop(
        "_file", "_last"
    )


def ingested_digests(
    tape: DataFrame, last_rows: Mapping[int | None, int]
) -> dict[int | None, int]:
    """Compute each file's digest over its rows up to and including the given ``row_no``."""
    ingested = with_ingested_flag(tape, last_rows).filter("is_taken").groupBy("file_id")
    return {
        file_id: int(digest)
        for file_id, digest in ingested.agg(_digest(tape)).collect()
    }


def _digest(tape: DataFrame) -> Column:
    content = struct(*(name for name in TAPE_FIELDS if name in tape.columns)).cast(
        "string"
    )
    return F.sum(xxhash64(content).cast("decimal(28)"))


def id_pushdown_filter(loans: DataFrame) -> Column:
    """Build a compact predicate matching all ids in a stored or cached table, and few others.

    It can be pushed down to Parquet statistics, so scans of a table sorted by id skip other data.
    """
    if (
        id_rows := collect_within_limit(loans.select("id"), MAX_LISTED_IDS)
    ) is not None:
        return col("id").isin([row.id for row in id_rows])
    min_id, max_id = loans.agg(F.min("id"), F.max("id")).first()
    id_bucket = expr(f"id div {(max_id - min_id) // ID_RANGES + 1}")
    ranges = loans.groupBy(id_bucket).agg(F.min("id"), F.max("id")).collect()
    return reduce(or_, (col("id").between(low, high) for _, low, high in ranges))


def latest_versions(
    delivery: DataFrame, columns: Sequence[str] = LOAN_COLUMNS
) -> DataFrame:
    """Deduplicate by loan id, keeping the latest version.

    Spark applies the rank filter within each task before the shuffle, so a heavily duplicated
    loan contributes at most one shuffled row per task.
    """
    newest_first = Window.partitionBy("id").orderBy(*map(desc, VERSION_ORDER))
    ranked = delivery.withColumn("_age", row_number().over(newest_first))
    return ranked.filter(col("_age") == 1).select(*columns)


def restated_ids(stored: DataFrame, delivered_ids: DataFrame) -> DataFrame:
    """Return the distinct ``id`` and ``data_file`` pairs of stored loans that were redelivered."""
    return (
        stored.select("id", "data_file")
        .distinct()
        .join(delivered_ids, "id", "left_semi")
    )


def merge_loans(
    stored: DataFrame, incoming: DataFrame, restated: DataFrame
) -> DataFrame:
    """Upsert incoming loans, which must be unique by id, replacing all stored rows with that id.

    ``change_type`` marks each row as kept, updated or inserted. The wide stored rows are joined
    only to ``restated_ids``, on id and file, which limits skew to one file's rows per join key.
    """
    unchanged = stored.join(restated, ["id", "data_file"], "left_anti").drop(
        "data_file"
    )
    updates = restated.select("id", lit("updated").alias("change_type")).distinct()
    upserts = incoming.join(updates, "id", "left").fillna({"change_type": "inserted"})
    unchanged = unchanged.withColumn("change_type", lit("kept"))
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def audit_by_issue_year(loans: DataFrame, is_added: Column) -> DataFrame:
    """Report pre- and post-delivery row counts, distinct ids and funded amount by issue year."""
    return loans.groupBy(year("issue_d").alias("issue_year")).agg(
        count_if(~is_added).alias("rows_before"),
        count_if(is_added).alias("rows_added"),
        count("*").alias("rows_after"),
        countDistinct("id").alias("distinct_ids"),
        F.sum("funded_amnt").alias("total_funded"),
    )


def load_audit(loans: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return the lowest-id loans for spot checks, each with the table's total row count."""
    audit_cols = ["id", "loan_amnt", "grade", "zip_code"]
    sample = (
        loans.select(*audit_cols)
        .orderBy(*map(asc_nulls_last, audit_cols))
        .limit(sample_size)
    )
    return sample.withColumn("stored_rows", loans.agg(count("*")).scalar())
