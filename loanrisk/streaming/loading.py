"""Clean, and optionally score, each loan as it arrives.

Both streams are stateless. Each sink records which batches it has committed, so a restart
neither loses nor duplicates rows.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanrisk.jobs.compaction import compact_if_needed
from loanrisk.models.boosting import PdModel
from loanrisk.operators.cleaning import (
    FillRules,
    parse_tape,
    with_census,
    with_standard_titles,
)
from loanrisk.operators.partitioning import cached
from loanrisk.operators.small_tables import literal_table
from loanrisk.schema import LOAN_COLUMNS, LOAN_SCHEMA
from loanrisk.sources import files
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.stored_table import FIRST_PART, StoredTable
from loanrisk.streaming.inbox import Inbox, start, stream_id

SCORE_TYPES = {
    "row_no": "bigint",
    "id": "bigint",
    "grade": "string",
    "predicted_pd": "double",
    "predicted_default": "int",
}

_RULES_FILE = "fill_rules.json"


def start_loading(
    inbox: Inbox,
    prefixes: DataFrame,
    table: StoredTable,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append incoming loans, enriched from ``census_by_zip3``, to the loan table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_df, f"{stream_id(table.spark, folder)}-{batch_id}", notes=["row_no"]
        )
        compact_if_needed(table)
        register_loan_table(table)

    loans_df = _build_loan_stream(inbox, prefixes, folder)
    return start(loans_df.writeStream.foreachBatch(append_batch), folder, every)


def start_scoring(
    inbox: Inbox,
    prefixes: DataFrame,
    model: PdModel,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the default probability of each incoming loan to a table in ``folder``."""
    scores_df = model.score(_build_loan_stream(inbox, prefixes, folder)).select(
        *SCORE_TYPES
    )
    writer = scores_df.writeStream.format("parquet").option("path", f"{folder}/table")
    return start(writer, folder, every)


def read_loans(table: StoredTable, folder: str) -> DataFrame:
    """Read the rows that the stream in ``folder`` loaded into the table, with their ``row_no``."""
    query_id = stream_id(table.spark, folder)
    parts = [
        part for name, part in table.deliveries().items() if name.startswith(query_id)
    ]
    if not parts:
        return literal_table(table.spark, [], f"row_no bigint, {LOAN_SCHEMA}")
    loans_df = table.read("row_no", FIRST_PART)
    return loans_df.filter(loans_df[FIRST_PART].isin(parts)).select(
        "row_no", *LOAN_COLUMNS
    )


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scores that ``start_scoring`` has written so far."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in SCORE_TYPES.items())
    return spark.read.schema(schema).parquet(f"{folder}/table")


def load_fill_rules(spark: SparkSession, folder: str) -> FillRules | None:
    """Load the fill rules saved for the stream in ``folder``, or return None if there are none."""
    path = f"{folder}/{_RULES_FILE}"
    if not files.exists(spark, path):
        return None
    return FillRules(**json.loads(files.read_text(spark, path)))


def load_or_fit_fill_rules(tape_df: DataFrame, folder: str) -> FillRules:
    """Load the fill rules for the stream in ``folder``, or fit them on the tape if none are saved.

    Fitting per batch would make a loan's imputed values depend on the other rows in its batch, so
    a stream should first be started on a representative backlog. An empty backlog yields no rules;
    nothing is then filled, and the rules are fitted on the next start.
    """
    spark = tape_df.sparkSession
    path = f"{folder}/{_RULES_FILE}"
    if rules := load_fill_rules(spark, folder):
        return rules
    with cached(with_standard_titles(parse_tape(tape_df))) as parsed_df:
        rules = FillRules.fit(parsed_df)
    if rules.emptied or rules.medians:
        files.write_text(spark, path, json.dumps(asdict(rules), indent=2))
    return rules


def _build_loan_stream(inbox: Inbox, prefixes: DataFrame, folder: str) -> DataFrame:
    spark = prefixes.sparkSession
    rules = load_or_fit_fill_rules(inbox.arrived(spark), folder)
    return with_census(
        rules.apply(with_standard_titles(parse_tape(inbox.stream(spark)))), prefixes
    )
