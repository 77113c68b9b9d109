"""Load raw deliveries into the stored loan table by overwrite, append or upsert."""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit, when

from loanrisk.concurrency import run_together
from loanrisk.jobs.outputs import Outputs
from loanrisk.operators import cleaning, deliveries
from loanrisk.operators.census import census_by_zip3, census_features
from loanrisk.operators.partitioning import cached, spread
from loanrisk.operators.small_tables import materialize
from loanrisk.schema import LOAN_COLUMNS
from loanrisk.sources import exports, files
from loanrisk.sources.catalog import register_loan_table
from loanrisk.sources.growing_files import RewrittenFileError
from loanrisk.sources.inputs import read_loans
from loanrisk.sources.stored_table import FIRST_PART

Census = Mapping[int, DataFrame]

# Key in the loan table's progress metadata under which appends store per-file checkpoints.
_APPENDS = "appends"

_log = logging.getLogger(__name__)


def prepare_census(census: Census, out: Outputs) -> DataFrame:
    """Write the census features for each ZIP area and return the stored result."""
    return exports.materialize_rows(
        census_features(census), out.root, "census_features"
    )


@contextmanager
def cleaned_tape(
    tape: DataFrame,
    census: Census,
    carry: Sequence[str] = ("row_no",),
    dropped: Observation | None = None,
) -> Iterator[DataFrame]:
    """Yield the tape's loan rows, imputed from its own statistics, for use within the block.

    The parsed rows are cached because parsing is expensive and the statistics take several passes.
    The single scan of the tape also records the dropped row count in ``dropped``.
    """
    zip3_census = census_by_zip3(census_features(census))
    parsed = cleaning.parse_tape(
        cleaning.observe_dropped_rows(spread(tape), dropped), carry
    )
    parsed = cleaning.with_standard_titles(parsed)

    def fit() -> cleaning.FillRules:
        # Populate the cache in the result stage so each row is counted once, even on task retries.
        parsed.write.format("noop").mode("overwrite").save()
        return cleaning.FillRules.fit(parsed)

    with cached(parsed):
        rules, zip3_census = run_together(
            tape.sparkSession, [fit, lambda: materialize(zip3_census)]
        )
        yield cleaning.with_census(rules.apply(parsed), zip3_census)


def store_parsed_tape(tape: DataFrame, out: Outputs) -> DataFrame:
    """Write the tape's loan rows, typed but not imputed, and report the dropped row count."""
    observation = Observation()
    parsed = cleaning.parse_tape(
        cleaning.observe_dropped_rows(spread(tape), observation)
    )
    stored = exports.materialize_rows(parsed, out.folder("load"), "parsed_tape")
    _report_dropped_rows(observation, out)
    return stored


def _report_dropped_rows(observation: Observation, out: Outputs) -> int:
    dropped_count = observation.get.get("dropped_rows", 0)
    if dropped_count:
        _log.warning(
            "Dropped %d footer, header and other rows without a proper loan id",
            dropped_count,
        )
    report = json.dumps({"dropped_rows": dropped_count})
    files.write_text(out.spark, out.folder("load/dropped_rows.json"), report)
    return dropped_count


def init_loan_table(data_dir: str, out: Outputs) -> None:
    """Copy the loan table from ``data_dir`` if the output folder does not have one yet."""
    if not out.loans().exists():
        out.loans().replace(read_loans(out.spark, data_dir).select(*LOAN_COLUMNS))


def load_loans(tape: DataFrame, census: Census, out: Outputs) -> DataFrame:
    """Overwrite the loan table with a full load of the tape and write an audit report.

    Returns the stored rows, each with its original ``row_no`` from the tape.
    """
    observation = Observation()
    with cleaned_tape(tape, census, dropped=observation) as loans:
        out.loans().replace(loans, notes=["row_no"])
    register_loan_table(out.loans())
    stored = out.loans().read("row_no")
    dropped_count = lit(_report_dropped_rows(observation, out))
    audit = deliveries.load_audit(stored).withColumn("dropped_rows", dropped_count)
    exports.write_rows(audit, out.folder("load"), "audit")
    return stored.select("row_no", *LOAN_COLUMNS)


def append_delivery(tape: DataFrame, census: Census, out: Outputs) -> DataFrame:
    """Append loans from new tape files and new rows in known files, then audit the table.

    The audit counts all of the tape's rows as added, regardless of which run added them. Raises
    ``RewrittenFileError`` and appends nothing if a file's previously ingested rows have changed.
    """
    table = out.loans()
    tape_files = deliveries.list_tape_files(tape)
    known_deliveries, checkpoints = table.deliveries(), table.progress().get(
        _APPENDS, {}
    )
    if pending_files := [
        file for file in tape_files if file.delivery not in known_deliveries
    ]:
        # Checkpoints are relative to a file's first row, which shifts as others grow or are added.
        last_ingested_rows = {
            f.file_id: f.first_row + checkpoints.get(f.name, {"span": -1})["span"]
            for f in pending_files
        }
        if modified_files := [
            file for file in pending_files if file.name in checkpoints
        ]:
            digests = deliveries.ingested_digests(tape, last_ingested_rows)
            for file in modified_files:
                if digests.get(file.file_id) != checkpoints[file.name]["digest"]:
                    raise RewrittenFileError(file.name)
        checkpoints |= {
            f.name: {"span": f.last_row - f.first_row, "digest": f.digest}
            for f in pending_files
        }
        with cleaned_tape(tape, census, carry=["file_id", "row_no"]) as loans:
            new_loans = deliveries.with_ingested_flag(loans, last_ingested_rows).filter(
                "NOT is_taken"
            )
            delivery_names = (file.delivery for file in pending_files)
            table.append(
                new_loans.select(*LOAN_COLUMNS),
                *delivery_names,
                progress={_APPENDS: checkpoints},
            )
    register_loan_table(table)
    file_names = {file.name for file in tape_files}
    parts = {
        part
        for name, part in table.deliveries().items()
        if name.rpartition("-")[0] in file_names
    }
    return deliveries.audit_by_issue_year(
        table.read(FIRST_PART), col(FIRST_PART).isin(parts)
    )


def merge_delivery(tape: DataFrame, census: Census, out: Outputs) -> DataFrame:
    """Upsert the latest version of each loan on the tape into the loan table.

    Reads only the stored ids close to the delivered ids, and rewrites only the data files that
    contain a restated loan. Other rows in those files keep their lineage metadata. Returns the
    merged table with each row's ``change_type``.
    """
    table, folder = out.loans(), out.folder("load")
    with cleaned_tape(tape, census, carry=deliveries.VERSION_ORDER) as loans:
        # Materialize the ids so Spark knows their size and broadcasts them if under the threshold.
        ids = exports.materialize_rows(
            loans.select("id").distinct(), folder, "delivered_ids"
        )
        candidates = table.read("data_file").filter(deliveries.id_pushdown_filter(ids))
        restated = exports.materialize_rows(
            deliveries.restated_ids(candidates, ids), folder, "restated_ids"
        )
        files_to_rewrite = [
            name for (name,) in restated.select("data_file").distinct().collect()
        ]
        stored, metadata_columns = table.read_to_rewrite(files_to_rewrite)
        merged = deliveries.merge_loans(
            stored, deliveries.latest_versions(loans), restated
        )
        new_part = table.exchange(
            files_to_rewrite, merged, notes=sorted({*metadata_columns, "change_type"})
        )
    register_loan_table(out.loans())
    change_type = when(col("part") == new_part, col("change_type")).otherwise("kept")
    return (
        table.read("change_type", "part")
        .withColumn("change_type", change_type)
        .drop("part")
    )
