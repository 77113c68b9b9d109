"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, gone through up to a few times. A
document's virtual finish time is the words its source has sent up to and including it, divided by
the source's target. All documents are sorted by that time and cut off at the budget, so every
source has come about equally far towards its target.

What remains of each queue is a prefix, which one row per source describes. Texts are never
shuffled: a document finds out from its source's row how often it is taken.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from loanrisk.llm.batches import make_unique_column_name, sanitize_text
from loanrisk.operators.running_totals import with_running_total
from loanrisk.operators.small_tables import materialize, prepare_lookup
from loanrisk.workspace import checkpoint

WORD = r"[^\x20\x09-\x0D]+"


class SourceMix:
    """The documents of a corpus by ``source``, measured once and ready to be mixed.

    - A null source is a source of its own. A null or blank text has size 0 and is never taken.
    - Documents are taken whole, however long, so a source misses its target by about one of them.
    - Ties in finish time go to the earlier source, and the shuffle is a hash of id, text and seed,
      so reruns agree. Rows equal in source, id and text are taken or left together.
    - Other columns pass through ``documents`` under any name. An empty table gives empty results.
    """

    def __init__(self, docs: DataFrame, seed: int = 0) -> None:
        self._docs = docs
        self._draw = xxhash64(lit(seed), "doc_id", sanitize_text())
        size = regexp_count(sanitize_text(), lit(WORD)).cast("long")
        self._sized = checkpoint(
            docs.select(
                "doc_id",
                _source_sort_key().alias("queue"),
                self._draw.alias("draw"),
                size.alias("size"),
            )
        )
        self._sources = materialize(
            self._sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )

    def cycled_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Weights that repeat the cycle over the sources, in code-point order with null last."""
        numbered = with_running_total(self._sources, "number", lit(1), ["queue"])
        weights = array(*(lit(float(weight)) for weight in cycle))
        source = when(col("queue").startswith("0"), substr("queue", lit(2)))
        weight = weights[((col("number") - 1) % len(cycle)).cast("int")]
        return numbered.select(source.alias("source"), weight.alias("weight"))

    def plan(
        self, weights: DataFrame, budget: int | None = None, max_epochs: int = 3
    ) -> DataFrame:
        """Decide how far each source's queue is served, given a ``weight`` per ``source``.

        The budget, by default all words of the corpus, is shared by weight. A target stops at
        ``max_epochs`` times its source's size, and the excess is shared again. A source without a
        positive weight gets nothing.
        """
        if budget is None:
            budget = self._sources.agg(F.sum("source_size")).first()[0] or 0
        given = weights.groupBy(_source_sort_key().alias("queue")).agg(
            F.sum("weight").alias("weight")
        )
        sources = (
            with_running_total(
                self._sources, "source_end", col("source_size"), ["queue"]
            )
            .join(given, "queue", "left")
            .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        )
        targets = materialize(_with_targets(materialize(sources), budget, max_epochs))

        worded = self._sized.filter("size > 0")
        entries = worded.groupBy("queue", "draw").agg(F.sum("size").alias("size"))
        # One running total serves all queues, since each source's share of it is known.
        queued = with_running_total(entries, "end", col("size"), ["queue", "draw"])
        sent = col("epoch") * col("source_size") + col("end") - col("source_end")
        timed = (
            queued.join(prepare_lookup(targets.filter("target > 0")), "queue")
            .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
            .select(
                (sent / col("target")).alias("finish"), "queue", "epoch", "draw", "size"
            )
        )
        served = with_running_total(
            timed, "spent", col("size"), ["finish", "queue", "epoch", "draw"]
        )
        last_served = (
            served.filter(col("spent") <= budget)
            .groupBy("queue")
            .agg(F.max(struct("epoch", "draw")).alias("last"))
            .selectExpr("queue", "last.epoch AS last_epoch", "last.draw AS last_draw")
        )
        shown = targets.select("queue", "source_size", "target")
        return materialize(shown.join(last_served, "queue", "left"))

    def allotment(self, plan: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``."""
        served = struct("last_epoch", "last_draw")
        copies = when(col("size") > 0, _copies(served, col("draw"))).otherwise(0)
        return self._sized.join(prepare_lookup(plan), "queue").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
        )

    def documents(self, plan: DataFrame) -> DataFrame:
        """The mix itself: the documents with all their columns, each as often as it is taken."""
        name = make_unique_column_name(self._docs, "served")
        copy = make_unique_column_name(self._docs, "copy")
        served = prepare_lookup(
            plan.select(struct("queue", "last_epoch", "last_draw").alias(name))
        )
        copies = _copies(col(name), self._draw)
        return (
            self._docs.filter(sanitize_text().rlike(WORD))
            .join(served, _source_sort_key() == col(name)["queue"])
            .withColumn(copy, explode(array_repeat(lit(True), copies)))
            .drop(name, copy)
        )


def _source_sort_key() -> Column:
    """A name for each source that is never null, and sorts by code point with null last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _copies(served: Column, draw: Column) -> Column:
    return coalesce(
        served["last_epoch"] - (draw > served["last_draw"]).cast("int"), lit(0)
    )


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not full take up the rest."""
    weight = col("weight")
    limit = (col("source_size") * max_epochs).cast("double")
    level = 0.0
    while True:
        is_full = weight * level >= limit
        held, open_weight = sources.agg(
            F.sum(when(is_full, limit)), F.sum(when(~is_full, weight))
        ).first()
        raised = (budget - (held or 0)) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn("target", least(weight * level, limit))
        level = raised
