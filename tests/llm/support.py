"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanrisk.operators.small_tables import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score rejected row draw size count queue last served _served copy fate place kept spans seed
    key end redacted fingerprint n_tokens root label tie _range _salt
""".split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of id and text, with optional language and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return literal_table(spark, rows_with_length, DOCUMENT_SCHEMA).coalesce(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns, each with its own name as the value."""
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample words from a vocabulary large enough that texts share no n-grams by chance."""
    return [f"wö{rng.randrange(10**6)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = random_words(rng, num_added)
    return words


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
