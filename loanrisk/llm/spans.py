"""Helpers for text spans: a ``kind`` with ``start`` and exclusive ``end`` code point offsets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, length, transform

MASK = "[REDACTED]"


def replace_spans(
    text: str, spans: Iterable[Sequence[int]], replacement: str = MASK
) -> str:
    """Replace each (start, end) span in the text, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def with_updated_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Overwrite ``text`` with non-null values from ``new_text_col``, then drop that column.

    Also updates ``n_chars`` if it is present.
    """
    updates = {"text": coalesce(new_text_col, "text")}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = coalesce(length(new_text_col).cast(dtype), "n_chars")
    return docs.withColumns(updates).drop(new_text_col)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Filter an array of spans to the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated 'kind:start:end' entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
