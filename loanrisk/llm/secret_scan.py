"""Detect and redact secrets: known formats, and hard-to-guess values in a credential context."""

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    desc,
    explode,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanrisk.llm.batches import (
    byte_lengths,
    map_partitions,
    slice_by_size,
    make_unique_column_name,
    sanitize_text,
)
from loanrisk.llm.guess_cost import GuessCostEstimator, get_normalized_variants
from loanrisk.llm.skew import salted_join
from loanrisk.llm.spans import replace_spans, with_updated_text
from loanrisk.operators.small_tables import prepare_lookup
from loanrisk.workspace import checkpoint

# Known formats as (regex, minimum value length). These are reported regardless of guess cost.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "credential")

# Credential contexts: after a credential name, command-line flag or auth scheme, or inside a URL.
_CREDENTIAL_NAME_PATTERN = (
    r"password|passwd|passphrase|passcode|pwd|_pass|secret|token|credentials?|"
    r"(?:api|access|private|secret|auth)[_-]?key|passwort|kennwort|mot de passe|contraseña"
)
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"',;.)]))"""
CONTEXT_PATTERN = (
    rf"""(?i:(?:{_CREDENTIAL_NAME_PATTERN})["']?[ \t]*(?::=|=>|[:=])[ \t]*|--(?:{_CREDENTIAL_NAME_PATTERN}) +"""
    rf"""|authorization["']?: *["']?(?:bearer|basic) +){_VALUE_PATTERN}"""
    r"|://[^\s:/@]+:([^\s/@]+)@"
)

# Placeholders and references, not literal secrets: ${NAME}, {{ name }}, <name>, $NAME, call().
_REFERENCE_PATTERN = r"\$?\{.*\}|<.*>|\$[A-Z_]+|[A-Za-z_.]+[(\[]"

_SPAN_SCHEMA = (
    "struct<kind: string, start: bigint, end: bigint, value_start: bigint, "
    "guesses_log10: double, patterns: array<string>>"
)

# Length of the word prefix used as the join key between candidate values and corpus words.
_KEY_PREFIX_LENGTH = 8

_CANDIDATE_PATTERN = "|".join(
    [*(pattern for pattern, _ in SECRET_PATTERNS.values()), CONTEXT_PATTERN]
)


def rank_words_by_frequency(docs: DataFrame) -> DataFrame:
    """Return each corpus ``word`` with its ``rank``, the number of words at least as frequent.

    Credentials are excluded so that a leaked password is not mistaken for an ordinary word.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for texts in slice_by_size(
                batch["text"], byte_lengths(batch["text"]), 4 * 2**20
            ):
                redacted = pc.replace_substring_regex(texts, CONTEXT_PATTERN, " ")
                tokens = pc.ascii_split_whitespace(redacted).flatten()
                unique_tokens, counts = tokens.value_counts().flatten()
                words = pc.utf8_lower(pc.ascii_trim(unique_tokens, string.punctuation))
                table = pa.table({"word": words, "n": counts}).filter(
                    pc.utf8_is_alpha(words)
                )
                totals = table.group_by("word", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                yield [
                    totals["word"].combine_chunks(),
                    totals["n_sum"].combine_chunks(),
                ]

    texts = docs.select(sanitize_text().alias("text"))
    counts = map_partitions(texts, count_words, "word string, n bigint")
    totals = checkpoint(counts.groupBy("word").agg(F.sum("n").alias("n")))
    # N tokens yield fewer than sqrt(2N) distinct counts, so a single-partition window is safe.
    rank = F.sum("count").over(Window.orderBy(desc("n"))).alias("rank")
    return totals.join(
        prepare_lookup(totals.groupBy("n").count().select("n", rank)), "n"
    ).drop("n")


def find_secrets(
    docs: DataFrame,
    word_ranks: DataFrame | None = None,
    *,
    min_guesses_log10: float = 6.0,
) -> DataFrame:
    """Add ``secrets``, the spans found in each row's full text, sorted by start and then kind.

    Known formats are always reported, with a span covering the whole match. Any other value in a
    credential context is a 'credential' if it takes at least 10 ** ``min_guesses_log10`` guesses
    given the ``word_ranks`` dictionary (see ``rank_words_by_frequency``). Each span includes the
    value's start offset, its guess cost, and the patterns of its minimum-cost segmentation. Only
    rows with a candidate value are shuffled.

    Null or empty texts have no spans. Duplicate rows get identical results, an empty input returns
    an empty result, and an existing ``secrets`` column is replaced.
    """

    def find_spans(text: str, estimator: GuessCostEstimator) -> list[dict]:
        return _find_secret_spans(text, estimator, min_guesses_log10)

    scanned = _with_scan_results(
        docs.drop("secrets"),
        word_ranks,
        "secrets",
        f"array<{_SPAN_SCHEMA}>",
        find_spans,
    )
    return scanned.withColumn("secrets", coalesce("secrets", array()))


def redact_secrets(
    docs: DataFrame,
    word_ranks: DataFrame | None = None,
    *,
    min_guesses_log10: float = 6.0,
) -> DataFrame:
    """Redact the value of every span that ``find_secrets`` reports in ``text``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact_text(text: str, estimator: GuessCostEstimator) -> str | None:
        value_spans = [
            (s["value_start"], s["end"])
            for s in _find_secret_spans(text, estimator, min_guesses_log10)
        ]
        return replace_spans(text, value_spans) if value_spans else None

    redacted_col = make_unique_column_name(docs, "redacted")
    return with_updated_text(
        _with_scan_results(docs, word_ranks, redacted_col, "string", redact_text),
        redacted_col,
    )


def _with_scan_results(
    docs: DataFrame,
    word_ranks: DataFrame | None,
    output_col: str,
    output_type: str,
    scan_fn: Callable[[str, GuessCostEstimator], object],
) -> DataFrame:
    """Add ``output_col``: ``scan_fn(text, estimator)`` for rows with a candidate value, else null.

    Each estimator holds the word ranks relevant to its text. No task runs two Python operators,
    since each would keep a worker in memory.
    """

    @arrow_udf("boolean")
    def has_candidate(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, _CANDIDATE_PATTERN)

    @arrow_udf("array<string>")
    def extract_join_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_candidate_word_prefixes, texts.to_pylist()), pa.list_(pa.string())
        )

    arrow_type = to_arrow_type(DataType.fromDDL(output_type))

    @arrow_udf(output_type)
    def scan_texts(texts: pa.Array, rank_maps: pa.Array) -> pa.Array:
        estimators = (
            GuessCostEstimator(dict(ranks or [])) for ranks in rank_maps.to_pylist()
        )
        return pa.array(map(scan_fn, texts.to_pylist(), estimators), arrow_type)

    row_id_col = make_unique_column_name(docs, "row")
    ranks_col = make_unique_column_name(docs, "ranks")
    clean_docs = docs.where(~has_candidate(sanitize_text())).withColumn(
        output_col, lit(None).cast(output_type)
    )
    candidate_docs = docs.where(has_candidate(sanitize_text()))
    if word_ranks is None:
        null_ranks = lit(None).cast("map<string, bigint>")
        return clean_docs.unionByName(
            candidate_docs.withColumn(
                output_col, scan_texts(sanitize_text(), null_ranks)
            )
        )
    candidate_docs = checkpoint(
        candidate_docs.withColumn(row_id_col, monotonically_increasing_id())
    )
    join_keys = checkpoint(
        candidate_docs.select(
            row_id_col, explode(extract_join_keys(sanitize_text())).alias("key")
        )
    )
    entries = collect_list(struct("word", "rank"))
    ranks_by_row = (
        salted_join(
            join_keys,
            word_ranks.withColumn("key", substring("word", 1, _KEY_PREFIX_LENGTH)),
            "key",
        )
        .groupBy(row_id_col)
        .agg(map_from_entries(entries).alias(ranks_col))
    )
    scanned = candidate_docs.join(ranks_by_row, row_id_col, "left").withColumn(
        output_col, scan_texts(sanitize_text(), ranks_col)
    )
    return clean_docs.unionByName(scanned.drop(row_id_col, ranks_col))


def _find_candidate_values(text: str) -> Iterator[tuple[str, int, re.Match]]:
    """Yield the kind, start offset and regex match of each candidate value to score."""
    seen_spans = set()
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                seen_spans.add(match.span(1))
                yield kind, match.start(), match
    for match in re.finditer(CONTEXT_PATTERN, text, re.ASCII):
        span = match.span(match.lastindex)
        value = match[match.lastindex]
        if span not in seen_spans and not re.fullmatch(_REFERENCE_PATTERN, value):
            yield "credential", span[0], match


def _candidate_word_prefixes(text: str) -> list[str]:
    """Return the prefixes of all words that could occur in the text's candidate values."""
    values = (
        variant
        for *_, match in _find_candidate_values(text)
        for variant in get_normalized_variants(match[match.lastindex])
    )
    lengths = range(1, _KEY_PREFIX_LENGTH + 1)
    substrings = {
        value[i : i + n] for value in values for i in range(len(value)) for n in lengths
    }
    return sorted(filter(str.isalpha, substrings))


def _find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_cost: float
) -> list[dict]:
    spans = []
    for kind, start, match in _find_candidate_values(text):
        cost, segments = estimator.cheapest(match[match.lastindex])
        if kind in SECRET_PATTERNS or cost >= min_cost:
            value_start, end = match.span(match.lastindex)
            span_fields = {
                "kind": kind,
                "start": start,
                "end": end,
                "value_start": value_start,
            }
            patterns = [segment.pattern for segment in segments]
            spans.append({**span_fields, "guesses_log10": cost, "patterns": patterns})
    return sorted(
        spans, key=lambda span: (span["start"], SECRET_KINDS.index(span["kind"]))
    )
