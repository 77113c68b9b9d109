"""Detect and redact personal data (PII) in text.

Regular expressions match fixed formats: email addresses, IP addresses, card and phone numbers. A
skip-chain conditional random field (CRF) tags names, street addresses and identity numbers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit, struct, transform, xxhash64

from loanrisk.llm.batches import (
    cache_per_worker,
    make_unique_column_name,
    sanitize_text,
    with_text_fields,
)
from loanrisk.llm.skip_chain import LABELS, CharacterTable, SkipChainCrf, TokenGraph
from loanrisk.llm.spans import replace_spans, with_updated_text

TRAINING_BATCH_SIZE = 100


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each kind. (*SKIP) does not affect the matches; it avoids
# rescanning a long run of letters or digits from each of its characters.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]+){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = (*PATTERNS, *LABELS[1:])


def fit_tagger(
    labelled: DataFrame,
    *,
    max_examples: int = 5000,
    example_chars: int = 4000,
    epochs: int = 6,
) -> SkipChainCrf:
    """Train the tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Up to ``max_examples`` rows are sampled by hash and truncated to ``example_chars`` characters.
    Null spans are treated as empty. A tagger trained on no rows detects nothing.
    """
    spans = transform(
        "spans", lambda span: struct(span["kind"], span["start"], span["end"])
    )
    rows = (
        labelled.select(
            left(sanitize_text(), lit(example_chars)).alias("text"),
            spans.alias("spans"),
        )
        .orderBy(xxhash64("text"), "spans")
        .limit(max_examples)
        .collect()
    )
    alphabet, batches = CharacterTable(), []
    for start in range(0, len(rows), TRAINING_BATCH_SIZE):
        texts, labelled_spans = zip(*rows[start : start + TRAINING_BATCH_SIZE])
        graph = TokenGraph(texts, alphabet)
        batches.append(
            (
                graph,
                graph.labels_from([row_spans or [] for row_spans in labelled_spans]),
            )
        )
    return SkipChainCrf.fit(batches, epochs)


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, min_belief: float = 0.8
) -> DataFrame:
    """Add ``personal_data``, the spans detected in each row's full text, sorted by kind and start.

    A span has ``kind``, ``start``, ``end`` and ``belief``. Regex matches are leftmost, do not
    overlap within a kind, and have belief 1. Tagger spans are dropped if they score below
    ``min_belief`` or overlap a regex match. Label ties are broken by the order of ``LABELS``.

    A null or empty text has no spans. Duplicate rows get identical results, an empty table stays
    empty, and an existing ``personal_data`` column is overwritten.
    """
    get_detector = cache_per_worker(
        docs.sparkSession, lambda: _PersonalDataDetector(tagger, min_belief)
    )
    schema = "personal_data array<struct<kind: string, start: bigint, end: bigint, belief: double>>"
    return with_text_fields(docs, lambda texts: [get_detector().find(texts)], schema)


def redact_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, min_belief: float = 0.8
) -> DataFrame:
    """Mask every span of ``text`` that ``find_personal_data`` reports.

    All rows and columns are preserved. Null texts and texts without personal data are unchanged.
    """
    get_detector = cache_per_worker(
        docs.sparkSession, lambda: _PersonalDataDetector(tagger, min_belief)
    )

    def redact(texts: pa.Array) -> list:
        texts_with_spans = zip(
            texts,
            ([span[1:3] for span in spans] for spans in get_detector().find(texts)),
        )
        return [
            [
                replace_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    redacted_column = make_unique_column_name(docs, "redacted")
    return with_updated_text(
        with_text_fields(docs, redact, f"{redacted_column} string"), redacted_column
    )


class _PersonalDataDetector:
    def __init__(self, tagger: SkipChainCrf, min_belief: float) -> None:
        self.tagger = tagger
        self.min_belief = min_belief
        self.alphabet = CharacterTable()

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        text_list = texts.to_pylist()
        spans_by_row = [[] for _ in text_list]
        match_masks = {}
        for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")).tolist():
            match_masks[row] = np.zeros(len(text_list[row]), bool)
            for kind, (pattern, is_valid) in PATTERNS.items():
                for match in regex.finditer(pattern, text_list[row]):
                    if is_valid(match[0]):
                        spans_by_row[row].append((kind, *match.span(), 1.0))
                        match_masks[row][match.start() : match.end()] = True
        tagged_spans = self.tagger.spans(
            TokenGraph(text_list, self.alphabet), self.min_belief
        )
        for row, kind, start, end, belief in sorted(
            tagged_spans, key=lambda span: KINDS.index(span[1])
        ):
            if row not in match_masks or not match_masks[row][start:end].any():
                spans_by_row[row].append((kind, start, end, belief))
        return spans_by_row
