"""Compression-based language identification.

Sample text from each language is used as a zstandard raw-content dictionary. A text is assigned to
the language whose dictionary compresses it best, and is rejected if the runner-up is too close.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, zip_longest

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    left,
    lit,
    row_number,
    struct,
    xxhash64,
)

from loanrisk.functions.numeric import nested_literal
from loanrisk.llm.batches import cache_per_worker, sanitize_text, with_text_fields
from loanrisk.llm.skew import hash_sample_threshold
from loanrisk.workspace import checkpoint

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress blocks independently; otherwise a long text mostly matches itself, not the dictionary.
BLOCK_BYTES = 4096

# zstandard match search effort. Lower settings misclassify short texts; higher ones gain little.
COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
}

_SNIPPET_CHARS = 256

# zstandard stores a block raw unless compression saves several bytes. Padding ensures it does.
_PADDING = bytes(32)

_NON_LETTERS_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    *,
    texts_per_language: int = 512,
    excerpt_chars: int = 4096,
    dictionary_bytes: int = 2**18,
    max_texts: int = 2**15,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, most frequent language first.

    Uses up to ``excerpt_chars`` characters from each of ``texts_per_language`` distinct texts,
    sampled by hash. Each language is capped at an equal share of ``max_texts``, with a minimum of
    one text. Rows with no label or no letters are skipped, and duplicates count once.
    """
    texts = (
        labelled_docs.select(
            col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
        )
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text"))
    )
    text_hashes = checkpoint(texts.select("lang", "draw").distinct())
    lang_counts = text_hashes.groupBy("lang").count().collect()
    texts_per_language = max(
        min(texts_per_language, max_texts // max(len(lang_counts), 1)), 1
    )
    thresholds = {
        lang: hash_sample_threshold(texts_per_language, count)
        for lang, count in lang_counts
    }
    candidates = text_hashes.filter(
        col("draw") <= nested_literal(thresholds, "map<string, long>")[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = candidates.withColumn("place", rank).filter(
        col("place") <= texts_per_language
    )
    sample = (
        texts.join(broadcast(sampled_keys), ["lang", "draw"])
        .select("lang", "place", left("text", lit(excerpt_chars)))
        .distinct()
    )
    excerpts = {
        lang: [] for lang, _ in sorted(lang_counts, key=lambda row: (-row[1], row[0]))
    }
    for lang, _, excerpt in sorted(sample.collect()):
        excerpts[lang].append(excerpt)
    return _build_dictionaries(excerpts, dictionary_bytes)


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full text.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up.
    A row is rejected if that is below ``min_margin``; ``lang_pred`` still holds the top prediction.

    - A text that is null, empty or has no letters is rejected as 'und' with score 0.
    - Ties resolve to the earlier dictionary, with score 0.
    - A single dictionary is compared against plain compression. With no dictionaries, every text
      is 'und', and only texts with no letters are rejected.
    - Duplicate rows get the same prediction, empty input gives an empty result, and existing
      columns with the three output names are overwritten.
    """
    get_classifier = cache_per_worker(
        docs.sparkSession, lambda: _Classifier(dictionaries, min_margin)
    )

    def classify_batch(texts: pa.Array) -> list:
        return list(zip(*map(get_classifier().classify, texts.to_pylist())))

    return with_text_fields(
        docs, classify_batch, "lang_pred string, score double, rejected boolean"
    )


def drop_rejected(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the rows rejected by ``identify_language``, preserving the input columns."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    predictions = identify_language(wrapped, dictionaries, min_margin=min_margin)
    return predictions.filter(~col("rejected")).select("row.*")


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float) -> None:
        self.languages = list(dictionaries)
        self.min_margin = min_margin
        contents = [*dictionaries.values(), b""][: max(2, len(dictionaries))]
        self.compressors = list(map(_build_compressor, contents))

    def classify(self, text: str) -> tuple[str, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        data = _normalize(text)
        blocks = [
            data[i : i + BLOCK_BYTES] + _PADDING
            for i in range(0, len(data), BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self.compressors
        ]
        best_idx = min(range(len(self.languages)), key=sizes.__getitem__)
        runner_up = min(sizes[:best_idx] + sizes[best_idx + 1 :])
        savings = max(runner_up - sizes[best_idx], 0)
        return (
            self.languages[best_idx],
            savings / runner_up,
            savings / runner_up < self.min_margin,
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=(len(content) + BLOCK_BYTES).bit_length(),
        hash_log=16,
        chain_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        **COMPRESSION_PARAMS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_dictionaries(
    excerpts: Mapping[str, Sequence[str]], max_bytes: int
) -> dict[str, bytes]:
    """Build each language's dictionary, filtering out boilerplate and foreign-language snippets.

    A licence line or a foreign quotation in one dictionary would bias every text containing it
    towards that language. A snippet is therefore excluded if it occurs in multiple languages, or
    if dictionaries fitted on the other of two folds confidently assign it to another language.
    """
    folds = [
        {
            lang: _extract_snippets(texts[fold_idx::2])
            for lang, texts in excerpts.items()
        }
        for fold_idx in (0, 1)
    ]
    langs_per_snippet = Counter(
        chain.from_iterable({*folds[0][lang], *folds[1][lang]} for lang in excerpts)
    )
    fold_dicts = [
        {lang: _fill(snippets, max_bytes) for lang, snippets in fold.items()}
        for fold in folds
    ]
    classifiers = [_Classifier(dictionaries, MIN_MARGIN) for dictionaries in fold_dicts]

    def filter_snippets(lang: str, fold_idx: int) -> Iterable[str]:
        for snippet in folds[fold_idx][lang]:
            lang_pred, _, is_rejected = classifiers[1 - fold_idx].classify(snippet)
            if langs_per_snippet[snippet] == 1 and (
                lang_pred == lang or is_rejected or not fold_dicts[1 - fold_idx][lang]
            ):
                yield snippet

    return {
        lang: _fill(
            _interleave([filter_snippets(lang, 0), filter_snippets(lang, 1)]), max_bytes
        )
        for lang in excerpts
    }


def _extract_snippets(excerpts: Sequence[str]) -> list[str]:
    """Return distinct lines or line fragments, taken round-robin from the excerpts."""
    snippets = (re.findall(f".{{1,{_SNIPPET_CHARS}}}", excerpt) for excerpt in excerpts)
    return list(dict.fromkeys(_interleave(snippets)))


def _interleave(iterables: Iterable[Iterable[str]]) -> Iterable[str]:
    return filter(None, chain.from_iterable(zip_longest(*iterables)))


def _fill(snippets: Iterable[str], max_bytes: int) -> bytes:
    content = bytearray()
    for snippet in snippets:
        content += _normalize(snippet)
        if len(content) >= max_bytes:
            break
    return bytes(content[:max_bytes])


def _normalize(text: str) -> bytes:
    """Lowercase and single-space words, dropping ASCII non-letters (a weak language signal)."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )
