"""Entry points for the corpus operators. Each takes a Spark session and a data directory.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``,
``source``), ``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, crc32, sha2, size, when

from loanrisk.llm import personal_data, secret_scan, spans
from loanrisk.llm.conversation_repair import repair_conversations, build_repair_report
from loanrisk.llm.embedding_duplicates import find_embedding_duplicates
from loanrisk.llm.entity_examples import generate_synthetic_examples
from loanrisk.llm.language_id import fit_dictionaries, identify_language
from loanrisk.llm.mixing import SourceMix
from loanrisk.llm.near_duplicates import near_duplicates
from loanrisk.llm.nearest_neighbours import find_nearest_neighbours
from loanrisk.llm.packing import checksum, pack_documents
from loanrisk.llm.repeated_passages import find_repeated_passages
from loanrisk.llm.token_alignment import align_tokenizers
from loanrisk.llm.token_counts import count_tokens
from loanrisk.llm.tokenizer_files import tokenizer_path
from loanrisk.sources.inputs import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 2
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language after training on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = docs.withColumn("held_out", fold.eqNullSafe(1))
    dictionaries = fit_dictionaries(docs.filter(~col("held_out")))
    return identify_language(docs, dictionaries).drop("text", "lang")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), 5)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are duplicated from an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the code points that fit within the 512-token limit."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), TOKEN_LIMIT
    )
    is_over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit, "chars_within_limit"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    tagger = personal_data.fit_tagger(generate_synthetic_examples(docs))
    detections = personal_data.find_personal_data(docs, tagger)
    return _build_span_report(detections, "personal_data", list(personal_data.PATTERNS))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, and report the highest guess estimate."""
    docs = read_table(spark, data_dir, "documents")
    detections = secret_scan.find_secrets(
        docs, secret_scan.rank_words_by_frequency(docs)
    )
    max_guesses_log10 = array_max(col("secrets")["guesses_log10"]).alias(
        "max_guesses_log10"
    )
    return _build_span_report(
        detections, "secrets", list(secret_scan.SECRET_PATTERNS), max_guesses_log10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix with source weights cycling 1, 2, 3."""
    mix = SourceMix(read_table(spark, data_dir, "documents"))
    return mix.allotment(mix.plan(mix.cycled_weights(SOURCE_WEIGHTS)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, with a checksum for each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), end_id=END_ID
    )
    crc = checksum().alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's error counts and the minimum-cost edits that repair it."""
    return build_repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and compare with the corpus."""
    paths = (tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"), *paths
    ).documents
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that are connected by cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"), 0.98)


def _build_span_report(
    detections: DataFrame,
    span_column: str,
    pattern_kinds: Sequence[str],
    *extra_columns,
) -> DataFrame:
    """Return counts and a digest of the regex-matched spans, plus all spans formatted as text."""
    all_spans = col(span_column)
    counts = (
        size(spans.filter_spans_by_kind(all_spans, k)).cast("long").alias(f"n_{k}")
        for k in pattern_kinds
    )
    digest = sha2(
        spans.format_spans(spans.filter_spans_by_kind(all_spans, *pattern_kinds)), 256
    )
    return detections.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
        *extra_columns,
    )
