"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Handling of nulls, empty values, ties and duplicates
follows the underlying operator in ``loanrisk.llm``; empty input produces empty output. Long texts
are not truncated. Extra columns pass through unchanged, even if their names collide with a
stage's internal columns.
"""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.language_id import drop_rejected, fit_dictionaries
from loanrisk.llm.mixing import SourceMix
from loanrisk.llm.near_duplicates import drop_near_duplicates, near_duplicates
from loanrisk.llm.packing import checksum, pack_documents
from loanrisk.llm.plans import END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from loanrisk.llm.secret_scan import rank_words_by_frequency, redact_secrets
from loanrisk.llm.tokenizer_files import tokenizer_path
from loanrisk.sources.inputs import read_table
from loanrisk.workspace import output_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no clearly identified language.

    Language dictionaries are fitted on the rows that have a ``lang`` and applied to all rows.
    """
    return drop_rejected(docs, fit_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Rows with blank text or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, updating ``n_chars`` where the text changes."""
    return redact_secrets(docs, rank_words_by_frequency(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3.

    Documents are dropped or repeated up to three times, preserving the total word count.
    A null source is ordered last, and blank texts are dropped.
    """
    mix = SourceMix(docs)
    return mix.documents(mix.plan(mix.cycled_weights(SOURCE_WEIGHTS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into chunks of token ids, with their positions in 4,096-token sequences.

    ``lap`` distinguishes the copies of an upsampled document.
    """
    chunks_df = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), end_id=END_ID)
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum().alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "lap",
        "ids",
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's output is written as Parquet under the stage name and read back by the next.
    ``out_dir`` defaults to a new folder in the shared workspace. Existing output is never
    overwritten.
    """
    folder = output_folder(spark, out_dir)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
    return df
