"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from daybook.llm import language, mixing, near_duplicates, packing, pii, tokens
from daybook.llm.queries import SEQUENCE_TOKENS, SOURCE_MIX, read_table, tokenizer_file
from daybook.session import new_run_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or don't confidently match a corpus language.

    The model is trained on rows with a ``lang`` label and predicts it for the unlabeled rows.
    """
    return language.filter_languages(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    redacted_df = pii.redact_personal_data(
        docs, pii.fit_span_model(pii.builtin_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their ``doc_id``."""
    return mixing.mix_sources(docs, **SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ``ids`` and sequence position."""
    chunks_df = tokens.tokenize_into_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    run_dir = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
