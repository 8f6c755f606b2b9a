"""Corpus queries that run on a directory containing ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from daybook.llm import (
    language,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    substrings,
    tokens,
    toxicity,
)
from daybook.llm.columns import text_or_empty, extract_words
from daybook.llm.training import in_fold
from daybook.sources.inputs import input_path

SEQUENCE_TOKENS = 2048
SOURCE_MIX = {
    "weights": mixing.repeating_weights(3, 1, 2),
    "budget": 1.5,
    "max_repeats": 2,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, and the most restrictive one's category."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents; return word counts and a digest of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remaining_text = array_join(extract_words(text_or_empty()), " ")
    return substrings.remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        _format_spans(col("toxic_sentences"), "start", "end").alias("sentences"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.plan_mix(docs, **SOURCE_MIX).select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``is_certain``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = pii.find_personal_data(
        docs, pii.fit_span_model(pii.builtin_examples(spark))
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokens.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals and whether it passes the weighted rules."""
    return quality.assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good_probability",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(4, 2)
    return language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
