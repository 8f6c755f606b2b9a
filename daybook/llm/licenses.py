"""Licence detection by hashing normalized text, using only built-in Spark functions.

Normalization lowercases the text, strips punctuation, copyright lines and list markers, and unifies
spelling variants. The SHA-256 of the result is joined to the digests of known licence texts. Only an
entire document, paragraph or line can match, so a licence with one word changed, or a sentence that
merely mentions a licence, is not reported as that licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    every,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from daybook.llm.columns import create_literal_df, text_or_empty
from daybook.llm.license_catalog import CATEGORIES, iter_builtin_licenses
from daybook.operators.frames import any_of
from daybook.operators.keyed import broadcast_if_small
from daybook.session import checkpoint_to_shared_dir

CATALOG_SCHEMA = "license: string, category: string, text: string, digest: string"

_LINE_PREFIX_PATTERN = r"(?m)^[ \t#*/;!<>-]*+"
_COPYRIGHT_LINE_PATTERN = _LINE_PREFIX_PATTERN + (
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\) *+[0-9]{4}|©).*+(?:\W{1,8}all rights reserved)?"
)
_LIST_MARKER_PATTERN = _LINE_PREFIX_PATTERN + r"\(?(?:[0-9]|[a-z])[.)](?= +\p{L})"

# Maps each canonical spelling to a regex for its variants. Applied after punctuation is replaced with spaces.
_SPELLING_VARIANTS = {
    "licens": r"licenc(?=e|ing)",
    "sublicense": r"\bsub license",
    "non": r"\bnon (?=commercial|infringement)",
    "copyright holder": r"\bcopyright owner",
    "authoriz": r"authoris",
    "organization": r"\borganisation",
    "acknowledgment": r"\backnowledgement",
    "while": r"\bwhilst\b",
    "http": r"\bhttps\b",
    # Treat "version 3.0", "v3" and "3" as equivalent.
    "": r"\b(?:version|ver|v) ?(?=[0-9])|(?<=[0-9]) 0\b",
}

# Normalization never adds or removes these stems, so they are a safe prefilter if every catalog text has one.
_LICENSE_KEYWORDS = ("licen", "released", "distribut", "reserved")


def normalize_license_text(text: Column) -> Column:
    normalized = regexp_replace(
        lower(text), f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN}", " "
    )
    normalized = regexp_replace(
        replace(normalized, lit("&"), lit(" and ")), r"[^\p{L}\p{N}]+", " "
    )
    for canonical, variant_pattern in _SPELLING_VARIANTS.items():
        normalized = regexp_replace(normalized, variant_pattern, canonical)
    return trim(normalized)


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of ``license``, ``category`` and ``text`` rows. Extend it with ``unionByName``.

    If a text contains the word "license", a row may instead give the hex ``digest`` of the normalized text.
    """
    return create_literal_df(spark, list(iter_builtin_licenses()), CATALOG_SCHEMA)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the sorted ``licenses``, their strictest ``category``, and ``is_license_text`` per ``doc_id``.

    ``is_license_text`` is true if the whole document matches a catalog entry; paragraph and line matches
    are then ignored. Unmatched documents, including null or empty ones, get no licences and the category
    ``unknown``. Long texts are not truncated. A text shared by several licences matches all of them.

    Rows with the same id are treated as one document, as are all rows with a null id. Other columns are
    ignored, and empty input gives an empty result.
    """
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    normalized_catalog = catalog.withColumn("form", normalize_license_text(col("text")))
    normalized = col("form")
    digest = (
        when(normalized != "", _digest(normalized))
        .otherwise(unhex("digest"))
        .alias("digest")
    )
    lookup = checkpoint_to_shared_dir(
        normalized_catalog.select(
            "license",
            "category",
            digest,
            _has_license_keyword(normalized).alias("has_cue"),
        ).distinct()
    )
    lookup_count, all_have_keywords = lookup.agg(count("*"), every("has_cue")).first()

    def is_candidate(segment: Column) -> Column:
        return _has_license_keyword(segment) if all_have_keywords else lit(True)

    text = col("text")
    segments = array_distinct(
        concat(array(text), split(text, r"\n[ \t\r#*/]*+\n"), split(text, "\n"))
    )
    candidates = when(is_candidate(text), F.filter(segments, is_candidate))
    digests = transform(
        candidates, lambda segment: _digest(normalize_license_text(segment))
    )
    lowercased = docs.select("doc_id", lower(text_or_empty()).alias("text"))
    joined = lowercased.select(
        "doc_id", posexplode_outer(digests).alias("part", "digest")
    ).join(broadcast_if_small(lookup, lookup_count), "digest", "left")

    # A category that is not in CATEGORIES ranks as the strictest.
    strictness = nullif(array_position(lit(list(CATEGORIES)), col("category")), lit(0))
    match = when(
        col("license").isNotNull(),
        struct(
            coalesce(strictness, lit(len(CATEGORIES) + 1)).alias("strictness"),
            "category",
            "license",
        ),
    )
    matches_by_doc = joined.groupBy("doc_id").agg(
        collect_set(when(col("part") == 0, match)).alias("whole"),
        collect_set(match).alias("anywhere"),
    )
    is_license_text = size("whole") > 0
    matches = when(is_license_text, col("whole")).otherwise(col("anywhere"))
    return matches_by_doc.select(
        "doc_id",
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        coalesce(array_max(matches)["category"], lit("unknown")).alias("category"),
        is_license_text.alias("is_license_text"),
    )


def _digest(normalized_text: Column) -> Column:
    return unhex(sha2(normalized_text, 256))


def _has_license_keyword(lowercase_text: Column) -> Column:
    return any_of(lowercase_text.contains(keyword) for keyword in _LICENSE_KEYWORDS)
