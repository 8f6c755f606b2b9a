"""Tests for the built-in corpus queries and the pipeline, using sample tables."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from daybook.llm import queries, queries_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    records,
    with_conflicting_columns,
)


def column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def mean(values):
    values = list(values)
    return sum(values) / len(values)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.near_dedup, queries_sql.NEAR_DEDUP),
    ],
    ids=["substrings", "near duplicates"],
)
def test_dedup_queries_match_reference_sql(spark, sample_dir, query, sql):
    assert assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column_by_id(sample_dir, "documents", "lang")
    result = records(queries.language_id(spark, sample_dir))
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in result
            if row["held_out"]
        )
        > 0.98
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "toxic")
    result = records(queries.toxicity_scores(spark, sample_dir))
    held_out = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    assert mean(row["predicted"] == labels[row["doc_id"]] for row in held_out) > 0.95


def test_quality_rules_agree_with_held_out_labels(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "quality")
    result = records(queries.quality_rules(spark, sample_dir))
    eval_rows = [
        row for row in result if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert mean(row["kept"] == labels[row["doc_id"]] for row in eval_rows) > 0.98


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(19)
    rows = [
        (doc_id, random_prose(rng, 8), "one", f"source {doc_id % 2}")
        for doc_id in range(40)
    ]
    # The email address is synthetic.
    rows += [
        (50, f"{rows[0][1]} More.", "one", "source 0"),
        (51, f"{random_prose(rng, 8)} a@example.com"),
        *EDGE_CASE_ROWS[:7],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    schema, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = records(docs)

    ids = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert Counter(row[0] for row in rows) - ids["language_id"] == Counter([-1, -2, -3])
    assert (
        ids["language_id"] - ids["near_dedup"] == Counter([50, -5])
        and ids["pii"] == ids["near_dedup"]
    )
    assert [
        row["doc_id"] for row in outputs["pii"] if row["text"].endswith(" [EMAIL]")
    ] == [51]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["pii"])
    assert ids["mixing"].total() == pytest.approx(1.5 * ids["pii"].total(), rel=0.1)
    assert ids["packing"] == ids["mixing"]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
