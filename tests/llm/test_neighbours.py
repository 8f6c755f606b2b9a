"""Tests for approximate nearest-neighbour search: recall against brute force, exact scores and ranking."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.neighbours import nearest_neighbours
from tests.llm.corpora import records, with_conflicting_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "one tight cluster"])
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3_000, 48)).astype(np.float32)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(len(vectors), 1))
    elif shape == "one tight cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    df = embeddings(spark, enumerate(vectors))
    result = records(
        nearest_neighbours(
            df.filter("vec_id % 20 = 0"), df, shard_rows=1_000, block_rows=100
        )
    )

    scores = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, vec_id)
        for query in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    assert len(result) == len(expected)
    assert sum(
        (row["query_id"], row["vec_id"]) in expected for row in result
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(
            row["score"], scores[row["query_id"], row["vec_id"]], rel_tol=1e-12
        )
        for row in result
    )


def test_results_are_independent_of_query_block_size(spark):
    df = embeddings(
        spark,
        enumerate(
            np.random.default_rng(6).standard_normal((1_200, 8)).astype(np.float32)
        ),
    )
    single_block, multi_block = (
        sorted(
            nearest_neighbours(
                df, df, k=3, trees=8, shard_rows=200, block_rows=block_rows
            ).collect()
        )
        for block_rows in (2_000, 300)
    )
    assert len(single_block) == 3 * 1_200
    assert single_block == multi_block


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 5]),
        (2, [2, 5]),
        (2, [1, 1]),
        (1, [-1, 0]),
        (4, [0, 1]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0, 0]),
        (8, [None, 1]),
        (9, [math.nan, 1]),
        (10, [math.inf, 1]),
    ]
    invalid += [(None, [9, 9]), (11, [9, 9, 9])]
    df = with_conflicting_columns(
        embeddings(spark, valid + invalid), "score", "rank", "width"
    )
    result = records(nearest_neighbours(df.filter("vec_id = 0 OR vec_id > 4"), df))
    assert sorted(tuple(row.values()) for row in result) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, 0),
        (0, 4, 1, -1),
    ]


def test_empty_corpus_returns_no_neighbours(spark):
    assert (
        records(
            nearest_neighbours(embeddings(spark, [(1, [1.0])]), embeddings(spark, []))
        )
        == []
    )
