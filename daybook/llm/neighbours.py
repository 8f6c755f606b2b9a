"""Approximate nearest neighbour search by inner product, using an LSH Forest (Bawa et al., 2005).

Each tree is a sorted array of vector hashes, with one bit per random hyperplane. A query descends
every tree to its longest matching prefix. It then ascends all trees together, one bit at a time,
and scores the candidates that each shorter prefix adds. It stops once a vector better than its
k-th result would have been found with probability ``recall`` (the rule of Aumüller et al., 2019),
so the search adapts to the data and no candidate budget needs tuning.

The vectors are hash-partitioned into shards of bounded size, each with its own forest. Every block of
queries searches every shard, and the results are merged. A shard is shuffled and indexed once per
block, so blocks are as large as shards unless that would leave cores idle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from daybook.llm import arrays
from daybook.session import checkpoint_to_shared_dir

HASH_BITS = 32
# Limits the vector elements per shard or block, so higher dimensions mean fewer rows in each.
_VECTOR_ELEMENTS_PER_PARTITION = 8 << 20
_QUERY_BATCH_SIZE = 1_024
_CACHE_BLOCK_ROWS = 512


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` ``vectors`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, and ties go to the smaller id. A query never matches its own id
    or a vector of a different dimension. If fewer than ``k`` vectors are eligible, all are returned.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite element. Rows are deduplicated, and if several vectors share an id, the highest score is
    used. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    valid_vectors = checkpoint_to_shared_dir(_filter_valid_vectors(vectors))
    valid_queries = checkpoint_to_shared_dir(_filter_valid_vectors(queries))
    _, num_shards = _count_rows_and_partitions(valid_vectors, shard_rows)
    num_queries, num_blocks = _count_rows_and_partitions(valid_queries, block_rows)
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    num_blocks = max(
        num_blocks, min(cores_per_shard, math.ceil(num_queries / _QUERY_BATCH_SIZE))
    )

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if len(shard) and len(block):
            forest = PrefixForest(
                shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), trees, seed
            )
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                batch = block.slice(start, _QUERY_BATCH_SIZE)
                results += forest.search(
                    batch["vec_id"].to_numpy(), _to_embedding_matrix(batch), k, recall
                )
        return pa.table(
            {
                "query_id": block["vec_id"][: len(results)],
                "vec_id": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
                "score": pa.array(
                    [scores for _, scores in results], pa.list_(pa.float64())
                ),
            }
        )

    group_keys = ["width", "shard", "block"]
    grouped_vectors = valid_vectors.select(
        "*",
        hash_partition_id(num_shards).alias("shard"),
        explode_partition_ids(num_blocks).alias("block"),
    ).groupBy(*group_keys)
    grouped_queries = valid_queries.select(
        "*",
        explode_partition_ids(num_shards).alias("shard"),
        hash_partition_id(num_blocks).alias("block"),
    ).groupBy(*group_keys)
    shard_results = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search_shard, "query_id long, vec_id array<long>, score array<double>"
    )
    pairs = shard_results.select("query_id", inline(arrays_zip("vec_id", "score")))
    best_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid_vectors.select(
        col("vec_id").cast("long"), "embedding"
    ).distinct()
    return deduplicated.withColumn("width", size("embedding"))


def _count_rows_and_partitions(
    vectors: DataFrame, rows_per_partition: int
) -> tuple[int, int]:
    num_rows, num_elements = vectors.agg(count("*"), F.sum("width")).first()
    return num_rows, max(
        1,
        math.ceil(num_rows / rows_per_partition),
        math.ceil((num_elements or 0) / _VECTOR_ELEMENTS_PER_PARTITION),
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


class PrefixForest:
    """LSH Forest for one shard. All trees share one sorted array, with the tree index in each key's high bits."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        norms = np.linalg.norm(vectors, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()
        self.scaled = (vectors / self.longest).astype(np.float32)
        self.repeated_ids = len(ids) - len(arrays.sorted_unique(ids))
        keys = self._keys(vectors)
        order = np.argsort(keys, axis=1)
        self.keys = np.take_along_axis(keys, order, axis=1).ravel()
        self.members = order.astype(np.int32).ravel()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the neighbour ids and scores for each query, in descending score order."""
        keys = self._keys(queries).T.copy()
        # Cover the levels at which most trees have fewer than k candidates in a single step.
        start_depths = np.median(self._descend(keys, reach=k), axis=1).astype(int)
        return [
            self._ascend(*query_args, k, recall)
            for query_args in zip(ids, queries, keys, self._descend(keys), start_depths)
        ]

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        keys = np.empty((len(self.planes), len(vectors)), np.int64)
        for tree_index, planes in enumerate(self.planes):
            keys[tree_index] = np.packbits(vectors @ planes > 0).view(">u4")
            keys[tree_index] |= tree_index << HASH_BITS
        return keys

    def _descend(self, keys: np.ndarray, reach: int = 1) -> np.ndarray:
        """Return the length of the longest prefix that each key shares with ``reach`` entries on one side of it."""
        positions = np.searchsorted(self.keys, keys)
        left_keys, right_keys = (
            self.keys.take(indices, mode="clip")
            for indices in (positions - reach, positions + reach - 1)
        )
        return np.maximum(
            HASH_BITS - np.frexp(np.minimum(left_keys ^ keys, right_keys ^ keys))[1], 0
        )

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        keys: np.ndarray,
        depths: np.ndarray,
        start_depth: int,
        k: int,
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        unvisited = self.ids != query_id
        norm = np.linalg.norm(query)
        ids = self.ids[:0]
        scores = np.empty(0)
        unit_query = (query / norm).astype(np.float32)
        for depth in range(start_depth, -1, -1):
            bucket_width = 1 << (HASH_BITS - depth)
            prefixes = keys[depths >= depth] & -bucket_width
            starts = self.keys.searchsorted(prefixes)
            ends = self.keys.searchsorted(prefixes + bucket_width)
            matched = np.zeros_like(unvisited)
            matched[self.members.take(arrays.concat_ranges(starts, ends - starts))] = (
                True
            )
            candidates = self._contenders(
                np.flatnonzero(matched & unvisited), unit_query, k
            )
            unvisited &= ~matched
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            candidate_scores = np.einsum("ij,j->i", self.vectors[candidates], query)
            ids, scores = self._best(
                np.append(ids, self.ids[candidates]),
                np.append(scores, candidate_scores),
                k,
            )
            if not unvisited.any() or (
                len(ids) == k
                and self._miss_chance(scores[-1] / norm, depth) < 1 - recall
            ):
                break
        return ids, scores

    def _contenders(
        self, candidates: np.ndarray, unit_query: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the candidates that could be in the top ``k``, allowing for worst-case float32 rounding error."""
        min_candidates = k + self.repeated_ids
        if len(candidates) <= min_candidates:
            return candidates
        batches = (
            candidates[start : start + _CACHE_BLOCK_ROWS]
            for start in range(0, len(candidates), _CACHE_BLOCK_ROWS)
        )
        approx_scores = np.concatenate(
            [self.scaled.take(batch, axis=0) @ unit_query for batch in batches]
        )
        return candidates[
            approx_scores
            >= np.partition(approx_scores, -min_candidates)[-min_candidates]
            - (len(unit_query) + 2) * 2**-22
        ]

    def _best(
        self, ids: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))
        if self.repeated_ids:
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        return ids[order[:k]], scores[order[:k]]

    def _miss_chance(self, score: float, depth: int) -> float:
        """Bound the probability that a vector with this unit-query score matches ``depth`` prefix bits in no tree."""
        min_cosine = score / (self.longest if score > 0 else self.shortest)
        bit_collision_prob = 1 - math.acos(min(1.0, max(-1.0, min_cosine))) / math.pi
        return (1 - bit_collision_prob**depth) ** len(self.planes)
