"""Near-duplicate detection using min-max hashing (Ji et al., 2013).

Each permutation of a document's shingles gives two signature values, its minimum and its maximum,
so half as many permutations are needed as for MinHash. Documents that agree on a band of values share
an LSH bucket, whose *leader* is its minimum id. Buckets with the same leader form a *neighbourhood*.

Candidates in a neighbourhood are verified on full shingle sets in *tiles* of bounded size. A tile
emits only the spanning edges that connect its components, not all similar pairs. An oversized
neighbourhood is split into several tiles that each include the leader, which connects a large cluster
of near duplicates in linear time. Members with too many unique shingles, such as pages that share
only a template, provably have no further edges and are pruned. The remaining members outside the
largest component are compared with all the others, tile by tile, so that no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.columns import (
    columns_except,
    limit_arrow_batch_size,
    get_shuffle_partitions,
)
from daybook.llm.shingles import count_unique_shingles, compute_shingle_sets
from daybook.operators.components import connected_components
from daybook.operators.keyed import broadcast_if_small, with_group_aggregates
from daybook.session import checkpoint_to_shared_dir

BAND_WIDTH = 6
BLOCK_DOCS = 256
# A document takes one slot in its block per this many shingles, which bounds a tile's memory use.
_SHINGLES_PER_SLOT = 4_096
_EDGES_PER_TASK = 500_000


def band_count(threshold: float, miss_rate: float) -> int:
    """Return an even band count that limits the false negative rate at ``threshold`` to ``miss_rate``."""
    if threshold == 1:
        return 2
    return 2 * math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_WIDTH)) / 2)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` per row.

    Two documents share an edge if the Jaccard similarity of their word shingles, with A-Z lowercased,
    is at least ``threshold``. Every edge is verified on the full sets of 64-bit shingle hashes. A
    text shorter than ``shingle_words`` forms a single shingle; long texts are not truncated.

    A text that is null or has no words has no edges. Nor does a row with a null id, which gets a null
    component and is kept. Rows with the same ``doc_id`` share a component, connected through any of
    their texts. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("node"), col("text").cast("string")
    )
    sketch = _compute_lsh_sketch(
        col("text"), shingle_words, band_count(threshold, miss_rate)
    )
    sketches = checkpoint_to_shared_dir(texts.select("node", inline(array(sketch))))

    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    by_digest = checkpoint_to_shared_dir(
        with_group_aggregates(valid_sketches, ["digest"], parent=F.min("node"))
    )
    exact_match_edges = by_digest.filter("node != parent").select("node", "parent")
    members = checkpoint_to_shared_dir(
        _build_candidate_neighbourhoods(by_digest.filter("node = parent"))
    )
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("seats") / block_docs).alias("blocks")
    )
    oversized = checkpoint_to_shared_dir(block_counts.filter("blocks > 1"))
    oversized_count = oversized.count()
    members = members.join(
        broadcast_if_small(oversized, oversized_count), "leader", "left"
    )

    def verify_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidate_edges(tiles, texts, shingle_words, min_similarity)

    components = _find_components(
        exact_match_edges.unionByName(verify_edges(_build_leader_tiles(members)))
    )
    if oversized_count:
        candidates = _prune_by_unique_shingles(
            members.filter("blocks > 1"), sketches, texts, shingle_words, min_similarity
        )
        cross_component_tiles = _build_cross_component_tiles(
            candidates, components, block_docs
        )
        components = _find_components(
            components.unionByName(verify_edges(cross_component_tiles))
        )
    return sketches.join(components, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("parent", "node").alias("component_id"),
        col("parent").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns, deduplicated on id and text."""
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    by_id = groups.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("copies")
    )
    affected_ids = checkpoint_to_shared_dir(by_id.filter("NOT kept OR copies > 1"))
    affected_count = affected_ids.count()

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(
            ids.select(col("doc_id").alias("id")), affected_count
        )
        return docs.join(join_keys, docs["doc_id"].eqNullSafe(join_keys["id"]), how)

    first_row = first(struct(*columns_except(docs))).alias("row")
    deduplicated = (
        filter_docs_by_id(affected_ids.filter("kept"), "left_semi")
        .groupBy("doc_id", "text")
        .agg(first_row)
    )
    return filter_docs_by_id(affected_ids, "left_anti").union(
        deduplicated.select("row.*")
    )


def min_max_signatures(
    shingle_sets: Sequence[np.ndarray], permutations: int
) -> np.ndarray:
    """Return each set's minima under all permutations, followed by its maxima. Empty sets get zeros."""
    offsets = arrays.sizes_to_offsets([len(shingles) for shingles in shingle_sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    values = np.concatenate(shingle_sets).astype(np.uint32)
    signatures = np.zeros((len(shingle_sets), 2 * permutations), np.uint64)
    for index, multiplier in enumerate(
        arrays.random_odd_integers(permutations, seed=2).astype(np.uint32)
    ):
        permuted = values * multiplier
        signatures[non_empty, index] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, permutations + index] = np.maximum.reduceat(
            permuted, starts
        )
    return signatures


def _compute_lsh_sketch(text: Column, shingle_words: int, bands: int) -> Column:
    """Compute a text's shingle count, shingle set digest and LSH bucket keys.

    Each band holds only minima or only maxima, so that its values are independent.
    """

    def sketch_slice(texts: pa.LargeStringArray) -> pa.StructArray:
        shingle_sets = compute_shingle_sets(texts, shingle_words)
        signatures = min_max_signatures(shingle_sets, bands * BAND_WIDTH // 2).ravel()
        bucket_keys = arrays.hash_windows(
            signatures, np.arange(0, len(signatures), BAND_WIDTH), BAND_WIDTH
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                np.arange(0, len(bucket_keys) + 1, bands), bucket_keys.view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_slice(text_slice) for text_slice in arrays.iter_text_slices(texts)]
        )

    return arrow_udf(sketch, "n_shingles long, digest binary, buckets array<long>")(
        text
    )


def _build_candidate_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct (bucket leader, document) pair, excluding self-pairs."""
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).cast("int")
    bucket_entries = sketches.select(
        "node", slots.alias("seats"), explode("buckets").alias("bucket")
    )
    members = with_group_aggregates(
        bucket_entries, ["bucket"], leader=F.min("node")
    ).filter("node != leader")
    return members.groupBy("leader", "node").agg(F.max("seats").alias("seats"))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    block = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    tile = xxhash64("leader", block).alias("tile")
    tile_members = members.select(
        tile, explode(array("node", "leader")).alias("node")
    ).distinct()
    return tile_members.withColumn("component", col("node"))


def _prune_by_unique_shingles(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Drop members whose Jaccard upper bound is below ``threshold``, since unique shingles are never shared."""
    sizes = sketches.groupBy("node").agg(
        count("*").alias("rows"), F.sum("n_shingles").alias("n_shingles")
    )
    nodes = checkpoint_to_shared_dir(sizes.join(members, "node", "left_semi"))
    node_count, shingle_count = nodes.agg(count("*"), F.sum("n_shingles")).first()
    member_texts = texts.join(
        broadcast_if_small(nodes, node_count), "node", "left_semi"
    )
    node_stats = nodes.join(
        count_unique_shingles(member_texts, shingle_words, shingle_count),
        "node",
        "left",
    )
    # For an id with several texts, the combined count doesn't apply to any single text, so use 0.
    n_unique = coalesce(when(col("rows") == 1, col("n_private")), lit(0))
    counts = checkpoint_to_shared_dir(
        node_stats.select("node", "n_shingles", n_unique.alias("n_private"))
    )
    member_stats = members.join(broadcast_if_small(counts, node_count), "node")
    min_unique = checkpoint_to_shared_dir(
        member_stats.groupBy("leader").agg(F.min("n_private").alias("fewest_private"))
    )
    max_intersection = col("n_shingles") - col("n_private")
    min_union = col("n_shingles") + col("fewest_private")
    can_reach_threshold = (
        threshold.denominator * max_intersection >= threshold.numerator * min_union
    )
    return member_stats.join(
        broadcast_if_small(min_unique, min_unique.count()), "leader"
    ).filter(can_reach_threshold)


def _build_cross_component_tiles(
    members: DataFrame, components: DataFrame, block_docs: int
) -> DataFrame:
    """Pair each block of members outside the largest component with every block in its neighbourhood."""
    member_components = checkpoint_to_shared_dir(
        members.join(components, "node", "left").select(
            "leader", "node", "seats", coalesce("parent", "node").alias("component")
        )
    )
    component_sizes = member_components.groupBy("leader", "component").agg(
        F.sum("seats").alias("seats")
    )
    layouts = checkpoint_to_shared_dir(
        component_sizes.groupBy("leader")
        .agg(
            F.max(struct("seats", "component"))["component"].alias("largest"),
            ceil(F.max("seats") / block_docs).alias("inner_blocks"),
            ceil((F.sum("seats") - F.max("seats")) / block_docs).alias("outer_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    node_hash = xxhash64("node")
    is_in_largest = col("component") == col("largest")
    block = when(is_in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    blocks_to_compare = sequence(
        lit(0), when(is_in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_pairs = member_components.join(
        broadcast_if_small(layouts, layouts.count()), "leader"
    ).select(
        "leader",
        "node",
        "component",
        block.alias("own"),
        explode(blocks_to_compare).alias("other"),
    )
    tile = xxhash64("leader", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile.alias("tile"), "node", "component")


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def iter_shingled_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = (
                shingles
                for text_slice in arrays.iter_text_slices(batch["text"])
                for shingles in compute_shingle_sets(text_slice, shingle_words)
            )
            rows = zip(
                batch["tile"].to_pylist(), batch["component"].to_pylist(), shingle_sets
            )
            yield from (row for row in rows if len(row[2]))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for _, rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, components, shingle_sets = zip(*rows)
            edges.update(
                _find_spanning_edges(np.array(components), shingle_sets, threshold)
            )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        yield pa.record_batch({"node": endpoints[:, 0], "parent": endpoints[:, 1]})

    tiles = checkpoint_to_shared_dir(tiles)
    tile_texts = (
        texts.join(broadcast_if_small(tiles, tiles.count()), "node")
        .drop("node")
        .distinct()
    )
    by_tile = tile_texts.repartition(
        get_shuffle_partitions(tiles), "tile"
    ).sortWithinPartitions("tile")
    return by_tile.mapInArrow(verify_partition, "node long, parent long")


def _find_spanning_edges(
    components: np.ndarray, shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the ``components`` of a tile that contain similar shingle sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = arrays.sizes_to_offsets(sizes)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    for i in range(len(shingle_sets) - 1):
        remaining = slice(i + 1, len(shingle_sets))
        next_offset = offsets[i + 1]
        in_other_component = components[remaining] != components[i]
        if not in_other_component.any():
            return
        in_current_set = np.zeros(len(vocabulary), bool)
        in_current_set[shingle_ids[offsets[i] : next_offset]] = True
        overlap = np.add.reduceat(
            in_current_set[shingle_ids[next_offset:]],
            offsets[remaining] - next_offset,
            dtype=np.int64,
        )
        is_similar = threshold.denominator * overlap >= threshold.numerator * (
            sizes[i] + sizes[remaining] - overlap
        )
        for other in set(
            components[remaining][in_other_component & is_similar].tolist()
        ):
            yield other, int(components[i])
            components[components == other] = components[i]


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components after coalescing: edges are tiny next to texts, and larger partitions need fewer passes."""
    edges = checkpoint_to_shared_dir(edges)
    return connected_components(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))
