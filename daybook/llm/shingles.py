"""Hashed word shingle sets, and counts of the shingles unique to each text."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm import arrays
from daybook.llm.columns import get_shuffle_partitions

_SHINGLES_PER_BUCKET = 2 << 20


def compute_shingle_sets(texts: pa.LargeStringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    # Zero-pad each text so that one shorter than the shingle width still yields a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    text_starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    hashes = arrays.hash_windows(
        padded, arrays.concat_ranges(text_starts, n_shingles), width
    )
    return [
        arrays.sorted_unique(hashes[start:end])
        for start, end in pairwise(arrays.sizes_to_offsets(n_shingles))
    ]


def group_near_duplicates_in_memory(
    texts: pa.LargeStringArray, threshold: Fraction = Fraction(4, 5), width: int = 5
) -> np.ndarray:
    """Return a group id for each in-memory text, matching texts as ``near_duplicate_groups`` does.

    Uses prefix filtering (Xiao et al., 2008): two sufficiently similar sets must overlap in their rarest
    shingles, so only those pairs are compared and no match is missed.
    """
    sets = [
        hashes
        for text_slice in arrays.iter_text_slices(texts)
        for hashes in compute_shingle_sets(text_slice, width)
    ]
    vocabulary, doc_freqs = np.unique(
        np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True
    )
    groups, inverted_index = np.arange(len(sets)), {}
    for current, shingles in sorted(enumerate(sets), key=lambda item: len(item[1])):
        size = len(shingles)
        freqs = doc_freqs[np.searchsorted(vocabulary, shingles)]
        rarest_first = shingles[np.argsort(freqs, kind="stable")]
        n_unique = np.count_nonzero(freqs == 1)
        is_candidate = np.zeros(len(sets), bool)
        for shingle in (
            inverted_index.keys()
            & rarest_first[n_unique : size - math.ceil(threshold * size) + 1].tolist()
        ):
            is_candidate[inverted_index[shingle]] = True
        candidates = np.flatnonzero(is_candidate)
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            overlap = len(np.intersect1d(shingles, sets[candidate], assume_unique=True))
            if threshold.denominator * overlap >= threshold.numerator * (
                size + len(sets[candidate]) - overlap
            ):
                groups[groups == groups[current]] = groups[candidate]
                candidates = candidates[groups[candidates] != groups[current]]
        # The remaining sets are at least as large and need more overlap, so indexing a shorter prefix is enough.
        for shingle in rarest_first[
            n_unique : size - math.ceil(2 * threshold / (1 + threshold) * size) + 1
        ].tolist():
            inverted_index.setdefault(shingle, array("q")).append(current)
    return groups


def count_unique_shingles(texts: DataFrame, width: int, max_shingles: int) -> DataFrame:
    """Count each ``node``'s ``text`` shingles that occur in no other row, as ``n_private``.

    Nodes with none are omitted. ``max_shingles`` is an upper bound on the total shingle count and sets
    the number of buckets. A batch emits each shingle at most twice, however often it occurs.
    """
    n_buckets = max(get_shuffle_partitions(texts), max_shingles // _SHINGLES_PER_BUCKET)

    def hash_partition(keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
        bucket_ids = arrays.hash_windows(
            keys.view(np.uint64), np.arange(len(keys)), 1
        ) % np.uint64(n_buckets)
        return arrays.collect_lists_by_group(
            "bucket", bucket_ids.astype(np.int64), **columns
        )

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                hashes
                for text_slice in arrays.iter_text_slices(batch["text"])
                for hashes in compute_shingle_sets(text_slice, width)
            ]
            shingles = np.concatenate(sets).view(np.int64)
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in sets]
            )
            order = np.argsort(shingles)
            is_first = arrays.is_run_start(shingles[order])
            indices = order[is_first | np.roll(is_first, 1)]
            yield from hash_partition(
                shingles[indices], shingles=shingles[indices], nodes=nodes[indices]
            ).to_batches()

    def find_unique_shingle_nodes(bucket: pa.Table) -> pa.Table:
        shingles = arrays.flat(bucket["shingles"])
        order = np.argsort(shingles)
        nodes = arrays.flat(bucket["nodes"])[
            order[arrays.is_singleton_run(shingles[order])]
        ]
        return hash_partition(nodes, nodes=nodes)

    def count_by_node(bucket: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(arrays.flat(bucket["nodes"]), return_counts=True)),
            ["node", "n_private"],
        )

    shingles_df = texts.mapInArrow(
        emit_shingles, "bucket long, shingles array<long>, nodes array<long>"
    )
    nodes_df = shingles_df.groupBy("bucket").applyInArrow(
        find_unique_shingle_nodes, "bucket long, nodes array<long>"
    )
    return nodes_df.groupBy("bucket").applyInArrow(
        count_by_node, "node long, n_private long"
    )
