"""Substring deduplication: remove passages found in earlier documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences include every value modulo a period.
Any two copies of a window therefore reach cover positions at a common offset of less than one period.
Only the short *anchors* at those positions are hashed (3 of every 7 positions for 13-word windows), and
only duplicate anchors are extended to the full windows that contain them.

Documents are hash-partitioned into shards of a few megabytes. Each shard emits every distinct key once,
however often it occurs, and receives the keys it shares with other shards. No pairs are generated.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.columns import (
    columns_except,
    get_shuffle_partitions,
    unique_column_name,
)
from daybook.session import checkpoint_to_shared_dir

SHARD_BYTES = 3 << 20
MAX_COPIES_IN_SHARD = 100
# Buckets store only keys, so one bucket can hold several shards' worth.
_SHARDS_PER_BUCKET = 6


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences include every value modulo ``period``."""
    cover, missing = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return missing & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while missing:
        best = max(range(period), key=lambda residue: len(get_new_differences(residue)))
        missing -= get_new_differences(best)
        cover.append(best)
    return sorted(cover)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, counted before removal, and ``n_removed``. Windows are matched against the original
    input. Each word is removed with its trailing whitespace; other formatting is preserved. Windows match
    if they share a bucket and an independent 64-bit hash, so the false positive rate is about one window
    in 10 ** 12 at any corpus size. There are no false negatives.

    Returns one row per input row, so empty input returns an empty result. Null and empty texts have no
    words and are unchanged; long texts are not truncated. Repeats within a text, or between rows with the
    same ``doc_id``, are not removed. Rows with a null id are excluded from matching and keep their text.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    duplicate_stats = docs.groupBy(xxhash64("doc_id", "text")).agg(
        count("*").alias("copies"), F.max(octet_length("text")).alias("bytes")
    )
    max_copies, text_bytes = duplicate_stats.agg(
        F.max("copies"), F.sum(col("copies") * col("bytes"))
    ).first()
    if (max_copies or 0) <= MAX_COPIES_IN_SHARD:
        return _deduplicate_in_shards(docs, window, text_bytes or 0, shard_bytes)

    # Rows with the same id and text hash to one shard. To avoid skew, process them once and join the result back.
    key_col = unique_column_name(docs, "row")
    join_key = struct(col("doc_id"), sha2("text", 256).alias("digest"))
    distinct_docs = (
        docs.select("doc_id", "text").distinct().withColumn(key_col, join_key)
    )
    deduplicated = checkpoint_to_shared_dir(
        _deduplicate_in_shards(distinct_docs, window, text_bytes or 0, shard_bytes)
    )
    other_cols = columns_except(docs, "doc_id", "text", "n_words", "n_removed")
    joined = docs.select(join_key.alias(key_col), *other_cols).join(
        deduplicated, key_col
    )
    return joined.select("doc_id", "text", *other_cols, "n_words", "n_removed")


def _deduplicate_in_shards(
    docs: DataFrame, window: int, text_bytes: int, shard_bytes: int
) -> DataFrame:
    n_shards = max(get_shuffle_partitions(docs), math.ceil(text_bytes / shard_bytes))
    search = _ShardSearch(
        window,
        buckets=max(get_shuffle_partitions(docs), n_shards // _SHARDS_PER_BUCKET),
    )

    other_cols = columns_except(docs, "doc_id", "text", "n_words", "n_removed")
    sharded = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(n_shards)).alias("shard"),
        col("doc_id").cast("long"),
        col("text").cast("string"),
        *([struct(*other_cols).alias("others")] if other_cols else []),
    )
    texts_by_shard = sharded.drop("others").groupBy("shard")

    anchors = texts_by_shard.applyInArrow(
        lambda shard: search.report_anchors(shard),
        "bucket long, anchors array<int>, shard long",
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_cross_shard_anchors, "shard long, anchors array<int>"
    )
    windows = texts_by_shard.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        lambda shard, matches: search.report_windows(shard, matches),
        "bucket long, windows array<long>, first_docs array<long>, shard long",
    )
    duplicates = windows.groupBy("bucket").applyInArrow(
        _find_cross_shard_duplicates, "shard long, windows array<long>"
    )
    matches_by_shard = shared_anchors.unionByName(
        duplicates, allowMissingColumns=True
    ).groupBy("shard")
    schema = (
        sharded.drop("shard").schema.add("n_words", "long").add("n_removed", "long")
    )
    deduplicated = (
        sharded.groupBy("shard")
        .cogroup(matches_by_shard)
        .applyInArrow(lambda shard, matches: search.cut(shard, matches), schema)
    )
    return deduplicated.select(
        "doc_id", "text", *(["others.*"] if other_cols else []), "n_words", "n_removed"
    )


class _Shard:
    """The words of a shard's documents, indexed by position within the shard."""

    def __init__(self, docs: pa.Table) -> None:
        self.texts = arrays.to_string_array(docs["text"])
        self.words = arrays.split_words(self.texts)
        self.hashes = self.words.hashes()
        self.sizes = np.diff(self.words.bounds)
        self._doc_ids = docs["doc_id"].fill_null(0).to_numpy()
        self._has_id = docs["doc_id"].is_valid().to_numpy()

    def starts(self, width: int, offset: int = 0, step: int = 1) -> np.ndarray:
        """Return the starts of each document's ``width``-word windows, every ``step`` words from ``offset``."""
        counts = np.maximum((self.sizes - width - offset) // step + 1, 0) * self._has_id
        return np.repeat(
            self.words.bounds[:-1] + offset, counts
        ) + step * arrays.concat_ranges(np.zeros_like(counts), counts)

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self._doc_ids[np.searchsorted(self.words.bounds, positions, "right") - 1]


class _ShardSearch:
    """Per-shard logic for the three deduplication passes."""

    def __init__(self, window: int, buckets: int) -> None:
        self.window, self.buckets = window, buckets
        self.period = (window + 1) // 2
        self.anchor_width = window - self.period + 1
        self.cover = difference_cover(self.period)

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        """Emit the distinct anchors. Keys are 32-bit, as a collision only costs an unnecessary extension."""
        hashes = arrays.sorted_unique(self._anchors(_Shard(docs))[1])
        return self._report(
            docs, hashes >> np.uint64(32), anchors=hashes.astype(np.int32)
        )

    def report_windows(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        """Emit the distinct windows around shared anchors, each with its smallest ``doc_id`` in the shard."""
        shard = _Shard(docs)
        starts, keys, doc_ids = self._extend(shard, matches)
        first_idx = np.flatnonzero(arrays.is_run_start(keys))
        bucket_hashes = arrays.hash_windows(
            shard.hashes, starts[first_idx], self.window, seed=1
        )
        return self._report(
            docs,
            bucket_hashes,
            windows=keys[first_idx],
            first_docs=_min_per_key(keys, doc_ids)[first_idx],
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        starts, keys, doc_ids = self._extend(shard, matches)
        duplicate_starts = starts[
            (doc_ids > _min_per_key(keys, doc_ids))
            | _is_in_lists(keys, matches["windows"])
        ]
        is_removed = np.zeros(len(shard.hashes), bool)
        for offset in range(self.window):
            is_removed[duplicate_starts + offset] = True
        texts = pc.if_else(
            docs["text"].is_valid(), _remove_words(shard, is_removed), None
        )
        return (
            docs.set_column(
                docs.column_names.index("text"), "text", texts.cast(docs["text"].type)
            )
            .drop_columns("shard")
            .append_column("n_words", pa.array(shard.sizes))
            .append_column(
                "n_removed",
                pa.array(
                    np.diff(arrays.sizes_to_offsets(is_removed)[shard.words.bounds])
                ),
            )
        )

    def _anchors(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        starts = np.concatenate(
            [
                shard.starts(self.anchor_width, residue, self.period)
                for residue in self.cover
            ]
        )
        return starts, arrays.hash_windows(shard.hashes, starts, self.anchor_width)

    def _extend(
        self, shard: _Shard, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, key and ``doc_id`` of each window containing a duplicate anchor, sorted by key."""
        anchor_starts, hashes = self._anchors(shard)
        keys = hashes.astype(np.int32)
        sorted_keys = np.sort(keys)
        shared_keys = np.concatenate(
            [
                sorted_keys[~arrays.is_run_start(sorted_keys)],
                arrays.flat(matches["anchors"]),
            ]
        )
        shared_starts = anchor_starts[
            pc.is_in(keys, pa.array(shared_keys)).to_numpy(zero_copy_only=False)
        ]
        is_candidate = np.zeros(len(shard.hashes), bool)
        for offset in range(self.period):
            is_candidate[np.maximum(shared_starts - offset, 0)] = True
        starts = shard.starts(self.window)
        starts = starts[is_candidate[starts]]
        window_keys = arrays.hash_windows(shard.hashes, starts, self.window).view(
            np.int64
        )
        order = np.argsort(window_keys)
        return starts[order], window_keys[order], shard.doc_ids(starts)[order]

    def _report(
        self, docs: pa.Table, bucket_hashes: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        bucketed = arrays.collect_lists_by_group(
            "bucket",
            (bucket_hashes % np.uint64(self.buckets)).astype(np.int64),
            **columns,
        )
        return bucketed.append_column(
            "shard", pa.repeat(docs["shard"][0], len(bucketed))
        )


def _find_cross_shard_anchors(reports: pa.Table) -> pa.Table:
    keys = arrays.flat(reports["anchors"])
    shard_ids = _repeat_shard_ids(reports, "anchors")
    order = np.argsort(keys)
    shared_idx = order[~arrays.is_singleton_run(keys[order])]
    return arrays.collect_lists_by_group(
        "shard", shard_ids[shared_idx], anchors=keys[shared_idx]
    )


def _find_cross_shard_duplicates(reports: pa.Table) -> pa.Table:
    keys = arrays.flat(reports["windows"])
    shard_ids = _repeat_shard_ids(reports, "windows")
    order = np.argsort(keys)
    first_doc_ids = arrays.flat(reports["first_docs"])[order]
    duplicate_idx = order[first_doc_ids > _min_per_key(keys[order], first_doc_ids)]
    return arrays.collect_lists_by_group(
        "shard", shard_ids[duplicate_idx], windows=keys[duplicate_idx]
    )


def _remove_words(shard: _Shard, is_removed: np.ndarray) -> pa.Array:
    data, offsets = arrays.to_bytes_and_offsets(shard.texts)
    word_starts = np.append(shard.words.byte_starts, len(data))
    starts = word_starts[:-1][is_removed]
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    sizes = np.minimum(word_starts[1:][is_removed], text_ends) - starts
    offset_shifts = arrays.sizes_to_offsets(sizes)[np.searchsorted(starts, offsets)]
    return arrays.from_bytes_and_offsets(
        np.delete(data, arrays.concat_ranges(starts, sizes)), offsets - offset_shifts
    )


def _min_per_key(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key."""
    is_first = arrays.is_run_start(sorted_keys)
    return np.minimum.reduceat(values, np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]


def _is_in_lists(keys: np.ndarray, lists: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(keys, pc.list_flatten(lists)).to_numpy(zero_copy_only=False)


def _repeat_shard_ids(reports: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        reports["shard"].to_numpy(), pc.list_value_length(reports[column]).to_numpy()
    )
