"""NumPy views over text batches, for operators that run inside Arrow tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so tasks process it in slices of this size.
SLICE_BYTES = 1 << 20


def to_string_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """Convert ``texts`` to one contiguous array, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.LargeStringArray]:
    """Yield consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    texts = to_string_array(texts)
    slice_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    for start, end in pairwise([*np.flatnonzero(is_run_start(slice_ids)), len(texts)]):
        yield texts[start:end]
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and their allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def to_bytes_and_offsets(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their zero-based offsets."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def is_singleton_run(values: np.ndarray) -> np.ndarray:
    """Return a mask marking values that differ from both neighbours."""
    is_start = is_run_start(values)
    return is_start & np.roll(is_start, -1)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def collect_lists_by_group(
    name: str, group_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into lists, one row per group, which is much cheaper to shuffle than one row per value."""
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(is_run_start(group_keys[order]))
    offsets = pa.array(np.append(group_starts, len(group_keys)), pa.int32())
    lists = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.table({name: group_keys[order[group_starts]], **lists})


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


class WordBatch(NamedTuple):
    """The words of a batch of texts, flattened in input order."""

    values: pa.DictionaryArray
    byte_starts: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.values.dictionary)[self.values.indices.to_numpy()]


def split_words(
    texts: pa.LargeStringArray, word_byte_table: np.ndarray | None = None
) -> WordBatch:
    """Split texts into runs of the bytes flagged in ``word_byte_table``. By default, split on ASCII whitespace."""
    data, offsets = to_bytes_and_offsets(texts)
    is_word_byte = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        if word_byte_table is None
        else word_byte_table[data]
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    values = from_bytes_and_offsets(
        data[is_word_byte], sizes_to_offsets(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    return WordBatch(values, starts, np.searchsorted(starts, offsets))


def hash_strings(values: pa.LargeStringArray) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def random_odd_integers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit integers that are deterministic across machines."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % index, seed) | 1 for index in range(count)],
        np.uint64,
    )


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of the window of ``width`` consecutive ``hashes`` at each start index."""
    combined = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(random_odd_integers(width, seed)):
        combined += hashes[offset:][starts]
        combined *= multiplier
        combined ^= combined >> np.uint64(32)
    return combined


def to_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and text offsets."""
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    code_points = np.frombuffer(
        to_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    return code_points, sizes_to_offsets(pc.utf8_length(padded).to_numpy())
