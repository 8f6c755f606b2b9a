"""Bin-pack pieces into as few sequences as possible, using Martello-Toth reduction and best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram, which has at most ``capacity`` entries. The reduction (Martello and Toth, 1990) fixes every
set of up to three pieces that provably dominates all other ways to fill its longest piece's
sequence. Best-fit decreasing packs the rest. Spark then ranks the pieces by length and joins each
one to the slot that the plan assigns to its rank.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)

from daybook.llm.columns import columns_except, unique_column_name
from daybook.llm.ranking import rank_rows
from daybook.session import checkpoint_to_shared_dir

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


class SequenceLayout(NamedTuple):
    """A packing pattern of ``(length, piece count)`` runs, and the number of sequences that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id``, contiguous from 0, and each piece's ``offset`` within its sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_into_pieces``; any other length raises ``ValueError``. Every row is assigned exactly once,
    including duplicates and rows with a null id. A hash of ``doc_id`` and ``piece`` breaks ties in
    length. Empty input returns an empty result.
    """
    rank_col = unique_column_name(pieces, "rank")
    slot_col = unique_column_name(pieces, "slot")
    ranked, counts = rank_rows(
        checkpoint_to_shared_dir(pieces),
        ["length"],
        xxhash64("doc_id", "piece"),
        rank_col,
    )
    histogram = dict(counts.limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    # The plan has a few layouts per distinct length, so its size depends only on the capacity.
    slot_type = pa.struct([(name, pa.int64()) for name in _SLOT_FIELDS])
    slots = pa.table(
        {
            slot_col: pa.array(
                _layouts_to_slots(plan_layouts(histogram, capacity)), slot_type
            )
        }
    )
    slot = col(slot_col)
    index_in_slot = col(rank_col) - slot["first_rank"]
    join_condition = (
        (col("length") == slot["length"])
        & (index_in_slot >= 0)
        & (index_in_slot < slot["pieces"])
    )
    return ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(slots)), join_condition
    ).select(
        *columns_except(pieces, "sequence_id", "offset"),
        (
            slot["first_sequence"]
            + call_function("div", index_in_slot, slot["per_sequence"])
        ).alias("sequence_id"),
        (slot["offset"] + index_in_slot % slot["per_sequence"] * slot["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths`` in offset order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return layouts that pack exactly the pieces in ``histogram``, a mapping of length to count."""
    fixed_layouts, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_layouts + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[SequenceLayout], Counter[int]]:
    """Return layouts that belong to some optimal packing, and a histogram of the remaining pieces."""
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    fixed_layouts = []
    for length in lengths[::-1]:
        while remaining[length] and (
            dominant_set := _find_dominant_set(length, remaining, lengths, capacity)
        ):
            # Removing pieces only removes alternatives, so the set stays dominant as long as it can be formed.
            num_sequences = min(
                remaining[piece_length] // count
                for piece_length, count in dominant_set.items()
            )
            fixed_layouts.append(
                SequenceLayout(tuple(dominant_set.items()), num_sequences)
            )
            for piece_length, count in dominant_set.items():
                remaining[piece_length] -= count * num_sequences
                if not remaining[piece_length]:
                    lengths.remove(piece_length)
    return fixed_layouts, +remaining


def _find_dominant_set(
    length: int, remaining: Counter[int], lengths: list[int], capacity: int
) -> Counter[int] | None:
    """Return a dominant feasible set containing a piece of this length, or None if dominance can't be proved."""
    free_space = capacity - length
    if remaining[free_space] > (free_space == length):
        return Counter([length, free_space])

    def iter_candidate_lengths() -> Iterator[int]:
        for other_length in islice(lengths, bisect_right(lengths, free_space)):
            yield from [other_length] * min(
                remaining[other_length] - (other_length == length), 3
            )

    shortest = list(islice(iter_candidate_lengths(), 3))
    if not shortest:
        return Counter([length])
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the longest equal or shorter one that still fits.
    candidates = list(iter_candidate_lengths())
    pairs = [
        (longer, candidates[num_fitting - 1])
        for index, longer in enumerate(candidates)
        if (num_fitting := bisect_right(candidates, free_space - longer, hi=index))
    ]
    longest = candidates[-1]
    undominated_pairs = [pair for pair in pairs if sum(pair) > longest]
    if not undominated_pairs:
        return Counter([length, longest])
    first, second = undominated_pairs[-1]
    if first == longest and all(shorter <= second for _, shorter in undominated_pairs):
        return Counter([length, first, second])
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack each piece, longest first, where it leaves the least free space. Identical sequences are filled in bulk."""
    layouts_by_free_space: list[tuple[int, SequenceLayout]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(layouts_by_free_space, (length,))
            free_space, layout = (
                layouts_by_free_space.pop(best_index)
                if best_index < len(layouts_by_free_space)
                else (capacity, SequenceLayout((), remaining))
            )
            # The chosen sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, remaining)
            num_filled = min(layout.sequences, remaining // per_sequence)
            insort(
                layouts_by_free_space,
                (
                    free_space - per_sequence * length,
                    SequenceLayout((*layout.runs, (length, per_sequence)), num_filled),
                ),
            )
            if layout.runs and num_filled < layout.sequences:
                insort(
                    layouts_by_free_space,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.sequences - num_filled),
                    ),
                )
            remaining -= num_filled * per_sequence
    return [layout for _, layout in layouts_by_free_space]


def _layouts_to_slots(layouts: list[SequenceLayout]) -> list[tuple[int, ...]]:
    """Convert each layout run to a slot covering a range of piece ranks, with pieces ranked by length."""
    runs, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.runs:
            runs.append(
                (
                    length,
                    per_sequence * layout.sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += layout.sequences
    slots, first_rank = [], 0
    for length, num_pieces, *placement in sorted(runs):
        slots.append((length, first_rank, num_pieces, *placement))
        first_rank += num_pieces
    return slots
