"""Tests that sequence packing is lossless and dominance reduction preserves the optimal sequence count."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from daybook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from daybook.llm.queries import tokenizer_file
from daybook.llm.tokens import ID_TYPE, ChunkEncoder, tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_prose,
    records,
    with_conflicting_columns,
)


def optimal_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (sequence count, tokens in the last sequence) for these piece lengths."""
        states = (
            (solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        )
        options = (
            (n, used + length) if used + length <= capacity else (n + 1, length)
            for (n, used), length in states
        )
        return min(options, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def test_dominance_reduction_preserves_optimality():
    rng, piece_counts = Random(6), set()
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice([1, 5, 8]), rng.choice([14, 30])) for _ in range(9)
        ]
        fixed_layouts, remaining = reduce_by_dominance(Counter(lengths), 30)
        piece_counts.update(
            sum(count for _, count in layout.runs) for layout in fixed_layouts
        )
        num_fixed = sum(layout.sequences for layout in fixed_layouts)
        assert num_fixed + optimal_sequence_count(
            remaining.elements(), 30
        ) == optimal_sequence_count(lengths, 30)
    assert piece_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = Random(7)
    for _ in range(50):
        lengths, free_capacities = rng.choices(rng.sample(range(1, 65), 12), k=300), []
        for length in sorted(lengths, reverse=True):
            free = min((free for free in free_capacities if free >= length), default=64)
            if free < 64:
                free_capacities.remove(free)
            free_capacities.append(free - length)
        layouts = best_fit_decreasing(Counter(lengths), 64)
        loads = [
            sum(length * count for length, count in runs)
            for runs, sequences in layouts
            for _ in range(sequences)
        ]
        assert sorted(64 - load for load in loads) == sorted(free_capacities)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k", "word_bpe_49k"])
def test_chunk_caching_preserves_token_ids(vocabulary):
    tokenizer = Tokenizer.from_file(
        tokenizer_file().replace("byte_bpe_50k", vocabulary)
    )
    rng = Random(8)
    fragments = [
        *"   \n\n\t\r\x00\x1c\x85\xa0  　.,'sé語𝒳7<",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    token_ids, offsets = ChunkEncoder(tokenizer).encode(
        pa.array(texts, pa.large_string())
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def test_packing_is_lossless_contiguous_and_near_optimal(spark):
    rng = Random(9)
    capacity = 128
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = [(doc_id, random_prose(rng, rng.randint(1, 8))) for doc_id in range(300)]
    rows += [
        *EDGE_CASE_ROWS[:-1],
        (301, " a" * 127),
        (302, " a" * 128),
        (303, " a" * 255),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "length"),
        tokenizer_file(),
        capacity,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), capacity)
    pieces = records(packed_df)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }

    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected[
                doc_id,
                piece_index,
                start,
                np.array(token_ids[start:end], ID_TYPE).tobytes(),
            ] += 1
    actual, offsets = Counter(), defaultdict(list)
    for row in pieces:
        token_bytes = sequences[row["sequence_id"]]["ids"][4 * row["offset"] :][
            : 4 * row["length"]
        ]
        actual[row["doc_id"], row["piece"], row["start"], token_bytes] += 1
        offsets[row["sequence_id"]].append(row["offset"])
    assert actual == expected
    for sequence_id in range(len(sequences)):
        *starts, end = accumulate(sequences[sequence_id]["lengths"], initial=0)
        assert sorted(offsets[sequence_id]) == starts and end <= capacity
    assert len(sequences) <= 1.01 * sum(row["length"] for row in pieces) / capacity
    assert_columns_preserved(pieces)


def test_empty_input_returns_no_rows(spark):
    assert (
        records(
            pack_pieces(tokenize_into_pieces(documents(spark, []), tokenizer_file()))
        )
        == []
    )
