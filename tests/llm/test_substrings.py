"""Tests that substring deduplication with difference-cover anchors matches brute-force window comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from daybook.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_words,
    records,
    with_conflicting_columns,
    words,
)


def brute_force_substring_dedup(rows, width):
    def iter_windows(text):
        return enumerate(zip(*(words(text)[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update((window, doc_id) for _, window in iter_windows(text))
    for doc_id, text in rows:
        starts = [
            start
            for start, window in iter_windows(text)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        retained_words = tuple(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )
        yield doc_id, len(words(text)), len(removed_positions), retained_words


@pytest.mark.parametrize("period", [1, 2, 7, 13, 25])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5


@pytest.mark.parametrize(("width", "equal_rows"), [(13, 2), (4, 2), (13, 300)])
def test_matches_brute_force_at_every_alignment(spark, width, equal_rows):
    rng, texts = Random(1), []
    for length in (width - 1, width, 60):
        for offsets in ((a, b) for a in range(7) for b in range(7)):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage + random_words(rng, offset % 3)
                for offset in offsets
            ]
    texts += [rng.choices("ab", k=80) for _ in range(30)] + [texts[-1]] * 150
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, rows[-1][1]),
        (rows[0][0], rows[200][1]),
        (10**7, EDGE_CASE_ROWS[-2][1]),
    ]
    rows += [rows[201], (None, None)] * equal_rows

    docs_df = with_conflicting_columns(documents(spark, rows), "n_words")
    result = records(remove_repeated_passages(docs_df, width, shard_bytes=60_000))
    actual = (
        (row["doc_id"], row["n_words"], row["n_removed"], tuple(words(row["text"])))
        for row in result
    )
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, width))
    assert_columns_preserved(result)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, "a b c a b c"), (2, " x\ty\n\na  b\nc z\n"), (3, None), (4, "a b c")]
    result = {
        row["doc_id"]: row["text"]
        for row in records(remove_repeated_passages(documents(spark, rows), 3))
    }
    assert result == {1: "a b c a b c", 2: " x\ty\n\nz\n", 3: None, 4: ""}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert len(records(remove_repeated_passages(documents(spark, rows)))) == len(rows)
