"""Tests that tiled min-max hashing finds the same near-duplicate groups as brute-force comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np

from daybook.llm.near_duplicates import (
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_groups,
)
from tests.helpers import logged_tasks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_words,
    records,
    with_conflicting_columns,
    words,
)


def shingles(text):
    lowered = [word.encode().lower() for word in words(text)]
    return {
        tuple(lowered[start : start + 5])
        for start in range(max(len(lowered) - 4, bool(lowered)))
    }


def brute_force_near_duplicates(rows, threshold_pct):
    shingled = [(doc_id, shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [pair for pair in shingled if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(set_a & set_b)
        if labels[id_a] != labels[id_b] and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(ngrams), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, ngrams in shingled
    )


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        edited[index] = f"edit{rng.randrange(2)}"
    return edited


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**63, size=1_000).astype(np.uint64)
    signature_a, signature_b = min_max_signatures(
        [hashes[:900], hashes[100:]], permutations=2_000
    )
    assert np.allclose(
        (signature_a == signature_b).reshape(2, -1).mean(axis=1), 0.8, atol=0.03
    )


def test_matches_brute_force_when_neighbourhoods_exceed_tile_size(spark):
    rng = Random(2)
    template = random_words(rng, 130)
    chain = [random_words(rng, 100)]
    short = random_words(rng, 24)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(200)]
        + chain
        + [chain[0]] * 50
    )
    # Sharing 17 of 20 shingles is exactly at the threshold. Lowercasing applies only to ASCII A-Z.
    texts += [
        short,
        short[:21],
        short[4:],
        ["Few", "WORDS"],
        ["few", "words"],
        ["few"],
        ["é"],
        ["É"],
    ]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, rows[0][1]),
        (10**7, EDGE_CASE_ROWS[-2][1] + " more"),
        (rows[0][0], "few"),
    ]

    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    result = records(near_duplicate_groups(docs_df, threshold=0.85, block_docs=8))
    assert Counter(
        tuple(row.values()) for row in result
    ) == brute_force_near_duplicates(rows, 85)


def test_shared_template_does_not_cause_all_pairs_comparison(spark, tmp_path):
    rng = Random(20)
    template = random_words(rng, 90)
    texts = [template + random_words(rng, 10) for _ in range(1_500)]
    rows = list(enumerate(map(" ".join, [*texts, [*texts[700], "more"]])))
    with logged_tasks(spark, tmp_path / "log") as stages:
        result = records(
            near_duplicate_groups(documents(spark, rows), threshold=0.92, block_docs=2)
        )
    assert [
        (row["doc_id"], row["component_id"]) for row in result if not row["kept"]
    ] == [(1_500, 700)]
    for tasks in stages.values():
        assert sum(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        ) < 20 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = " ".join(random_words(Random(3), 60))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, "other"),
        (5, None),
        (6, None),
        (None, text),
    ]
    result = records(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, rows), "kept", "copies")
        )
    )
    assert Counter(row["doc_id"] for row in result) == Counter([2, 4, 5, 6, None])
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert records(drop_near_duplicates(documents(spark, []))) == []
