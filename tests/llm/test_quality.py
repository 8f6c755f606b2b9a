"""Tests that quality signals match a reference implementation and the label model learns rule accuracies."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from daybook.llm.quality import ABSTAIN, BAD, GOOD, assess_quality, fit_label_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_prose,
    records,
    with_conflicting_columns,
    words,
)


def reference_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def test_signals_match_reference_implementation(spark):
    rng = Random(16)
    fragments, weights = ["a ", "b ", "\n", "é#𝒳<", "\r\n", " |", " \n"], [
        12,
        8,
        3,
        1,
        1,
        1,
        1,
    ]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(120)))
        for _ in range(300)
    ]
    rows = [*enumerate([*texts, "a " * 8, "a " * 9]), *EDGE_CASE_ROWS]
    result = records(
        assess_quality(
            with_conflicting_columns(documents(spark, rows), "n_words", "kept"),
            keep_text=True,
        )
    )
    assert len(result) == len(rows)
    for row in result:
        assert reference_quality_metrics(row["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])
    assert_columns_preserved(result)


def test_accuracies_are_recovered_without_labels():
    rng = Random(17)
    accuracies = [(0.95, 0.9), (0.9, 0.7), (0.8, 0.85), (0.55, 0.5)]
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy[true_label == BAD] else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies) == [
        pytest.approx(pair, abs=0.03) for pair in accuracies
    ]


def test_rejects_corrupted_documents_but_tolerates_one_bad_vote(spark):
    rng = Random(18)
    clean = [random_prose(rng, 10) for _ in range(150)] + [
        random_prose(rng, 10) + "\nHome" * 2 for _ in range(20)
    ]
    # Build low-quality documents by deliberately corrupting prose.
    corrupted = [
        random_prose(rng, 10).replace(" ", filler)
        for filler in ("$$$ ", " | ")
        for _ in range(10)
    ]
    corrupted += [random_prose(rng, 10).upper().replace(" ", "!! ") for _ in range(10)]
    result = records(assess_quality(documents(spark, enumerate(clean + corrupted))))
    assert {row["doc_id"] for row in result if row["kept"]} == set(range(len(clean)))
    assert sum(row["kept"] and BAD in row["votes"] for row in result) == 20


def test_empty_input_returns_no_rows(spark):
    assert records(assess_quality(documents(spark, []))) == []
