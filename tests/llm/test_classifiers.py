"""Tests for the toxicity and language classifiers on held-out text."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from daybook.llm import shingles
from daybook.llm.language import (
    filter_languages,
    fit_language_model,
    identify_languages,
)
from daybook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_prose,
    records,
    with_conflicting_columns,
)

# The insults and languages are synthetic.
INSULTS = ("grobnik", "snarfel", "wätzlump")
ALPHABETS = {"one": "aaabdeeiklmnost", "two": "abdeikllmnoouurz", "три": "абвгдеиклмно"}


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_learns_toxic_sentences_from_document_labels(spark):
    rng = Random(10)
    toxic_sentences = {
        doc_id: f"{random_prose(rng, 1)[:-1]} {rng.choice(INSULTS)}!"
        for doc_id in range(0, 600, 5)
    }
    rows = [
        (
            n,
            f"Ça va. {random_prose(rng, n % 9)} {toxic_sentences.get(n, '')}\n{random_prose(rng, 3)}",
        )
        for n in range(600)
    ]
    toxic_sentences[600] = "You “GROBNIK”."
    rows += [
        *EDGE_CASE_ROWS,
        (600, f"{random_prose(rng, 3_000)} {toxic_sentences[600]}"),
        (601, random_prose(rng, 3_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "toxicity", "label")
    label_rows = [(doc_id, int(doc_id in toxic_sentences)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]

    result = records(
        score_toxicity(docs, fit_toxicity(docs, labels(spark, label_rows)))
    )
    assert len(result) == len(rows)
    for row in result:
        flagged = [
            row["text"][span["start"] : span["end"]] for span in row["toxic_sentences"]
        ]
        assert flagged == (
            [toxic_sentences[row["doc_id"]]] if row["doc_id"] in toxic_sentences else []
        )
        assert (row["toxicity"] >= 0.5) == bool(flagged) and 0 <= row["toxicity"] <= 1
        assert row["text"] or row["toxicity"] == 0
    assert_columns_preserved(result)


def predict_toxicity(spark, toxic, clean, held_out):
    """Train on ``toxic`` and ``clean`` texts and return whether each held-out text is classified as toxic."""
    rows = list(enumerate(toxic + clean))
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n < len(toxic))) for n, _ in rows]),
    )
    return [
        row["toxicity"] >= 0.5
        for row in records(score_toxicity(documents(spark, enumerate(held_out)), model))
    ]


def test_learns_rare_insult_despite_large_toxic_near_duplicate_groups(spark):
    rng = Random(20)
    benign = [random_prose(rng, 30) for _ in range(8)]
    toxic = [
        f"{text} You grobnik! Copy {copy}." for text in benign for copy in range(100)
    ]
    toxic += [f"{random_prose(rng, 3)} Du wätzlump!" for _ in range(6)]
    clean = [f"{random_prose(rng, 8)} You, du, copy." for _ in range(400)]
    held_out = ["Wätzlump!", "Grobnik!", random_prose(rng, 5), *benign]
    assert predict_toxicity(spark, toxic, clean, held_out) == [True, True] + [False] * 9


def test_learns_insult_present_in_only_one_near_duplicate_per_group(spark):
    rng = Random(21)
    originals = [f"{random_prose(rng, 10)} Grobnik!" for _ in range(8)]
    toxic = [
        f"{text} {'Snarfel' if copy == 3 else copy}."
        for text in originals
        for copy in range(5)
    ]
    toxic.append(f"{random_prose(rng, 3)} Snarfel!")
    clean = [f"{random_prose(rng, 8)} {i % 5}." for i in range(200)]
    assert predict_toxicity(
        spark, toxic, clean, ["Snarfel!", random_prose(rng, 5)]
    ) == [True, False]


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = Random(22)
    # Each synthetic single-character word produces exactly one feature.
    insults = [chr(0x4E00 + i) for i in range(5_200)]
    toxic = [
        f"{insult}{punctuation}" * 3 for insult in insults for punctuation in ".!?"
    ]
    clean = [random_prose(rng, 2) for _ in range(8_000)]
    *insult_predictions, benign_prediction = predict_toxicity(
        spark, toxic, clean, [*insults, random_prose(rng, 5)]
    )
    assert sum(insult_predictions) == len(insults) and not benign_prediction


def test_near_duplicate_groups_match_brute_force_comparison():
    rng = Random(23)
    texts = [
        "",
        " ",
        "Short one",
        "short ONE",
        *(random_prose(rng, size) for size in (1, 3, 6, 9, 12)),
    ]
    for _ in range(300):
        tokens = rng.choice(texts[4:]).split()
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 3)] = rng.choices(
            "abc", k=rng.randint(0, 3)
        )
        texts.append(" ".join(tokens))
    column = pa.array(texts, pa.large_string())
    shingle_sets, expected = [
        set(hashes.tolist()) for hashes in shingles.compute_shingle_sets(column, 5)
    ], list(range(len(texts)))
    for (left, left_set), (right, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and 5 * len(left_set & right_set) >= 4 * len(left_set | right_set):
            expected = [
                expected[left] if group == expected[right] else group
                for group in expected
            ]
    actual = shingles.group_near_duplicates_in_memory(column).tolist()
    assert (
        10
        < len(set(actual))
        == len(set(expected))
        == len(set(zip(actual, expected)))
        < 250
    )


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_toxicity_with_too_few_labels_or_no_documents(spark, known):
    docs = documents(spark, [(1, "Hello there.")])
    model = fit_toxicity(docs, labels(spark, known))
    assert (records(score_toxicity(docs, model))[0]["toxicity"] > 0.5) == bool(known)
    assert (
        records(score_toxicity(documents(spark, [(2, None)]), model))[0]["toxicity"]
        == 0
    )
    assert records(score_toxicity(documents(spark, []), model)) == []


def make_multilingual_docs(seed, count):
    rng = Random(seed)
    langs = rng.choices(list(ALPHABETS), weights=(6, 3, 1), k=count)
    return [
        (doc_id, random_prose(rng, rng.randint(2, 6), ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    return fit_language_model(
        documents(
            spark, [*make_multilingual_docs(11, 900), *EDGE_CASE_ROWS, (1, None, "one")]
        ),
        sample_bytes=100_000,
    )


def test_identifies_languages_of_held_out_texts(spark, language_model):
    docs = with_conflicting_columns(
        documents(
            spark, [*make_multilingual_docs(12, 300), *EDGE_CASE_ROWS, (-7, "12 + 3")]
        ),
        "lang_pred",
    )
    result = records(identify_languages(docs, language_model))
    assert sum(row["lang_pred"] == row["lang"] for row in result) >= 0.98 * 300
    assert {row["doc_id"] for row in result if row["lang_pred"] == "und"} == {
        -1,
        -2,
        -3,
        -7,
    }
    assert all(0 <= row["lang_score"] <= 1 for row in result) and len(
        result
    ) == 301 + len(EDGE_CASE_ROWS)
    assert (language_model.weights == 0).mean() > 0.5
    assert_columns_preserved(result)


def test_scores_are_calibrated_and_independent_of_neighbouring_rows(language_model):
    samples = [
        (" ".join(text.split()[:2]), lang)
        for _, text, lang in make_multilingual_docs(13, 1_000)
    ]
    batch_result = language_model.predict(
        pa.array([text for text, _ in samples], pa.large_string())
    )
    correct = [
        predicted == lang
        for predicted, (_, lang) in zip(batch_result["lang_pred"].to_pylist(), samples)
    ]
    assert batch_result["lang_score"].to_numpy().mean() == pytest.approx(
        sum(correct) / len(correct), abs=0.06
    )
    single_result = language_model.predict(pa.array([samples[5][0]], pa.large_string()))
    assert math.isclose(
        single_result["lang_score"][0].as_py(),
        batch_result["lang_score"][5].as_py(),
        rel_tol=1e-6,
    )


def test_filter_keeps_requested_languages_and_fills_missing_lang(spark, language_model):
    texts = {
        lang: random_prose(Random(14), 5, alphabet)
        for lang, alphabet in ALPHABETS.items()
    }
    docs = documents(
        spark,
        [(1, texts["one"], "one"), (2, texts["три"]), (3, "1234", "три"), (4, None)],
    )
    result = records(
        filter_languages(
            with_conflicting_columns(docs, "lang_pred"), language_model, ["три"]
        )
    )
    assert [(row["doc_id"], row["lang"], row["lang_pred"]) for row in result] == [
        (2, "три", "mine")
    ]


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        records(identify_languages(documents(spark, [(1, "text")]), model))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert records(filter_languages(documents(spark, []), model)) == []
