"""Toxicity classification with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is. A sentence's probability is a logistic function of
its words and their character n-grams, and a document's is their noisy-OR, ``1 - prod(1 - p)``, with
an additional *leak* term for toxicity that no known word explains. Maximising the likelihood of
the document labels through that product lets the model attribute toxicity to sentences. Weights are
non-negative, so non-toxic words cannot offset an insult, and the probability of a non-toxic sentence
is kept close enough to zero that length alone doesn't make a document toxic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from daybook.llm import arrays
from daybook.llm.shingles import group_near_duplicates_in_memory
from daybook.llm.training import (
    Parameters,
    fit_on_sample,
    valid_utf8_text,
    with_predictions,
)

NGRAM_LENGTHS = (5, 6, 7)
# Feature selection threshold: the minimum log-likelihood ratio in favour of the toxic class.
_MIN_EVIDENCE = 5.0
_L1_PENALTY, _L2_PENALTY = 0.1, 0.02
_SENTENCE_DROPOUT = 0.3
_TRAINING_STEPS = 600
# The logit of a sentence without any known feature.
_NON_TOXIC_LOGIT = -14.0

_WORD_BYTE_MASK = np.array(
    [
        byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_SENTENCE_END_MASK = np.array([byte in b".!?\n" for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters: sorted feature hashes, their weights, and the leak logit."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def predict(self, texts: pa.LargeStringArray) -> dict[str, pa.Array]:
        sentences = _SentenceBatch(texts)
        weights = np.append(self.weights, 0.0)[sentences.columns_in(self.features)]
        word_weights = np.bincount(
            arrays.offsets_to_parent_indices(sentences.feature_bounds), weights
        )[sentences.words]
        logits = _NON_TOXIC_LOGIT + np.bincount(sentences.of_word, word_weights)
        hazards = np.bincount(sentences.documents, np.logaddexp(0, logits), len(texts))
        scores = np.where(
            hazards > 0, -np.expm1(-hazards - np.logaddexp(0, self.leak)), 0.0
        )

        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, sentences.documents, logits)
        logit_thresholds = np.where(scores >= 0.5, np.minimum(max_logits, 0), 0)
        flagged = np.flatnonzero(logits >= logit_thresholds[sentences.documents])
        starts, ends = sentences.spans(flagged)
        spans = pa.StructArray.from_arrays(
            [starts, ends, _sigmoid(logits[flagged])], ["start", "end", "score"]
        )
        offsets = np.searchsorted(
            sentences.documents[flagged], np.arange(len(texts) + 1)
        )
        return {
            "toxicity": pa.array(scores),
            "toxic_sentences": pa.ListArray.from_arrays(offsets, spans),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a toxicity model on ``labels.toxic`` (0 or 1), joined to the texts on ``doc_id``.

    Training uses at most ``max_labels`` labels per class and samples about ``sample_bytes`` of their
    documents. Null labels and ids are ignored, and an id with both labels is treated as toxic.
    Near-duplicates with the same label count as one document, and every feature strongly associated
    with the toxic class is selected. Without toxic examples, every text scores about 0.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    non_toxic, toxic = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
        for label in (0, 1)
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(non_toxic.union(toxic)), "doc_id"
    )
    params = fit_on_sample(
        examples.select("label", valid_utf8_text()), sample_bytes, _fit
    )
    return ToxicityModel(params["features"], params["weights"], float(params["leak"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_sentences``: ``start``, ``end`` (code points) and ``score``.

    ``toxic_sentences`` lists the sentences that score at least 0.5. If a toxic document has none, it
    lists the highest-scoring sentence, including ties. A sentence ends at ``.``, ``!``, ``?`` or a
    line break. Long texts are not truncated; null texts and texts without words score 0. Rows are
    scored independently, so empty input produces empty output.
    """
    schema = "toxicity double, toxic_sentences array<struct<start: long, end: long, score: double>>"
    return with_predictions(docs, model.predict, schema)


class _SentenceBatch:
    """A batch of texts tokenized into sentences and words, with the features of each distinct word."""

    def __init__(self, texts: pa.LargeStringArray) -> None:
        self._data, self._text_bounds = arrays.to_bytes_and_offsets(texts)
        words = arrays.split_words(texts, _WORD_BYTE_MASK)
        self._cuts = arrays.sorted_unique(
            np.append(
                np.flatnonzero(_SENTENCE_END_MASK[self._data]) + 1, self._text_bounds
            )
        )
        next_boundaries = np.searchsorted(self._cuts, words.byte_starts, "right")
        is_sentence_start = arrays.is_run_start(next_boundaries)
        self._starts, self._ends = (
            words.byte_starts[is_sentence_start],
            self._cuts[next_boundaries[is_sentence_start]],
        )
        self.of_word = np.cumsum(is_sentence_start) - 1
        self.documents = arrays.offsets_to_parent_indices(words.bounds)[
            is_sentence_start
        ]
        self.words = words.values.indices.to_numpy()
        self.features, self.feature_bounds = _extract_word_features(
            words.values.dictionary
        )

    def columns_in(self, features: np.ndarray) -> np.ndarray:
        """Return the index of each batch feature in ``features``, or ``len(features)`` if it is absent."""
        return (
            pc.index_in(self.features, pa.array(features))
            .fill_null(len(features))
            .to_numpy()
        )

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        continuation_bytes = np.flatnonzero(self._data & 0xC0 == 0x80)
        offsets = np.array(
            [self._starts, self._ends, self._text_bounds[self.documents]]
        )[:, sentence_indices]
        starts, ends, text_starts = offsets - np.searchsorted(
            continuation_bytes, offsets
        )
        return starts - text_starts, ends - text_starts


def _extract_word_features(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its character n-grams, and the per-word offsets into them."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[\p{P}\p{Z}]", "")
    code_points, offsets = arrays.to_code_points(normalized)
    features = [arrays.hash_strings(normalized)]
    word_indices = [np.arange(len(words))]
    for ngram_length in NGRAM_LENGTHS:
        counts = np.maximum(np.diff(offsets) - ngram_length + 1, 0)
        features.append(
            arrays.hash_windows(
                code_points, arrays.concat_ranges(offsets[:-1], counts), ngram_length
            )
        )
        word_indices.append(np.repeat(word_indices[0], counts))
    feature_to_word = np.concatenate(word_indices)
    return np.concatenate(features)[
        np.argsort(feature_to_word, kind="stable")
    ], arrays.sizes_to_offsets(np.bincount(feature_to_word))


def _fit(texts: pa.LargeStringArray, labels: list[int]) -> Parameters:
    is_toxic = np.array(labels, bool)
    if not is_toxic.any():
        return {
            "features": np.empty(0, np.uint64),
            "weights": np.empty(0),
            "leak": np.array(_NON_TOXIC_LOGIT),
        }
    sample_weights = np.empty(len(texts))
    class_frequencies = []
    for class_mask in (is_toxic, ~is_toxic):
        class_texts = texts.filter(class_mask)
        groups = group_near_duplicates_in_memory(class_texts)
        sample_weights[class_mask] = 1 / np.bincount(groups)[groups]
        class_frequencies.append(_count_feature_frequencies(class_texts, groups))
    features = _select_toxic_features(*class_frequencies)
    rows, columns, doc_indices = [], [], []
    text_offset = sentence_offset = 0
    for chunk in arrays.iter_text_slices(texts):
        sentences = _SentenceBatch(chunk)
        feature_indices = sentences.columns_in(features)
        is_selected = feature_indices < len(features)
        offsets = arrays.sizes_to_offsets(is_selected)[sentences.feature_bounds]
        counts = np.diff(offsets)[sentences.words]
        rows.append(sentence_offset + np.repeat(sentences.of_word, counts))
        columns.append(
            feature_indices[is_selected][
                arrays.concat_ranges(offsets[sentences.words], counts)
            ]
        )
        doc_indices.append(text_offset + sentences.documents)
        text_offset = text_offset + len(chunk)
        sentence_offset = sentence_offset + len(sentences.documents)
    weights, leak = _fit_noisy_or(
        *map(np.concatenate, (rows, columns, doc_indices)),
        is_toxic,
        sample_weights,
        len(features),
    )
    return {
        "features": features[weights > 0],
        "weights": weights[weights > 0],
        "leak": np.array(leak),
    }


def _count_word_frequencies(texts: pa.LargeStringArray, groups: np.ndarray) -> pa.Table:
    """Count the distinct near-duplicate groups that contain each word."""
    pair_tables = [pa.table({"word": texts[:0], "group": groups[:0]})]
    text_offset = 0
    for chunk in arrays.iter_text_slices(texts):
        words = arrays.split_words(chunk, _WORD_BYTE_MASK)
        word_groups = groups[
            text_offset + arrays.offsets_to_parent_indices(words.bounds)
        ]
        pairs = pa.table(
            {"word": words.values.dictionary_decode(), "group": word_groups}
        )
        pair_tables.append(
            pairs.group_by(["word", "group"], use_threads=False).aggregate([])
        )
        text_offset += len(chunk)
    word_counts = (
        pa.concat_tables(pair_tables)
        .group_by("word", use_threads=False)
        .aggregate([("group", "count_distinct")])
    )
    return word_counts.rename_columns({"group_count_distinct": "count"})


def _count_feature_frequencies(
    texts: pa.LargeStringArray, groups: np.ndarray
) -> pa.Table:
    """Count the occurrences of each feature across distinct (group, word) pairs."""
    word_counts = _count_word_frequencies(texts, groups)
    word_offset = 0
    feature_counts = pa.table(
        {"feature": np.empty(0, np.uint64), "count": np.empty(0, np.int64)}
    )
    for chunk in arrays.iter_text_slices(word_counts["word"]):
        features, offsets = _extract_word_features(chunk)
        counts = np.repeat(
            word_counts["count"].slice(word_offset, len(chunk)).to_numpy(),
            np.diff(offsets),
        )
        combined = pa.concat_tables(
            [feature_counts, pa.table({"feature": features, "count": counts})]
        )
        totals = combined.group_by("feature", use_threads=False).aggregate(
            [("count", "sum")]
        )
        feature_counts = totals.rename_columns({"count_sum": "count"})
        word_offset += len(chunk)
    return feature_counts


def _select_toxic_features(toxic: pa.Table, non_toxic: pa.Table) -> np.ndarray:
    """Select the features whose odds of occurring in a toxic text significantly exceed twice the baseline."""
    non_toxic_counts = np.append(non_toxic["count"].to_numpy(), 0)
    positives = toxic["count"].to_numpy()
    negatives = non_toxic_counts[
        pc.index_in(toxic["feature"], non_toxic["feature"])
        .fill_null(len(non_toxic))
        .to_numpy()
    ]
    min_odds = 2 * (positives.sum() + 1) / (non_toxic_counts.sum() + 1)
    min_rate = min_odds / (1 + min_odds)
    toxic_rate = positives / (positives + negatives)
    llr = positives * np.log(toxic_rate / min_rate) + negatives * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - min_rate)
    )
    return np.sort(
        toxic["feature"].to_numpy()[(toxic_rate > min_rate) & (llr >= _MIN_EVIDENCE)]
    )


def _fit_noisy_or(
    rows: np.ndarray,
    columns: np.ndarray,
    doc_indices: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    feature_count: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak with projected Adam. Sentence ``rows[i]`` has the feature ``columns[i]``.

    Gradients vanish at ``_NON_TOXIC_LOGIT``, so the sentence bias starts at the base rate of toxicity
    and is annealed to that logit over the first half of training. Each step applies sentence dropout;
    otherwise a document's most obvious insult would explain its label and the others would not be learned.

    ``sample_weights`` holds the inverse size of each document's near-duplicate group, so that large
    numbers of duplicates don't inflate the leak.
    """
    active_sentences, rows = np.unique(rows, return_inverse=True)
    bags = doc_indices[active_sentences]
    featureless_counts = np.bincount(
        doc_indices, minlength=len(is_toxic)
    ) - np.bincount(bags, minlength=len(is_toxic))
    base_logit = np.log(
        sample_weights[is_toxic].sum()
        / (sample_weights[doc_indices].sum() + sample_weights[is_toxic].sum())
    )

    lower_bounds = np.append(np.zeros(feature_count), _NON_TOXIC_LOGIT)
    params = np.append(np.zeros(feature_count), base_logit)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        bias = np.interp(step, [0, _TRAINING_STEPS / 2], [base_logit, _NON_TOXIC_LOGIT])
        leak = params[-1]
        is_dropped = rng.random(len(active_sentences)) < _SENTENCE_DROPOUT
        logits = np.where(
            is_dropped, -np.inf, bias + np.bincount(rows, params[columns])
        )
        hazards = np.bincount(
            bags, np.logaddexp(0, logits), len(is_toxic)
        ) + featureless_counts * np.logaddexp(0, bias)
        hazard_grad = sample_weights * np.where(
            is_toxic,
            -1 / np.expm1(np.minimum(hazards + np.logaddexp(0, leak), 50)),
            1.0,
        )
        weight_grad = np.bincount(
            columns, (hazard_grad[bags] * _sigmoid(logits))[rows], feature_count
        )
        gradient = np.append(
            weight_grad + _L1_PENALTY + _L2_PENALTY * params[:-1],
            hazard_grad.sum() * _sigmoid(leak),
        )
        first_moment += (gradient - first_moment) / min(step, 5)
        second_moment += (gradient**2 - second_moment) / min(step, 20)
        params = np.maximum(
            params
            - 0.5
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return params[:-1], params[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
