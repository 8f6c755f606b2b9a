"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training documents. The weights are fitted on a bounded
sample by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them zero.
Probabilities are then calibrated by temperature scaling on held-out texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct

from daybook.llm import arrays
from daybook.llm.columns import columns_except, limit_arrow_batch_size
from daybook.llm.training import (
    Parameters,
    fit_on_sample,
    valid_utf8_text,
    with_predictions,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 20
_NGRAM_SENTINEL = 1 << HASH_BITS

_L1_PENALTY, _L2_PENALTY = 0.02, 0.005
_LEARNING_RATE, _SMOOTHING = 2.0, 0.1
_EPOCHS, _BATCH_TEXTS = 3, 32
# Short texts are the hardest to classify, so each sampled text is augmented with excerpts of these word counts.
_EXCERPT_WORDS = (2, 4, 10)
_CALIBRATION_INTERVAL = 5


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format, with the row offsets in ``bounds``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entry_indices = arrays.concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            arrays.sizes_to_offsets(sizes),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by one weight vector per class. Every matrix row must be non-empty."""
        return np.array(
            [
                np.add.reduceat(row.take(self.columns) * self.values, self.bounds[:-1])
                for row in weights
            ]
        ).T


class TfIdf:
    """L2-normalized TF-IDF vectorizer over n-gram hashes. Out-of-vocabulary n-grams map to a final zero column."""

    def __init__(self, ngrams: np.ndarray, document_counts: np.ndarray) -> None:
        self.width = len(ngrams) + 1
        self._column_of = np.full(_NGRAM_SENTINEL + 1, len(ngrams), np.int32)
        self._column_of[ngrams] = np.arange(len(ngrams))
        # Every text is padded with spaces, so the highest count is the number of documents.
        idf = 1 + np.log((1 + document_counts.max(initial=0)) / (1 + document_counts))
        self._idf = np.append(idf, 0).astype(np.float32)

    def vectors(self, texts: pa.LargeStringArray) -> SparseRows:
        offsets, ngrams, counts = count_ngrams(texts)
        columns = self._column_of.take(ngrams)
        values = (1 + np.log(counts, dtype=np.float32)) * self._idf.take(columns)
        norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
        return SparseRows(
            offsets, columns, values / np.repeat(np.maximum(norms, 1), np.diff(offsets))
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    tf_idf: TfIdf
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.LargeStringArray) -> dict[str, pa.Array]:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            logits = self.tf_idf.vectors(texts).times(self.weights)
            probs[has_letter, 1:] = _softmax(logits / self.temperature)[has_letter]
        labels = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(probs.argmax(axis=1)),
            "lang_score": pa.array(probs.max(axis=1)),
        }


def fit_language_model(
    docs: DataFrame, max_features: int = 50_000, sample_bytes: int = 6 << 20
) -> LanguageModel:
    """Train a language classifier on the ``text`` of rows with a non-null ``lang``.

    The vocabulary is the top ``max_features`` n-grams by document frequency. The weights are fitted
    on about ``sample_bytes`` of distinct texts, split equally among the languages.
    """
    examples = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string").alias("label"), valid_utf8_text()
    )
    partial_counts = limit_arrow_batch_size(examples.select("text")).mapInArrow(
        _count_document_frequencies, "gram long, documents long"
    )
    document_counts = partial_counts.groupBy("gram").agg(
        F.sum("documents").alias("documents")
    )
    vocabulary = (
        document_counts.orderBy(desc("documents"), "gram").limit(max_features).toArrow()
    )
    tf_idf = TfIdf(vocabulary["gram"].to_numpy(), vocabulary["documents"].to_numpy())
    params = fit_on_sample(
        examples, sample_bytes, lambda texts, labels: _fit(tf_idf, texts, labels)
    )
    return LanguageModel(
        params["languages"].tolist(),
        tf_idf,
        params["weights"],
        float(params["temperature"]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, predicted from the untruncated ``text``.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if
    the model had no training data. Ties are broken by language name. Rows are scored independently,
    so empty input gives an empty result.
    """
    return with_predictions(docs, model.predict, "lang_pred string, lang_score double")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Defaults to all trained languages. A null ``lang`` is filled with the prediction; nothing else changes.
    """
    languages = (
        [name for name in model.languages if name != UNDETERMINED]
        if languages is None
        else list(languages)
    )
    packed = docs.select("text", struct(*columns_except(docs, "text")).alias("others"))
    passes_filter = col("lang_pred").isin(languages) & (col("lang_score") >= min_score)
    filtered = identify_languages(packed, model).filter(passes_filter)
    overrides = {
        "text": col("text"),
        "lang": coalesce(col("others")["lang"], "lang_pred"),
    }
    return filtered.select(
        *(overrides.get(name, col("others")[name]).alias(name) for name in docs.columns)
    )


def count_ngrams(texts: pa.LargeStringArray) -> SparseRows:
    """Count hashed n-grams per text, after lowercasing and replacing ASCII non-letters with spaces."""
    code_points, offsets = arrays.to_code_points(pc.utf8_lower(texts))
    code_points = np.where(
        (code_points < ord("a")) | ((code_points > ord("z")) & (code_points < 0x80)),
        np.uint32(ord(" ")),
        code_points,
    )
    ngrams = np.empty((len(code_points), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for lookahead in range(MAX_NGRAM_LENGTH):
        hashes[: max(len(code_points) - lookahead, 0)] += code_points[lookahead:]
        hashes *= np.uint32(0x9E3779B1)
        ngrams[:, lookahead] = hashes >> np.uint32(32 - HASH_BITS)
        for from_end in range(1, lookahead + 1):
            ngrams[np.maximum(offsets[1:] - from_end, offsets[:-1]), lookahead] = (
                _NGRAM_SENTINEL
            )
    ngrams = ngrams.ravel()
    offsets = offsets * MAX_NGRAM_LENGTH
    for start, end in pairwise(offsets):
        ngrams[start:end].sort()
    is_run_start = arrays.is_run_start(ngrams)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return SparseRows(
        np.searchsorted(run_starts, offsets),
        ngrams[run_starts],
        np.diff(run_starts, append=len(ngrams)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    document_counts = np.zeros(_NGRAM_SENTINEL + 1, np.int64)
    for batch in batches:
        for texts in arrays.iter_text_slices(batch["text"]):
            np.add.at(document_counts, count_ngrams(texts).columns, 1)
    ngrams = np.flatnonzero(document_counts[:_NGRAM_SENTINEL])
    yield pa.record_batch({"gram": ngrams, "documents": document_counts[ngrams]})


def _fit(tf_idf: TfIdf, texts: pa.LargeStringArray, labels: list[str]) -> Parameters:
    languages, classes = np.unique(np.array(labels, str), return_inverse=True)
    if not labels:
        return {
            "languages": languages,
            "weights": np.zeros((0, tf_idf.width)),
            "temperature": np.array(1.0),
        }
    rng = np.random.default_rng(0)
    examples = pa.array(
        [
            example
            for text in texts.to_pylist()
            for example in _augment_with_excerpts(text, rng)
        ]
    )
    sizes, columns, values = [], [], []
    for chunk in map(tf_idf.vectors, arrays.iter_text_slices(examples)):
        sizes.append(np.diff(chunk.bounds))
        columns.append(chunk.columns)
        values.append(chunk.values)
    vectors = SparseRows(
        arrays.sizes_to_offsets(np.concatenate(sizes)),
        np.concatenate(columns),
        np.concatenate(values),
    )

    text_indices = np.repeat(np.arange(len(texts)), 1 + len(_EXCERPT_WORDS))
    is_holdout = text_indices % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
    train_indices = np.concatenate(
        [rng.permutation(np.flatnonzero(~is_holdout)) for _ in range(_EPOCHS)]
    )
    weights = _fit_ftrl(
        vectors, classes[text_indices], train_indices, (len(languages), tf_idf.width)
    )
    temperature = _fit_temperature(
        vectors.take(np.flatnonzero(is_holdout)).times(weights),
        classes[text_indices[is_holdout]],
    )
    return {
        "languages": languages,
        "weights": weights.astype(np.float32),
        "temperature": np.array(temperature),
    }


def _augment_with_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    yield text
    words = text.split()
    for size in _EXCERPT_WORDS:
        start = rng.integers(max(len(words) - size, 0) + 1)
        yield " ".join(words[start : start + size])


def _fit_ftrl(
    vectors: SparseRows,
    classes: np.ndarray,
    train_indices: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Minimize the softmax loss with FTRL-Proximal, iterating over ``train_indices`` in mini-batches."""
    linear_acc = np.zeros(shape)
    squared_acc = np.zeros(shape)

    def solve_weights(linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - _L1_PENALTY, 0)
        return -soft_thresholded / (
            (_SMOOTHING + np.sqrt(squared)) / _LEARNING_RATE + _L2_PENALTY
        )

    for start in range(0, len(train_indices), _BATCH_TEXTS):
        rows = train_indices[start : start + _BATCH_TEXTS]
        batch = vectors.take(rows)
        active_features, columns = np.unique(batch.columns, return_inverse=True)
        linear, squared = (
            linear_acc[:, active_features],
            squared_acc[:, active_features],
        )
        weights = solve_weights(linear, squared)
        errors = _softmax(batch._replace(columns=columns).times(weights))
        errors[np.arange(len(rows)), classes[rows]] -= 1
        entry_rows = arrays.offsets_to_parent_indices(batch.bounds)
        gradient = np.array(
            [
                np.bincount(columns, batch.values * error[entry_rows])
                for error in errors.T
            ]
        )
        squared_acc[:, active_features] = new_squared = squared + gradient**2
        linear_acc[:, active_features] = (
            linear
            + gradient
            - (np.sqrt(new_squared) - np.sqrt(squared)) / _LEARNING_RATE * weights
        )
    return solve_weights(linear_acc, squared_acc)


def _fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Find the temperature that minimizes log loss, with a weak prior at 1 in case nothing is misclassified."""

    def loss(temperature: float) -> float:
        true_class_probs = _softmax(logits / temperature)[
            np.arange(len(classes)), classes
        ]
        return np.log(temperature) ** 2 - np.log(true_class_probs + 1e-300).sum()

    return min(np.geomspace(1 / 16, 16, 81), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
