"""Train a text classifier on a size-limited sample and run batch inference with it."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.columns import (
    limit_arrow_batch_size,
    text_or_empty,
    with_struct_fields,
)

MAX_CLASSES = 500

Parameters = Mapping[str, np.ndarray]


def valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_on_sample(
    examples: DataFrame,
    sample_bytes: int,
    fit: Callable[[pa.LargeStringArray, list], Parameters],
) -> Parameters:
    """Run ``fit(texts, labels)`` on a sample of the ``text`` and ``label`` rows and return the parameters.

    Texts are sampled by hash, deduplicated and never truncated. The ``sample_bytes`` budget is split
    equally among the classes, and the sample never exceeds twice that budget. Training runs on an
    executor and receives the same texts in the same shuffled order regardless of input partitioning.
    """
    class_sizes = (
        examples.groupBy("label")
        .agg(F.sum(octet_length("text")))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"Cannot learn more than {MAX_CLASSES} classes")
    sampling_rates = (
        when(
            col("label") == label,
            min(1.0, sample_bytes / len(class_sizes) / max(size, 1)),
        )
        for label, size in class_sizes
    )
    sample_key = (
        pmod(xxhash64("text"), lit(2**52)) / 2**52 / coalesce(*sampling_rates, lit(1.0))
    )
    sample = (
        examples.select(sample_key.alias("draw"), "label", "text")
        .filter("draw < 1")
        .distinct()
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [pa.array([], pa.large_string())]
        labels = []
        remaining_bytes = 2 * sample_bytes
        for batch in batches:
            offsets = arrays.sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )
            within_budget = batch.slice(
                0, np.searchsorted(offsets[1:], remaining_bytes, "right")
            )
            remaining_bytes -= offsets[-1]
            if len(within_budget):
                texts.append(arrays.to_string_array(within_budget["text"]))
                labels += within_budget["label"].to_pylist()
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **fit(pa.concat_arrays(texts), labels))
        yield pa.record_batch({"saved": [buffer.getvalue()]})

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "label")
    results = (
        limit_arrow_batch_size(sorted_sample)
        .mapInArrow(train, "saved binary")
        .collect()
    )
    # Spark launches no task if it knows the sample is empty, so fall back to fitting on the driver.
    return (
        dict(np.load(io.BytesIO(results[0].saved)))
        if results
        else fit(pa.array([], pa.large_string()), [])
    )


def with_predictions(
    docs: DataFrame,
    predict: Callable[[pa.LargeStringArray], Mapping[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``predict`` computes from the texts. All other columns stay in the JVM."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(predict(chunk)) for chunk in arrays.iter_text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(
        limit_arrow_batch_size(docs),
        arrow_udf(predict_batch, schema)(valid_utf8_text()),
    )
