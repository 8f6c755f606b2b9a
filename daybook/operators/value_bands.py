"""Value bands learned from customer data, used to validate the fixed segment thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

# Number of equal-width histogram bins, which are further split at the same number of quantiles.
_HISTOGRAM_RESOLUTION = 400


def learn_value_bands(customers: DataFrame, band_count: int = 3) -> DataFrame:
    """Split the positive values into bands that minimize the within-band variance of their logarithms.

    Spark reduces the values to a histogram of bounded size, whose optimal breaks are computed exactly.
    Unlike k-means, this takes a fixed number of passes and cannot get stuck in a local optimum.
    """
    value = col("original_value")
    values = customers.filter(value > 0).select(value, log(value).alias("log_value"))
    band = sum(
        (
            (value > bound).cast("int")
            for bound in _compute_band_upper_bounds(values, band_count)
        ),
        lit(1),
    )
    return values.groupBy(band.alias("band")).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        count("*").alias("customer_count"),
        exp(avg("log_value")).alias("typical_value"),
    )


def _compute_band_upper_bounds(values: DataFrame, band_count: int) -> list:
    """Return the maximum value of every band except the last."""
    quantiles = values.approxQuantile(
        "log_value",
        np.linspace(0, 1, _HISTOGRAM_RESOLUTION + 1).tolist(),
        0.25 / _HISTOGRAM_RESOLUTION,
    )
    if not quantiles:
        return []
    # Limit both the width and the row count of each bin; a very frequent value gets its own bin.
    uniform_edges = np.linspace(quantiles[0], quantiles[-1], _HISTOGRAM_RESOLUTION + 1)
    edges = np.unique(
        [-np.inf, *quantiles, *np.nextafter(quantiles, np.inf), *uniform_edges, np.inf]
    )
    binned = Bucketizer(
        splits=edges.tolist(), inputCol="log_value", outputCol="bin"
    ).transform(values)
    histogram = binned.groupBy("bin").agg(
        count("*"), avg("log_value"), F.max("original_value")
    )
    _, counts, means, max_values = zip(*sorted(histogram.collect()))
    return [
        max_values[i - 1]
        for i in find_optimal_breaks(
            np.array(counts, float), np.array(means), band_count
        )
    ]


def find_optimal_breaks(
    weights: np.ndarray, points: np.ndarray, band_count: int
) -> list[int]:
    """Return the break indices that minimize the weighted within-band sum of squares of ascending points.

    Uses dynamic programming. With fewer points than bands, each point gets its own band.
    """
    # cost[i, j] is the cost of the band from point i to point j. Measuring offsets from the band's
    # first point preserves floating-point precision for tightly clustered points.
    offsets = points - points[:, None]
    weight_matrix = np.triu(np.tile(weights, (len(points), 1)))
    sizes, sums, sum_squares = (
        np.cumsum(weight_matrix * offsets**power, axis=1) for power in range(3)
    )
    cost = sum_squares - np.divide(
        sums**2, sizes, out=np.full_like(sizes, -np.inf), where=sizes > 0
    )

    min_cost, backpointers = cost[0], []
    for _ in range(min(band_count, len(points)) - 1):
        candidate_costs = min_cost[:-1, None] + cost[1:]
        backpointers.append(candidate_costs.argmin(axis=0) + 1)
        min_cost = candidate_costs.min(axis=0)
    breaks = [len(points)]
    for start_by_last_point in reversed(backpointers):
        breaks.insert(0, int(start_by_last_point[breaks[0] - 1]))
    return breaks[:-1]
