"""Connected components of a graph whose nodes are 64-bit ids.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even for long chains and never add edges.
After each step, every task also collapses the edges in its own partition to speed up convergence.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from daybook.operators.keyed import with_group_aggregates
from daybook.session import checkpoint_to_shared_dir

# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches (10,000 edges each by default) a task holds in memory at once.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one row per node, with ``parent`` set to its component's minimum id.

    The root (minimum id) of each component has no row of its own.
    """
    steps = cycle((_large_star, _small_star))
    while True:
        edges = checkpoint_to_shared_dir(
            edges.select("node", "parent").mapInArrow(
                _collapse_partition_edges, "node long, parent long"
            )
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = next(steps)(edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.select(
        col("parent").alias("node"), col("node").alias("neighbour")
    )
    return edges.withColumnRenamed("parent", "neighbour").unionByName(reversed_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], least=F.min("neighbour")
    )
    larger_neighbours = with_min.filter("neighbour > node")
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("least", "node").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its minimum parent."""
    with_min = with_group_aggregates(edges, ["node"], least=F.min("parent"))
    relinked_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return with_min.select(relinked_node.alias("node"), col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one distinct neighbour."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return neighbour_bounds.filter("least < node AND least != most").isEmpty()


def _collapse_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with stars that preserve connectivity, using union-find on each chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indices, 2)
        root = np.arange(len(ids))
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
        is_leaf = ids[root] != ids
        yield pa.record_batch(
            [ids[is_leaf], ids[root][is_leaf]], names=["node", "parent"]
        )
