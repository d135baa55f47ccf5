"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.salting import salted_lookup
from farpoint.sources.scratch import materialize, materialize_job, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id, root`` for each node connected to a smaller id in a two-column edge list.

    ``root`` is the smallest reachable id. Edges are split into partitions of bounded size, and each
    is reduced to star graphs. If there is more than one partition, every node is linked to its
    smallest neighbour, each tree is contracted into its root, and the contracted graph is solved
    recursively.
    """
    return materialize_job(
        edges_df.sparkSession, lambda: _compute_components(edges_df), "components"
    )


def _compute_components(edges_df: DataFrame) -> DataFrame:
    edges_df = materialize(
        edges_df.toDF("id", "root").filter("id != root").distinct(), "links"
    )
    num_partitions = max(1, math.ceil(edges_df.count() / Limits.of(edges_df).task_rows))
    partitioned_df = (
        edges_df.repartition(num_partitions, "id", "root")
        if num_partitions > 1
        else edges_df.coalesce(1)
    )
    stars_df = partitioned_df.mapInArrow(_reduce_to_stars, "id long, root long")
    if num_partitions == 1:
        return stars_df
    stars_df = materialize(stars_df, "stars")
    release(edges_df)
    forest_df = _compress_paths(stars_df.groupBy("id").agg(F.min("root").alias("root")))
    reversed_edges_df = _remap_roots(stars_df, forest_df).toDF("root", "id")
    root_components_df = connected_components(
        _remap_roots(reversed_edges_df, forest_df)
    )
    return _remap_roots(forest_df, root_components_df).unionByName(root_components_df)


def min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each node via the edges ``left[i]-right[i]``.

    Nodes are numbered from 0 to ``num_nodes - 1``.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["id"], batch["root"]]) for batch in batches]:
        ids, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        roots = ids[min_reachable_nodes(*endpoints.reshape(2, -1), len(ids))]
        yield pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _remap_roots(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace each ``root`` that matches an ``id`` in ``mapping_df`` with that id's root."""
    lookup_df = mapping_df.select(
        F.col("id").alias("root"), F.col("root").alias("onward")
    )
    joined_df = salted_lookup(edges_df, lookup_df, "root", "id")
    return joined_df.select("id", F.coalesce("onward", "root").alias("root"))


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping, halving the depth per iteration."""
    forest_df = materialize(forest_df, "trees")
    while (
        not forest_df.select(F.col("root").alias("id"))
        .distinct()
        .join(forest_df, "id")
        .isEmpty()
    ):
        forest_df, previous_df = (
            materialize(_remap_roots(forest_df, forest_df), "trees"),
            forest_df,
        )
        release(previous_df)
    return forest_df
