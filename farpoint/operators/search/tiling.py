"""Exact nearest-neighbour search for groups whose targets do not fit in a single task.

An oversized group is partitioned into equal-sized tiles at sample medians and searched in two passes:

1. Each query searches its home tile. The k-th distance found there is an upper bound on the true
   k-th distance.
2. Each query then searches only the other tiles whose bounding volume is closer than that bound,
   and the resulting neighbour lists are merged with the first.

Both passes are searches over smaller groups, so tiles that are still too large are split
recursively. Duplicate vectors are split by a hash of their id, which keeps the tiles balanced.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.scores import k_nearest_neighbors, smallest
from farpoint.operators import skew
from farpoint.operators.search.kernel import Search, split_depth, median_splits
from farpoint.operators.search.load import LoadEstimate, estimate_load, is_sampled
from farpoint.operators.search.matching import (
    match_by_broadcast,
    match_by_shuffle,
    build_target_table,
)
from farpoint.operators.search.outlines import (
    BoundingVolumeIndex,
    ball_count,
    tile_bounding_volumes,
)
from farpoint.operators.search.roles import (
    DISTANCE_BOUND,
    EARLY_STOP_DISTANCE,
    IS_QUERY,
    IS_TARGET,
    ROLE_COLUMNS,
    as_targets,
)
from farpoint.sources.scratch import materialize

_SAMPLES_PER_SPLIT = 64
_BYTES_PER_SPLIT = 64


def search_tiles(
    df: DataFrame,
    by: list[str],
    search: Search,
    load: LoadEstimate | None = None,
    keep_targets: bool = False,
) -> DataFrame:
    """Search every group, tiling oversized ones. Pass ``load`` to reuse an existing estimate."""
    load = load or estimate_load(df, by)
    if load.fits:
        return match_by_shuffle(df, by, search, load, keep_targets=keep_targets)

    tile_col = f"_tile{len(by)}"
    tiled = _with_tile(df, by, tile_col, load)
    home_results = materialize(
        search_tiles(tiled, [*by, tile_col], search, keep_targets=True), "tiles"
    )

    is_tiled = F.col(tile_col).isNotNull()
    kth_distance = F.least(F.get("distances", search.k - 1), DISTANCE_BOUND)
    # A distance of 0 always meets the early-stop bound, so heavily duplicated vectors finish in one pass.
    may_improve = (
        is_tiled
        & F.col(IS_QUERY)
        & ((kth_distance > F.col(EARLY_STOP_DISTANCE)) | search.settle_ties)
    )
    pending = home_results.filter(may_improve).withColumn(DISTANCE_BOUND, kth_distance)
    finished = home_results.filter(~may_improve & (F.col(IS_QUERY) | keep_targets))

    targets = home_results.filter(is_tiled & F.col(IS_TARGET)).select(
        *by, tile_col, "id", "features"
    )
    queries = pending.withColumn(IS_TARGET, F.lit(False))
    balls = ball_count(search.metric, load)
    probes = _visits(queries, targets, by, tile_col, search, balls)
    probe_results = search_tiles(
        probes.unionByName(as_targets(targets)), [*by, tile_col], search
    )
    return (
        _merge_neighbor_lists(pending, probe_results, by, search)
        .unionByName(finished)
        .drop(tile_col)
    )


def _with_tile(
    df: DataFrame, by: list[str], tile_col: str, load: LoadEstimate
) -> DataFrame:
    """Add each row's tile id, which is null in groups that do not need splitting."""
    fan_out = load.limits.fan_out
    tile_rows = max(load.limits.tile_rows, math.ceil(2 * load.most_targets / fan_out))
    depth = split_depth(load.most_targets, tile_rows / 2)
    # Increase the stride as groups grow, so that the fan-out bounds each group's sample size.
    stride = load.stride * math.ceil(
        load.most_targets / load.stride / fan_out / _SAMPLES_PER_SPLIT
    )
    splits = _sample_splits(df.filter(IS_TARGET), by, stride, tile_rows, depth)

    node = F.col(tile_col)
    # All tree levels share one generated method, which the JVM only JIT-compiles if it is short. So
    # each lookup appears once: the hash term is just enough to break a tie, and leaves look up null.
    offset = F.get("features", F.get("_axes", node)) - F.get("_medians", node)
    is_upper = (
        F.signum(offset) + (F.col("_hash") >= F.get("_hashes", node)).cast("double") > 0
    )
    child = F.coalesce(F.shiftleft(node, 1).bitwiseOR(is_upper.cast("int")), node)

    routed = skew.lookup_join(df, splits, by, row_bytes=_BYTES_PER_SPLIT * 2**depth)
    root = F.when(F.col("_axes").isNotNull(), 1)
    routed = routed.withColumns({"_hash": F.xxhash64("id"), tile_col: root})
    for _ in range(depth):
        routed = routed.withColumn(tile_col, child)
    # Spark traces a join key's lineage by inlining its expression, which grows exponentially with
    # the tree depth. Exploding a single-element array acts as an optimizer barrier.
    routed = routed.drop("_axes", "_medians", "_hashes", "_hash")
    return routed.withColumn(tile_col, F.explode(F.array(node)))


def _sample_splits(
    targets: DataFrame, by: list[str], stride: int, tile_rows: int, max_depth: int
) -> DataFrame:
    """Compute median splits for groups above ``tile_rows``, leaving at most half that per tile."""
    sampled = targets.filter(is_sampled(stride))
    sampled = sampled.select(*by, F.xxhash64("id").alias("_hash"), "features")
    if by:
        group_size = F.count("*").over(Window.partitionBy(*by)) * stride
        sampled = sampled.withColumn("_size", group_size).filter(
            F.col("_size") > tile_rows
        )

    def compute_splits(group: pa.Table) -> pa.Table:
        if 2 * pc.count_distinct(group["_hash"]).as_py() < group.num_rows:
            raise ValueError(
                "ids must be unique within a group, or no cut can divide it"
            )
        depth = min(max_depth, split_depth(group.num_rows * stride, tile_rows / 2))
        group = group.sort_by("_hash")
        flat_features = (
            group["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        vectors = flat_features.reshape(group.num_rows, -1).T
        _, axes, median_indices = median_splits(vectors, depth)
        splits = {
            "_axes": [axes.astype("int32")],
            "_medians": [vectors[axes, median_indices]],
            "_hashes": [group["_hash"].to_numpy()[median_indices]],
        }
        return pa.table({name: group[name][:1] for name in by} | splits)

    schema = sampled.select(
        *by,
        F.lit(None).cast("array<int>").alias("_axes"),
        F.lit(None).cast("array<double>").alias("_medians"),
        F.lit(None).cast("array<bigint>").alias("_hashes"),
    ).schema
    return sampled.groupBy(*by).applyInArrow(compute_splits, schema)


def _visits(
    queries: DataFrame,
    targets: DataFrame,
    by: list[str],
    tile_col: str,
    search: Search,
    balls: int,
) -> DataFrame:
    """Return one row per query and tile that may hold a closer target than the query's home tile."""
    volumes = materialize(
        tile_bounding_volumes(targets, by, tile_col, search.metric, balls), "outlines"
    )
    volume_table = build_target_table(volumes, by)
    search_with_ids = replace(search, with_ids=True)
    index_factory = partial(BoundingVolumeIndex, balls=balls)
    # Tiles and queries share the id column. For queries it is only used to distribute the rows.
    query_rows = queries.select(
        *by,
        F.col(tile_col).alias("_home"),
        F.col("id").alias("_query"),
        F.hash("id").alias("id"),
        "features",
        *ROLE_COLUMNS,
    )
    if volume_table.is_small:
        matches = match_by_broadcast(
            query_rows, volume_table, by, search_with_ids, index_factory
        )
    else:
        target_rows = as_targets(volume_table.table.drop(skew.GROUP_KEY))
        combined = query_rows.unionByName(target_rows, allowMissingColumns=True)
        load = estimate_load(combined, by)
        matches = materialize(
            match_by_shuffle(combined, by, search_with_ids, load, index_factory),
            "reach",
        )
    candidate_tile = F.explode(F.array_remove("neighbor_ids", F.col("_home")))
    return matches.select(
        *by,
        candidate_tile.alias(tile_col),
        F.col("_query").alias("id"),
        "features",
        *ROLE_COLUMNS,
    )


def _merge_neighbor_lists(
    home_results: DataFrame, probe_results: DataFrame, by: list[str], search: Search
) -> DataFrame:
    """Merge the neighbour lists from other tiles, at most one per tile, into each query's list."""
    entries = (
        F.arrays_zip("distances", "neighbor_ids")
        if search.with_ids
        else F.col("distances")
    )
    candidates = (
        probe_results.filter(F.get("distances", 0) <= F.col(DISTANCE_BOUND))
        .groupBy("id", skew.group_key(by).alias(skew.GROUP_KEY))
        .agg(F.flatten(F.collect_list(entries)).alias("_away"))
    )
    keyed = home_results.withColumn(skew.GROUP_KEY, skew.group_key(by))
    # Spark sorts fastest on the first join key, so the high-cardinality key goes first.
    joined = keyed.join(
        skew.prevent_broadcast(candidates), ["id", skew.GROUP_KEY], "left"
    )
    all_entries = F.coalesce(F.concat(entries, "_away"), entries)
    merged = joined.withColumns(
        k_nearest_neighbors(all_entries, search.k)
        if search.with_ids
        else {"distances": smallest(all_entries, search.k)}
    )
    return merged.drop(skew.GROUP_KEY, "_away")
