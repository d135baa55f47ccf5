"""Estimate the size of a search from a sample, and balance its groups across partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators import skew
from farpoint.operators.search.roles import IS_QUERY, IS_TARGET
from farpoint.operators.skew import GROUP_KEY
from farpoint.sources.scratch import materialize

# Flags the extra target rows created by replicating a skewed group's targets to all its slices.
IS_REPLICA = "_is_copy"

_SAMPLES_PER_TILE = 512
_MAX_HEAVY_GROUPS = 65_536
_MIN_SLICE_QUERIES = 2_048


@dataclass(frozen=True)
class LoadEstimate:
    """Size statistics for a search, estimated by sampling one in every ``stride`` rows.

    Attributes:
        rows, queries: total row and query counts.
        most_targets: the largest target count of any group, if it exceeds the tile size.
        width: the maximum vector dimension.
        limits: the limits adjusted for that dimension.
        heaviest: ``GROUP_KEY``, ``rows`` and ``queries`` of a capped number of the largest groups.
    """

    rows: int
    queries: int
    most_targets: int
    width: int
    limits: Limits
    stride: int
    heaviest: pa.Table

    @property
    def fits(self) -> bool:
        """Whether the targets of every group fit in a task."""
        return self.most_targets <= self.limits.tile_rows


def is_sampled(stride: int) -> Column:
    """Sample about one in ``stride`` rows. Also hashes the vector, as groups may share ids."""
    return skew.hash_sample(stride, "id", "features")


def materialize_sample(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize the sample that ``estimate_load`` reads, so later estimates avoid a full scan."""
    columns = dict.fromkeys([*by, "id", "features", IS_QUERY, IS_TARGET])
    return materialize(
        rows.filter(is_sampled(_sample_stride(Limits.of(rows)))).select(*columns),
        "sample",
    )


def estimate_load(rows: DataFrame, by: Sequence[str]) -> LoadEstimate:
    """Estimate group sizes from a sample. Expensive group columns are only computed for it."""
    limits = Limits.of(rows)
    stride = _sample_stride(limits)
    is_total = F.col(GROUP_KEY).isNull()
    counts = (
        rows.filter(is_sampled(stride))
        .withColumn(GROUP_KEY, skew.group_key(by))
        .rollup(GROUP_KEY)
        .agg(
            (F.count("*") * stride).alias("rows"),
            (F.count_if(IS_QUERY) * stride).alias("queries"),
            (F.count_if(IS_TARGET) * stride).alias("targets"),
            F.max(F.size("features")).alias("width"),
        )
        .filter(is_total | (F.col("rows") > limits.light_group_rows))
    )
    top_counts = (
        counts.orderBy(F.desc("rows"), GROUP_KEY).limit(1 + _MAX_HEAVY_GROUPS).toArrow()
    )
    if not top_counts.num_rows:
        return LoadEstimate(0, 0, 0, 0, limits, stride, top_counts)
    (total,), largest_groups = top_counts[:1].to_pylist(), top_counts[1:]
    limits = limits.for_width(total["width"])
    max_targets = pc.max(largest_groups["targets"]).as_py()
    if (
        largest_groups.num_rows == _MAX_HEAVY_GROUPS
        and largest_groups["rows"][-1].as_py() > limits.tile_rows
    ):
        max_targets = counts.filter(~is_total).agg(F.max("targets")).first()[0]
    totals = total["rows"], total["queries"], max_targets or 0, total["width"]
    return LoadEstimate(*totals, limits, stride, largest_groups)


def single_task_load(limits: Limits, rows: int, width: int) -> LoadEstimate | None:
    """Return an estimate for any search over ``rows`` vectors if all fit in a task, else None."""
    limits = limits.for_width(width)
    if rows > limits.tile_rows:
        return None
    empty_groups = pa.schema(
        {GROUP_KEY: "string", "rows": "int64", "queries": "int64"}
    ).empty_table()
    return LoadEstimate(rows, rows, 0, width, limits, 1, empty_groups)


def repartition_by_load(
    rows: DataFrame, by: Sequence[str], load: LoadEstimate
) -> DataFrame:
    """Repartition so that rows with the same ``GROUP_KEY`` are co-located, and add ``IS_REPLICA``.

    Small groups are hash partitioned. Large groups are assigned round-robin, since hashing several
    to one partition would create a straggler task. A group with more than its share of the queries
    is salted into slices: each has its own key, a subset of the queries, and all of the targets.
    """
    num_partitions = load.limits.tasks_for(load.rows)
    keyed = rows.withColumn(GROUP_KEY, skew.group_key(by))
    skewed_groups = _plan_skewed_groups(load, num_partitions)
    if not skewed_groups.num_rows:
        return keyed.withColumn(IS_REPLICA, F.lit(False)).repartition(
            num_partitions, GROUP_KEY
        )

    assigned_slice = skew.assign_slice("_slices")
    current_slice = F.col("_slice")
    slices = F.when(F.col(IS_TARGET), skew.all_slices("_slices")).otherwise(
        F.array(assigned_slice)
    )
    partition_id = F.pmod(
        F.coalesce(F.col("_first_task") + current_slice, F.hash(GROUP_KEY)),
        F.lit(num_partitions),
    )
    return (
        skew.with_slice_count(
            keyed, rows.sparkSession.createDataFrame(skewed_groups), "_slices"
        )
        .withColumn("_slice", F.explode(slices))
        .withColumns(
            {
                GROUP_KEY: F.concat_ws("/", GROUP_KEY, current_slice),
                IS_QUERY: F.col(IS_QUERY) & (current_slice == assigned_slice),
                IS_REPLICA: current_slice != assigned_slice,
            }
        )
        .repartitionById(num_partitions, partition_id)
        .drop("_slice", "_slices", "_first_task")
    )


def _sample_stride(limits: Limits) -> int:
    return max(1, limits.tile_rows // _SAMPLES_PER_TILE)


def _plan_skewed_groups(load: LoadEstimate, num_partitions: int) -> pa.Table:
    """Return the slice count and first partition of each group that fills much of a partition."""
    limits = load.limits
    # Every slice replicates the targets, so limit slicing to the parallelism the cores can use.
    parallelism = min(
        num_partitions, max(2 * limits.cores, load.rows // limits.task_rows)
    )
    queries_per_slice = max(
        load.queries / parallelism, min(_MIN_SLICE_QUERIES, limits.tile_rows)
    )
    skew_threshold = max(load.rows / num_partitions / 3, limits.tile_rows / 8)

    row_counts, query_counts = (
        load.heaviest[name].to_numpy() for name in ("rows", "queries")
    )
    slice_counts = np.maximum(1, np.rint(query_counts / queries_per_slice)).astype(
        np.int32
    )
    is_skewed = (slice_counts > 1) | (row_counts >= skew_threshold)
    slice_counts = slice_counts[is_skewed]
    first_partitions = np.cumsum(slice_counts, dtype=np.int32) - slice_counts
    keys = load.heaviest[GROUP_KEY].filter(is_skewed)
    return pa.table(
        {GROUP_KEY: keys, "_slices": slice_counts, "_first_task": first_partitions}
    )
