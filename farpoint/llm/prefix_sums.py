"""Per-group prefix sums for groups of any size, using one range sort instead of a window function."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.skew import GROUP_KEY, group_key
from farpoint.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **amounts: str,
) -> DataFrame:
    """Add a column with the per-group exclusive prefix sum for each ``name=column`` pair.

    The summed columns must contain non-null, non-negative integers. Ties in ``order_by`` are broken
    arbitrarily. Each task sums its own range partition, and a group that spans partitions is offset
    by its totals from the earlier ones, so a skewed group is spread evenly across many tasks.
    ``df`` is scanned three times, so it should be materialized.
    """
    keyed_df = df.withColumns(
        {GROUP_KEY: group_key(group_by), "_tie": F.monotonically_increasing_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(
            Limits.of(df).tasks_for(df.count()), GROUP_KEY, *order_by, "_tie"
        )
        .sortWithinPartitions(GROUP_KEY, *order_by)
        .select(*df.columns, GROUP_KEY, F.spark_partition_id().alias("_range"))
    )
    schema = sorted_df.withColumns(
        dict.fromkeys(amounts, F.lit(0).cast("long"))
    ).schema.toNullable()
    local_sums_df = materialize(
        sorted_df.mapInArrow(partial(_compute_local_prefix_sums, amounts), schema),
        "ranges",
    )
    global_sums = {
        name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0)) for name in amounts
    }
    joined_df = local_sums_df.join(
        F.broadcast(_compute_partition_carries(local_sums_df, amounts)),
        ["_range", GROUP_KEY],
        "left",
    )
    return joined_df.withColumns(global_sums).select(*df.columns, *amounts)


def _compute_local_prefix_sums(
    amounts: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_key, running_totals = None, {}
    for batch in batches:
        run_ends = pc.run_end_encode(batch[GROUP_KEY]).run_ends.to_numpy()
        run_lengths = np.diff(run_ends, prepend=0)
        for name, column in amounts.items():
            values = batch[column].to_numpy().astype(np.int64)
            prefix_sums = np.cumsum(values) - values
            prefix_sums -= prefix_sums[run_ends - run_lengths].repeat(run_lengths)
            if batch[GROUP_KEY][0].as_py() == last_key:
                prefix_sums[: run_ends[0]] += running_totals[name]
            running_totals[name] = prefix_sums[-1] + values[-1]
            batch = batch.append_column(name, pa.array(prefix_sums))
        last_key = batch[GROUP_KEY][-1].as_py()
        yield batch


def _compute_partition_carries(
    local_sums_df: DataFrame, amounts: Mapping[str, str]
) -> DataFrame:
    """Return the totals that each partition's last group carries into the next, one row per task."""
    inclusive_sums = (F.col(name) + F.col(column) for name, column in amounts.items())
    last_groups = sorted(
        local_sums_df.groupBy("_range")
        .agg(F.max(F.struct(GROUP_KEY, *inclusive_sums)))
        .collect()
    )
    carries, last_key, totals = [], None, []
    for (_, (key, *sums)), (next_partition_id, _) in zip(last_groups, last_groups[1:]):
        totals = [a + b for a, b in zip(totals, sums)] if key == last_key else sums
        carries.append(
            {
                "_range": next_partition_id,
                GROUP_KEY: key,
                "_carry": dict(zip(amounts, totals)),
            }
        )
        last_key = key
    carry_type = pa.struct(dict.fromkeys(amounts, pa.int64()))
    schema = pa.schema(
        {"_range": pa.int32(), GROUP_KEY: pa.string(), "_carry": carry_type}
    )
    return local_sums_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(carries, schema)
    )
