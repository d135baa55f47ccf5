"""Select and rank the highest-scoring rows without a single-partition sort.

The top 10% of a large table is still large, and both ``orderBy(...).limit(...)`` and a global
window funnel it into one task. Here each task processes a bounded number of rows. Ties are broken
by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.operators.skew import hash_sample
from farpoint.sources.scratch import materialize

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_SAMPLE_ROWS = 40_000


def fraction_to_count(num_rows: int, fraction: float) -> int:
    """Return ``floor(num_rows * fraction)`` in exact arithmetic, so 29% of 100 is 29, not 28."""
    return math.floor(num_rows * Fraction(str(fraction)))


def top_fraction(scored_df: DataFrame, fraction: float) -> DataFrame:
    """Return the top ``floor(num_rows * fraction)`` rows by ``ia``, with their ``score_rank``."""
    num_rows = scored_df.count()
    return _rank_top_n(scored_df, fraction_to_count(num_rows, fraction), num_rows)


def top_n(scored_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``ia``, with their ``score_rank``."""
    return _rank_top_n(scored_df, n, scored_df.count())


def in_top_fraction(scored_df: DataFrame, fraction: float) -> Column:
    """Return a predicate matching exactly the rows of ``top_fraction``, which avoids a join."""
    num_rows = scored_df.count()
    return _top_n_condition(scored_df, fraction_to_count(num_rows, fraction), num_rows)


def in_top_n(scored_df: DataFrame, n: int) -> Column:
    """Return a predicate matching exactly the rows of ``top_n``."""
    return _top_n_condition(scored_df, n, scored_df.count())


def above_quantile(scored_df: DataFrame, fraction: float) -> DataFrame:
    """Return roughly the top ``fraction`` of rows without sorting: those with ``ia >= cutoff``.

    ``cutoff`` is an approximate quantile. It is always an actual score, and its rank error is at
    most 0.01% of the row count.
    """
    approx_quantile = -F.percentile_approx(-F.col("ia"), fraction, _QUANTILE_ACCURACY)
    cutoff = F.lit(scored_df.agg(approx_quantile).first()[0]).cast("double")
    return scored_df.filter(F.col("ia") >= cutoff).withColumn("cutoff", cutoff)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: dict[str, Column],
    num_rows: int,
) -> DataFrame:
    """Add an inclusive cumulative sum of each measure. ``num_rows`` is the estimated row count."""
    sorted_df = materialize(_range_partition(df, order_by, num_rows), "ranges")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(expr).over(window) for name, expr in measures.items()
    }
    return (
        sorted_df.join(_partition_offsets(sorted_df, measures), "_range")
        .withColumns(totals)
        .drop("_range")
    )


def _top_n_condition(scored_df: DataFrame, n: int, num_rows: int) -> Column:
    """Build the top-n predicate, locating rank ``n`` by narrowing between two sampled bounds.

    Each pass scans two columns and retains about 2% of the rows, regardless of tied scores.
    """
    if not 0 < n < num_rows:
        return F.lit(n > 0)
    candidates = scored_df.select("ia", "id")
    max_sort_rows = Limits.of(scored_df).tile_rows
    while num_rows > max_sort_rows:
        upper, lower = map(_ranked_at_or_above, _bracket_rank(candidates, n, num_rows))
        upper_rank, lower_rank = candidates.agg(
            F.count_if(upper), F.count_if(lower)
        ).first()
        if num_rows in (upper_rank, lower_rank - upper_rank):
            raise ValueError("ids must be unique, or no rank can divide the rows")
        if n <= upper_rank:
            candidates = candidates.filter(upper)
            num_rows = upper_rank
        elif n <= lower_rank:
            candidates = candidates.filter(lower & ~upper)
            num_rows = lower_rank - upper_rank
            n = n - upper_rank
        else:
            candidates = candidates.filter(~lower)
            num_rows = num_rows - lower_rank
            n = n - lower_rank
    last_row = F.max_by(F.struct("ia", "id"), F.struct(-F.col("ia"), "id"))
    return _ranked_at_or_above(
        candidates.orderBy(F.desc("ia"), "id")
        .limit(n)
        .agg(last_row)
        .first()[0]
        .asDict()
    )


def _bracket_rank(candidates: DataFrame, rank: int, num_rows: int) -> list[dict]:
    """Return two rows from a bounded sample that bracket ``rank`` with high probability."""
    sample_df = candidates.filter(
        hash_sample(math.ceil(num_rows / _SAMPLE_ROWS), "id", F.lit(num_rows))
    )
    sample = sample_df.limit(2 * _SAMPLE_ROWS).toArrow()
    expected_index = sample.num_rows * rank // num_rows
    margin = 2 * math.isqrt(sample.num_rows)
    indices = [
        max(0, expected_index - margin),
        min(sample.num_rows - 1, expected_index + margin),
    ]
    return (
        sample.sort_by([("ia", "descending"), ("id", "ascending")])
        .take(indices)
        .to_pylist()
    )


def _ranked_at_or_above(last: dict) -> Column:
    tie_break = (F.col("ia") == last["ia"]) & (F.col("id") <= last["id"])
    return (F.col("ia") > last["ia"]) | tie_break


def _rank_top_n(scored_df: DataFrame, n: int, num_rows: int) -> DataFrame:
    """Rank the top ``n`` rows: range-partition, number each partition from 1, then add offsets."""
    top_df = scored_df.filter(_top_n_condition(scored_df, n, num_rows))
    # The lower 33 bits of this id are the row index within the partition.
    local_rank = F.monotonically_increasing_id() % 2**33 + 1
    sorted_df = _range_partition(top_df, [F.desc("ia"), F.asc("id")], min(n, num_rows))
    ranked_df = materialize(sorted_df.withColumn("score_rank", local_rank), "ranked")
    return (
        ranked_df.join(_partition_offsets(ranked_df, {"_offset": F.lit(1)}), "_range")
        .withColumn("score_rank", F.col("_offset") + F.col("score_rank"))
        .drop("_range", "_offset")
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column], num_rows: int
) -> DataFrame:
    limits = Limits.of(df)
    num_partitions = min(
        1 + 4 * num_rows // limits.task_rows, limits.tasks_for(num_rows)
    )
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _partition_offsets(sorted_df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sum each measure over all preceding partitions. Collects one small row per partition."""
    sums = (F.sum(expr).alias(name) for name, expr in measures.items())
    totals = sorted_df.groupBy("_range").agg(*sums).toArrow().sort_by("_range")
    offsets = {
        name: pc.subtract(pc.cumulative_sum(totals[name]), totals[name])
        for name in measures
    }
    return sorted_df.sparkSession.createDataFrame(
        pa.table({"_range": totals["_range"], **offsets})
    )
