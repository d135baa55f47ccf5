"""Prune redundant rows from oversized groups before the shuffle, without changing any distance.

A neighbour list holds at most k targets, so only k of any set of equivalent targets are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators import skew
from farpoint.operators.search.kernel import Search
from farpoint.operators.search.load import LoadEstimate, is_sampled
from farpoint.operators.search.roles import IS_QUERY, IS_TARGET, as_targets
from farpoint.sources.scratch import materialize

_MIN_SAMPLED_DUPLICATES = 32


def make_duplicate_limiter(
    sample: DataFrame, by: Sequence[str], search: Search, load: LoadEstimate
) -> Callable[[DataFrame], DataFrame] | None:
    """Build a transform that keeps only a few duplicates of each frequent vector as targets.

    It applies to either the sample or the full table. Duplicate queries are all kept, since they
    can be partitioned freely. A cell that was oversized only because of duplicates then needs no
    tiling. Returns ``None`` if the sample contains no frequent vector.
    """
    max_duplicates = max(search.k, _MIN_SAMPLED_DUPLICATES)
    key_cols = [*by, "_vector"]
    hash_column = {"_vector": F.xxhash64("features")}
    candidates = sample.withColumns(hash_column).filter(
        F.col(IS_TARGET) & is_sampled(load.stride)
    )
    frequent_vectors = skew.build_side_table(
        skew.top_n_per_group(
            candidates, [*key_cols, "features"], [F.desc("id")], max_duplicates
        )
        .groupBy(*key_cols, F.col("features").alias("_common"))
        .agg(F.count("*").alias("_copies"), F.min("id").alias("_last_kept"))
        .filter(F.col("_copies") == max_duplicates)
        .dropDuplicates(key_cols)
        .select(skew.group_key(key_cols).alias(skew.GROUP_KEY), "_common", "_last_kept")
    )
    if frequent_vectors.is_small and not frequent_vectors.rows.num_rows:
        return None
    is_retained = is_sampled(load.stride) & (F.col("id") >= F.col("_last_kept"))
    is_redundant = F.col("features").eqNullSafe(F.col("_common")) & ~is_retained
    return lambda rows: (
        skew.join_side_table(rows.withColumns(hash_column), frequent_vectors, key_cols)
        .withColumn(IS_TARGET, F.col(IS_TARGET) & ~is_redundant)
        .filter(F.col(IS_QUERY) | F.col(IS_TARGET))
        .select(*rows.columns)
    )


def split_by_bands(
    rows: DataFrame, by: Sequence[str], search: Search
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with k ``distances`` of 0 in their own band, and the rows left to search.

    In a large bank, nearly every transaction shares its date and approximate amount with k others,
    and only the k lowest and k highest targets of a band are needed as neighbour candidates. The
    remaining search therefore scales with the range of the amounts, not with the row count.
    """
    band_cols = [*by, "_band"]
    banded = rows.withColumn("_band", search.metric.band(F.col("features")))
    targets = banded.filter(IS_TARGET).select(*band_cols, "id", "features")
    lowest, highest = (
        skew.top_n_per_group(
            targets, band_cols, [direction("features"), direction("id")], search.k
        )
        for direction in (F.asc, F.desc)
    )
    boundary_targets = materialize(lowest.unionByName(highest).distinct(), "ends")

    full_bands = (
        boundary_targets.groupBy(*band_cols)
        .agg((F.count("*") >= search.k).alias("_full"))
        .filter("_full")
    )
    queries = skew.lookup_join(banded.filter(IS_QUERY), full_bands, band_cols)
    is_resolved = F.col("_full").isNotNull()
    resolved_queries = queries.filter(is_resolved).select(
        *rows.columns, F.array_repeat(F.lit(0.0), search.k).alias("distances")
    )
    unresolved_queries = queries.filter(~is_resolved).withColumn(
        IS_TARGET, F.lit(False)
    )
    remaining = unresolved_queries.unionByName(
        as_targets(boundary_targets), allowMissingColumns=True
    )
    return resolved_queries, materialize(remaining.select(*rows.columns), "sparse")
