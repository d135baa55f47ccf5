"""Exact kNN search in groups of any size: estimate load, prune oversized groups, then search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.operators.search.kernel import Search
from farpoint.operators.search.load import (
    LoadEstimate,
    estimate_load,
    materialize_sample,
)
from farpoint.operators.search.matching import match_by_shuffle
from farpoint.operators.search.roles import IS_QUERY, IS_TARGET
from farpoint.operators.search.thinning import make_duplicate_limiter, split_by_bands
from farpoint.operators.search.tiling import search_tiles


def search_groups(rows: DataFrame, by: Sequence[str], search: Search) -> DataFrame:
    """Return each query in ``rows`` (see ``with_roles``) with the nearest targets in its group."""
    by, load = list(by), estimate_load(rows, by)
    if not load.fits and not search.settle_ties:
        if search.metric.band and not search.with_ids:
            resolved_df, remaining_df = split_by_bands(rows, by, search)
            return resolved_df.unionByName(search_tiles(remaining_df, by, search))
        sample_df = materialize_sample(rows, by)
        if limit_duplicates := make_duplicate_limiter(sample_df, by, search, load):
            rows = limit_duplicates(rows)
            load = estimate_load(limit_duplicates(sample_df), by)
    return search_tiles(rows, by, search, load)


def search_across_sides(
    rows: DataFrame,
    by: Sequence[str],
    side: str,
    search: Search,
    load: LoadEstimate | None = None,
) -> DataFrame:
    """Like ``search_groups``, but rows have both roles and match only the opposite ``side``."""
    sample_df = rows if load else materialize_sample(rows, [*by, side])
    load = load or estimate_load(sample_df, by)
    if not load.fits and not search.settle_ties:
        if limit_duplicates := make_duplicate_limiter(
            sample_df, [*by, side], search, load
        ):
            rows = limit_duplicates(rows)
            load = estimate_load(limit_duplicates(sample_df), by)
    if load.fits:
        return match_by_shuffle(rows, by, search, load, across=side)

    # Each side needs its own tiles, so explode each row into a query row and a target row.
    is_query = F.col(IS_QUERY)
    exploded_df = (
        rows.withColumn(IS_QUERY, F.explode(F.lit([True, False])))
        .filter(is_query | F.col(IS_TARGET))
        .withColumns({IS_TARGET: ~is_query, "_target_side": F.col(side) != is_query})
    )
    return search_tiles(exploded_df, [*by, "_target_side"], search).drop("_target_side")
