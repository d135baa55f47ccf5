"""k-nearest-neighbour (kNN) joins, and aggregations of distance tables into neighbour lists.

The joins take DataFrames with an ``id`` that is unique within its group and a ``features`` vector
of finite doubles. They return every query row with ``distances`` (up to k smallest, ascending),
plus ``neighbor_ids`` if ``search.with_ids`` is set. Rows are compared only if their ``by`` columns
match under null-safe equality. Groups may be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import smallest
from farpoint.limits import Limits
from farpoint.operators.projection import drop_columns
from farpoint.operators.search.groups import search_across_sides, search_groups
from farpoint.operators.search.kernel import Search
from farpoint.operators.search.load import single_task_load
from farpoint.operators.search.matching import match_by_broadcast, build_target_table
from farpoint.operators.search.roles import (
    ROLE_COLUMNS,
    as_queries,
    as_targets,
    with_roles,
)
from farpoint.operators.skew import top_n_per_group
from farpoint.sources.scratch import materialize

__all__ = [
    "Search",
    "k_smallest",
    "knn_across",
    "knn_join",
    "knn_lookup",
    "knn_self_join",
    "merge_k_smallest",
    "prepared_lookup",
    "thin_copies",
]


def knn_join(
    queries: DataFrame,
    targets: DataFrame,
    search: Search,
    by: Sequence[str] = (),
    within: Column | None = None,
) -> DataFrame:
    """Join each query to its nearest ``targets``. The two tables have independent id spaces.

    A non-null ``within`` limits the search to distances below it; the rest may be returned as
    infinity. This skips most of the work when results are merged into an existing neighbour list.
    """
    if queries.schema["id"].dataType != targets.schema["id"].dataType:
        return _join_with_mixed_ids(queries, targets, search, by, within)
    combined_df = as_queries(queries, _bound(within)).unionByName(
        as_targets(targets.select(*by, "id", "features")), allowMissingColumns=True
    )
    return drop_columns(search_groups(combined_df, by, search), *ROLE_COLUMNS)


def _join_with_mixed_ids(
    queries: DataFrame,
    targets: DataFrame,
    search: Search,
    by: Sequence[str],
    within: Column | None,
) -> DataFrame:
    """Run ``knn_join`` on mismatched id types by making the shared id column a struct of both."""
    null_query, null_target = (
        F.lit(None).cast(t.schema["id"].dataType) for t in (queries, targets)
    )

    def make_id_struct(query_id: Column, target_id: Column) -> Column:
        return F.struct(query_id.alias("query"), target_id.alias("target"))

    neighbors_df = knn_join(
        queries.withColumn("id", make_id_struct(F.col("id"), null_target)),
        targets.withColumn("id", make_id_struct(null_query, F.col("id"))),
        search,
        by,
        within,
    ).withColumn("id", F.col("id.query"))
    if search.with_ids:
        return neighbors_df.withColumn("neighbor_ids", F.col("neighbor_ids.target"))
    return neighbors_df


def knn_lookup(
    queries: DataFrame, targets: DataFrame, search: Search, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``knn_join``, but avoid the shuffle when ``targets`` is small enough to broadcast."""
    return prepared_lookup(targets, search, by)(queries)


def prepared_lookup(
    targets: DataFrame,
    search: Search,
    by: Sequence[str] = (),
    within: Column | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``knn_lookup`` function, sizing and fetching ``targets`` only once."""
    target_table = build_target_table(targets, by)

    def find_neighbors(queries: DataFrame) -> DataFrame:
        if target_table.is_small:
            query_df = as_queries(queries, _bound(within))
            return drop_columns(
                match_by_broadcast(query_df, target_table, by, search), *ROLE_COLUMNS
            )
        return materialize(
            knn_join(queries, target_table.table, search, by, within), "nearest"
        )

    return find_neighbors


def knn_self_join(
    points: DataFrame,
    search: Search,
    by: Sequence[str] = (),
    include_self: bool = False,
    only: Column | None = None,
    enough: float | Column = 0.0,
    reach: Column | None = None,
) -> DataFrame:
    """Join each point to its nearest neighbours in the same table.

    A duplicate vector with a different id is always a neighbour, at distance 0; the point itself
    is one only with ``include_self``. ``only`` filters the query points, not the targets.
    A point's search stops early once it has k neighbours within ``enough``, even if they are not
    the nearest. A non-null ``reach`` is a known upper bound on the k-th neighbour distance, so
    more distant targets are pruned; it cannot be combined with ``search.with_ids``.
    """
    if reach is not None and search.with_ids:
        raise ValueError(
            "a search with a known reach cannot name the points at that very distance"
        )
    is_query = True if only is None else F.coalesce(only, F.lit(False))
    tagged_df = with_roles(
        points, query=is_query, target=True, bound=_bound(reach), enough=enough
    )
    search_k = search.k + (not include_self)
    knn_df = search_groups(tagged_df, by, replace(search, k=search_k))
    if reach is not None:
        # Pad with ``reach``: any neighbour not found below the bound is exactly at that distance.
        padded = smallest(
            F.concat("distances", F.array_repeat(reach, search_k)), search_k
        )
        knn_df = knn_df.withColumn(
            "distances", F.nvl2(reach, padded, F.col("distances"))
        )
    if include_self:
        return drop_columns(knn_df, *ROLE_COLUMNS)
    non_self = {"distances": F.slice("distances", 2, search.k)}
    if search.with_ids:
        non_self["neighbor_ids"] = F.slice(
            F.array_remove("neighbor_ids", F.col("id")), 1, search.k
        )
    return drop_columns(knn_df.withColumns(non_self), *ROLE_COLUMNS)


def knn_across(
    points: DataFrame,
    side: str,
    search: Search,
    by: Sequence[str] = (),
    within: Column | None = None,
    size_hint: tuple[int, int] | None = None,
) -> DataFrame:
    """Join each point to its nearest neighbours with the opposite value of boolean ``side``.

    Both directions run in one search. ``within`` behaves as in ``knn_join``. Pass ``size_hint``
    as (maximum row count, vector dimension) to skip sampling a small table.
    """
    tagged_df = with_roles(points, query=True, target=True, bound=_bound(within))
    load = single_task_load(Limits.of(points), *size_hint) if size_hint else None
    return drop_columns(
        search_across_sides(tagged_df, by, side, search, load), *ROLE_COLUMNS
    )


def _bound(distance: Column | None) -> float | Column:
    return math.inf if distance is None else F.coalesce(distance, F.lit(math.inf))


def thin_copies(targets: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Keep at most ``k`` duplicates of each vector, since more cannot affect the k distances."""
    return top_n_per_group(targets, [*by, "features"], ["id"], k)


def k_smallest(table: DataFrame, k: int, by: Sequence[str] = ("id",)) -> DataFrame:
    """Collect the k smallest ``distance`` values per key into an ascending ``distances`` array.

    Nulls and NaN are skipped, and duplicate values are kept. Each task emits at most k rows per
    key, so hot keys cost no more than any other.
    """
    distances_df = table.select(*by, F.nanvl("distance", F.lit(None)).alias("distance"))
    return (
        top_n_per_group(distances_df, by, [F.asc_nulls_last("distance")], k)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("distance")).alias("distances"))
    )


def merge_k_smallest(
    partials_df: DataFrame, k: int, by: Sequence[str] = ("id",)
) -> DataFrame:
    """Merge each key's partial ``distances`` arrays, possibly empty, into its k smallest values.

    Only the k arrays with the lowest minimums can contribute, so a key may have any number of them.
    """
    with_min_df = partials_df.select(
        *by, "distances", F.array_min("distances").alias("_start")
    )
    return (
        top_n_per_group(with_min_df, by, [F.asc_nulls_last("_start")], k)
        .groupBy(*by)
        .agg(smallest(F.flatten(F.collect_list("distances")), k).alias("distances"))
    )
