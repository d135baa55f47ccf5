"""Exact nearest-neighbour search used by ``operators.neighbors``. The entry point is ``groups``.

- ``roles`` tags each row as a query, a target or both.
- ``load`` estimates group sizes from a sample and balances the groups across tasks.
- ``thinning`` prunes targets that cannot affect the result from oversized groups.
- ``tiling`` splits the remaining oversized groups into tiles and routes queries to them.
- ``outlines`` computes the bounding box and bounding balls of each tile, used for that routing.
- ``matching`` co-locates queries and targets by broadcast or shuffle.
- ``kernel`` computes query-target distances within a single task.
"""
