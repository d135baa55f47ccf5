"""Pairwise comparisons within groups of any size, using bounded tiles instead of one row per pair.

Members are rows with a ``group``, an ``id`` and a ``weight``, which represents the memory that the
member needs in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.joins import join_lookup
from farpoint.operators.salting import with_group_summary
from farpoint.sources.scratch import materialize

# Takes a tile and returns a predicate: (row index, candidate indices) -> mask of linked candidates.
LinkPredicate = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEY = ("group", "first_block", "second_block")
_BATCH_ROWS = 16_384


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members to tiles so that each pair in a group is compared in exactly one tile.

    A tile holds either two blocks of a group, compared with each other, or one block, compared
    with itself. The lookup table only contains multi-block groups, so wide rows rarely need a
    shuffle before the repartition by tile.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    sized_df = join_lookup(members, block_counts.filter("blocks > 1"), "group", "id")
    num_blocks = F.coalesce("blocks", F.lit(1))
    return _replicate_to_tiles(
        sized_df, members.columns, _hash_block(num_blocks), num_blocks
    )


def map_tiles(
    tiled_df: DataFrame,
    func: Callable[[pa.RecordBatch, int], Sequence[np.ndarray]],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each tile; it must return one integer array per name in ``columns``.

    ``func`` receives the tile's rows sorted by block, and the start offset of the last block.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_rows = [], 0
        for _, slices in groupby(_iter_tile_slices(batches), itemgetter(0)):
            tile = pa.concat_batches([tile_slice for _, tile_slice in slices])
            blocks = tile["block"].to_numpy()
            results.append(
                np.array(func(tile, np.searchsorted(blocks, blocks[-1])), np.int64)
            )
            buffered_rows += results[-1].shape[1] + 1
            if buffered_rows >= _BATCH_ROWS:
                yield pa.record_batch(list(np.hstack(results)), list(columns))
                results, buffered_rows = [], 0
        if results:
            yield pa.record_batch(list(np.hstack(results)), list(columns))

    # Tiles cost more to process than their size suggests, so AQE must not coalesce these partitions.
    num_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiled_df.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "id"
    )
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in columns)
    )


def spanning_links(
    members: DataFrame, payloads: DataFrame, link_test: LinkPredicate, block_weight: int
) -> DataFrame:
    """Return sparse ``id, label`` edges with the same connectivity as all linked pairs per group.

    ``payloads`` holds the columns that ``link_test`` reads, keyed by ``id``. The first pass links
    each block of a group together with the group's leader, the member with the highest ``rank``.
    This resolves small groups, and handles large near-duplicate clusters in linear time. Members
    of a large group that are not connected to the leader are then compared with all other members,
    so no link is missed.
    """

    def relabel(
        tile: pa.RecordBatch, last_block_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        old_labels = tile["label"].to_numpy()
        return old_labels, _merge_labels(old_labels, last_block_start, link_test(tile))

    def link_within_block(tile: pa.RecordBatch, _: int) -> list[np.ndarray]:
        _, labels = relabel(tile, 0)
        passthrough = (
            tile[name].to_numpy() for name in ("group", "id", "weight", "blocks")
        )
        return [*passthrough, labels, labels == labels[0]]

    def link_across_blocks(tile: pa.RecordBatch, last_block_start: int) -> np.ndarray:
        old_labels, new_labels = relabel(tile, last_block_start)
        return np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )

    leader_tiles = _assign_leader_tiles(members, block_weight).join(payloads, "id")
    columns = ("group", "id", "weight", "blocks", "label", "reaches_leader")
    labelled_df = materialize(
        map_tiles(leader_tiles, link_within_block, columns), "labelled"
    )
    links = labelled_df.select("id", "label")

    large_groups = labelled_df.filter("blocks > 1")
    is_unmatched = F.col("reaches_leader") == 0
    if large_groups.filter(is_unmatched).isEmpty():
        return links
    tiled_df = _assign_unmatched_tiles(
        large_groups.distinct(), is_unmatched, block_weight
    ).join(payloads, "id")
    return links.unionByName(map_tiles(tiled_df, link_across_blocks, ("id", "label")))


def _hash_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("id"), num_blocks)


def _replicate_to_tiles(
    members: DataFrame, columns: Sequence[str], block: Column, num_partners: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with the first ``num_partners`` blocks."""
    partner = F.explode(F.sequence(F.lit(0), num_partners - 1))
    replicated_df = members.select(
        *columns, block.alias("block"), partner.alias("partner")
    )
    return replicated_df.withColumns(
        {
            "first_block": F.least("block", "partner"),
            "second_block": F.greatest("block", "partner"),
        }
    ).drop("partner")


def _assign_unmatched_tiles(
    members: DataFrame, is_unmatched: Column, block_weight: int
) -> DataFrame:
    """Assign tiles that compare each unmatched member with every other member exactly once.

    The first block of each tile holds unmatched members.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("other_blocks")
    sized_df = with_group_summary(
        members,
        "group",
        "id",
        having=unmatched_blocks > 0,
        stray_blocks=count_blocks(is_unmatched),
        other_blocks=count_blocks(~is_unmatched),
    )
    block = F.when(is_unmatched, _hash_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _hash_block(matched_blocks)
    )
    num_partners = F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
        unmatched_blocks
    )
    return _replicate_to_tiles(sized_df, members.columns, block, num_partners)


def _assign_leader_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign single-block tiles, each with a copy of the group's leader as its first row."""
    sized_df = with_group_summary(
        members,
        "group",
        "id",
        leader=F.min(F.struct(-F.col("rank"), "id")).id,
        blocks=F.ceil(F.sum("weight") / block_weight),
    )
    is_leader = F.col("id") == F.col("leader")
    num_blocks = F.col("blocks")
    target_blocks = F.when(is_leader, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_hash_block(num_blocks))
    )
    return sized_df.select(
        "group",
        "id",
        "weight",
        "blocks",
        F.col("id").alias("label"),
        F.explode(target_blocks).alias("first_block"),
        F.lit(0).alias("second_block"),
        (~is_leader).cast("int").alias("block"),
    )


def _iter_tile_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield ``(tile key, batch slice)`` for each run of consecutive rows in the same tile."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        boundaries = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
            len(keys),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield keys[start].tolist(), batch[start:stop]


def _merge_labels(
    labels: np.ndarray,
    last_block_start: int,
    is_linked: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge the labels of linked rows, skipping pairs that already share a label."""
    labels = labels.copy()
    for row in range(last_block_start or len(labels) - 1):
        start = last_block_start or row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(linked := candidates[is_linked(row, candidates)]):
            labels[np.isin(labels, labels[linked])] = labels[row]
    return labels
