"""Match each query against the targets in its group, using a broadcast or a shuffle.

Both strategies add ``distances`` and, optionally, ``neighbor_ids`` to the queries. Query-target
pairs are never materialized as Spark rows: each task compares them in NumPy and returns one short
list per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from farpoint.limits import Limits
from farpoint.operators import skew
from farpoint.operators.search.kernel import (
    BoxIndex,
    Matches,
    PointIndex,
    Queries,
    Search,
    positions_by_value,
)
from farpoint.operators.search.load import IS_REPLICA, LoadEstimate, repartition_by_load
from farpoint.operators.search.roles import (
    DISTANCE_BOUND,
    EARLY_STOP_DISTANCE,
    IS_QUERY,
    IS_TARGET,
)
from farpoint.operators.skew import GROUP_KEY, SideTable

IndexType = Callable[[np.ndarray, Search], PointIndex | BoxIndex]

_QUERIES_PER_TARGET = 2
_SMALL_PAGES_PER_TILE = 16
_RETURNED_ROWS = 4_096


def build_target_table(targets: DataFrame, by: Sequence[str]) -> SideTable:
    """Build a side table of targets with ``GROUP_KEY``, checked against the broadcast limit."""
    return skew.build_side_table(
        targets.select(*by, "id", "features", skew.group_key(by).alias(GROUP_KEY))
    )


def match_by_broadcast(
    queries: DataFrame,
    targets: SideTable,
    by: Sequence[str],
    search: Search,
    index_type: IndexType = PointIndex,
) -> DataFrame:
    """Match against a small table from ``build_target_table`` without shuffling the queries."""
    sorted_targets = targets.rows.select([GROUP_KEY, "id", "features"]).sort_by(
        [("id", "descending")]
    )
    target_keys, target_ids, target_features = (
        c.combine_chunks() for c in sorted_targets.columns
    )
    fields = _result_schema_fields(search, targets.table.schema["id"].dataType)
    width = pc.max(pc.list_value_length(target_features)).as_py() or 0
    page_size = _queries_per_page(
        len(target_ids), Limits.of(queries).for_width(width).tile_rows
    )

    # Spark ships a large closure as a broadcast variable, once per executor.
    @F.arrow_udf(StructType(fields))
    def match(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        target_idx_by_key = dict(_positions_by_key(target_keys))
        target_vectors = _VectorColumn(target_features)
        get_index = cache(
            lambda key: index_type(target_vectors.at(target_idx_by_key[key]), search)
        )

        def match_page(page: list[pa.Array]) -> pa.Array:
            keys, features, bounds, stop_distances = page
            vectors = _VectorColumn(features)
            builder = _MatchListBuilder(
                len(keys), target_ids if search.with_ids else None
            )
            for key, query_idx in _positions_by_key(keys):
                if key in target_idx_by_key:
                    matches = get_index(key).match(
                        vectors.queries(query_idx, bounds, stop_distances)
                    )
                    builder.add(matches, query_idx, target_idx_by_key[key])
            return pa.StructArray.from_arrays(
                builder.columns(), [field.name for field in fields]
            )

        yield from map(match_page, _coalesce_batches(batches, page_size))

    matched = queries.withColumn(
        "_match",
        match(skew.group_key(by), "features", DISTANCE_BOUND, EARLY_STOP_DISTANCE),
    )
    return matched.select("*", "_match.*").drop("_match")


def match_by_shuffle(
    rows: DataFrame,
    by: Sequence[str],
    search: Search,
    load: LoadEstimate,
    index_type: IndexType = PointIndex,
    keep_targets: bool = False,
    across: str | None = None,
) -> DataFrame:
    """Match with one shuffle. The targets of each group must fit in a task; its queries need not.

    The result contains the query rows and, with ``keep_targets``, also the target-only rows.
    If ``across`` names a boolean column, a query only matches targets with the opposite value.
    """
    fields = rows.schema.toNullable().fields + _result_schema_fields(
        search, rows.schema["id"].dataType
    )
    input_columns = rows.columns
    output_columns = [field.name for field in fields]
    tile_rows = load.limits.tile_rows

    def match_page(page: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = _VectorColumn(page["features"])
        bounds = page[DISTANCE_BOUND]
        stop_distances = page[EARLY_STOP_DISTANCE]
        builder = _MatchListBuilder(
            page.num_rows, page["id"] if search.with_ids else None
        )
        for query_idx, target_idx in _iter_query_target_positions(page, across):
            index = index_type(vectors.at(target_idx), search)
            builder.add(
                index.match(vectors.queries(query_idx, bounds, stop_distances)),
                query_idx,
                target_idx,
            )
        result = pa.record_batch(
            page.select(input_columns).columns + builder.columns(), names=output_columns
        )
        output_mask = pc.invert(page[IS_REPLICA]) if keep_targets else page[IS_QUERY]
        for start in range(0, page.num_rows, _RETURNED_ROWS):
            chunk = slice(start, start + _RETURNED_ROWS)
            yield result[chunk].filter(output_mask[chunk])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each page is released from memory before the next one is buffered.
        return chain.from_iterable(map(match_page, _iter_pages(batches, tile_rows)))

    return (
        repartition_by_load(rows, by, load)
        .sortWithinPartitions(GROUP_KEY, F.desc(IS_TARGET), F.desc("id"))
        .mapInArrow(match, StructType(fields))
    )


def _result_schema_fields(search: Search, id_type: DataType) -> list[StructField]:
    fields = [StructField("distances", ArrayType(DoubleType()))]
    if search.with_ids:
        fields.append(StructField("neighbor_ids", ArrayType(id_type)))
    return fields


def _queries_per_page(num_targets: int, tile_rows: int) -> int:
    """Return how many queries to process at once; each is copied several times in memory."""
    return min(
        tile_rows,
        max(1, tile_rows // _SMALL_PAGES_PER_TILE, _QUERIES_PER_TARGET * num_targets),
    )


def _coalesce_batches(
    batches: Iterable[tuple[pa.Array, ...]], rows: int
) -> Iterator[list[pa.Array]]:
    """Concatenate batches until they reach ``rows``, to amortize traversal of a large index."""
    buffer, buffered_rows = [], 0

    def flush() -> list[pa.Array]:
        page = [pa.concat_arrays(column) for column in zip(*buffer)]
        buffer.clear()
        return page

    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch[0])
        if buffered_rows >= rows:
            yield flush()
            buffered_rows = 0
    if buffer:
        yield flush()


def _iter_pages(
    batches: Iterable[pa.RecordBatch], tile_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that each query shares a page with all targets of its group."""
    buffer, current_key = [], None
    for batch in batches:
        last_group_start = _group_boundaries(batch)[-2]
        if last_group_start or (buffer and batch[GROUP_KEY][0] != current_key):
            buffer.append(batch.slice(0, last_group_start))
            yield from _drain_batches(buffer)
        buffer.append(batch.slice(last_group_start))
        current_key = batch[GROUP_KEY][-1]
        num_targets = sum(chunk[IS_TARGET].true_count for chunk in buffer)
        if sum(map(len, buffer)) - num_targets >= _queries_per_page(
            num_targets, tile_rows
        ):
            # The group may have more queries: emit this page and keep only its targets buffered.
            (page,) = _drain_batches(buffer)
            yield page
            page = page.take(np.arange(num_targets))
            for flag, value in ((IS_QUERY, False), (IS_REPLICA, True)):
                field_idx = page.schema.get_field_index(flag)
                page = page.set_column(
                    field_idx, page.field(flag), pa.repeat(value, num_targets)
                )
            buffer.append(page)
    yield from _drain_batches(buffer)


def _drain_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Clear ``buffer`` and return its rows as a single batch, or no batch if it has no rows."""
    combined = [pa.concat_batches(buffer)] if any(map(len, buffer)) else []
    buffer.clear()
    return combined


def _iter_query_target_positions(
    page: pa.RecordBatch, across: str | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and target indices of each group, once per side if ``across`` is set."""

    def get_mask(name: str) -> np.ndarray:
        return page[name].to_numpy(zero_copy_only=False)

    is_query = get_mask(IS_QUERY)
    is_target = get_mask(IS_TARGET)
    role_masks = [(is_query, is_target)]
    if across:
        role_masks = [
            (is_query & side, is_target & ~side)
            for side in (get_mask(across), ~get_mask(across))
        ]
    for start, end in pairwise(_group_boundaries(page)):
        for query_mask, target_mask in role_masks:
            query_idx = query_mask[start:end].nonzero()[0]
            target_idx = target_mask[start:end].nonzero()[0]
            if query_idx.size and target_idx.size:
                yield start + query_idx, start + target_idx


def _group_boundaries(page: pa.RecordBatch) -> list[int]:
    return [0, *pc.run_end_encode(page[GROUP_KEY]).run_ends.to_pylist()]


def _positions_by_key(keys: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = keys.dictionary_encode()
    for code, positions in positions_by_value(encoded.indices.to_numpy()):
        yield encoded.dictionary[code].as_py(), positions


class _VectorColumn:
    """NumPy accessor for an Arrow column of vectors whose dimension may vary between groups."""

    def __init__(self, column: pa.Array) -> None:
        self.values = column.values.to_numpy(zero_copy_only=False)
        self.starts = column.offsets.to_numpy()
        self.widths = np.diff(self.starts)

    def at(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors at the given row indices as the columns of a matrix."""
        widths = self.widths[rows]
        if (widths != widths[0]).any() or not widths[0]:
            raise ValueError(
                "vectors that are compared must have the same, nonzero length"
            )
        return self.values[self.starts[rows] + np.arange(widths[0])[:, None]]

    def queries(
        self, rows: np.ndarray, bounds: pa.Array, stop_distances: pa.Array
    ) -> Queries:
        """Build ``Queries`` for the given rows, using threshold columns from the same batch."""
        return Queries(
            self.at(rows), bounds.to_numpy()[rows], stop_distances.to_numpy()[rows]
        )


class _MatchListBuilder:
    """Accumulates matches from multiple groups into Arrow columns with one list per row."""

    def __init__(self, rows: int, target_ids: pa.Array | None) -> None:
        self.rows, self.target_ids = rows, target_ids
        self.parts = [Matches(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]

    def add(
        self, matches: Iterable[Matches], query_idx: np.ndarray, target_idx: np.ndarray
    ) -> None:
        """Append one group's matches, given the row indices of its queries and targets."""
        for queries, targets, distances in matches:
            mapped_targets = (
                targets
                if self.target_ids is None
                else np.append(target_idx, -1)[targets]
            )
            self.parts.append(Matches(query_idx[queries], mapped_targets, distances))

    def columns(self) -> list[pa.Array]:
        """Return the list column of distances and, if ``target_ids`` is set, that of ids."""
        queries, targets, distances = map(np.concatenate, zip(*self.parts))
        order = np.argsort(queries, kind="stable")
        offsets = np.searchsorted(queries[order], np.arange(self.rows + 1)).astype(
            np.int32
        )
        flat_columns = [pa.array(distances[order])]
        if self.target_ids is not None:
            flat_columns.append(
                self.target_ids.take(pa.array(targets[order], mask=targets[order] < 0))
            )
        return [pa.ListArray.from_arrays(offsets, values) for values in flat_columns]
