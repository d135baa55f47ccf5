"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Scores are exact inner products of quantised vectors, and every anchor meets every row. Anchors and
rows are each dealt into blocks by a hash of their id, so neither a hot label nor a mass of copies
can crowd a task. A task scores one block against another and returns only each anchor's best few.
A first pass finds the positives, and a second the negatives in the band below each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farpoint.limits import Limits
from farpoint.llm.batches import RaggedArray
from farpoint.llm.vectors.bit_planes import SubsetSums, reshape_by_group, pack_planes
from farpoint.operators.search.kernel import positions_by_value
from farpoint.operators.skew import top_n_per_group
from farpoint.sources.scratch import materialize

_INT64_MAX = 2**63 - 1
# Below this squared length, no product of two vectors can leave the range of a long.
_MAX_SQUARED_NORM = 9e18
_ROW_BYTES = 64
# One table and one plane's sums for so many anchors and candidates stay in the processor's cache.
_ANCHORS_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 1_024
_MATCH_COLUMNS = ["anchor_id", "band_id", "id", "score"]


@dataclass(frozen=True)
class MiningSettings:
    """What to mine.

    Attributes:
        positives: how many of its best rows with the same label an anchor takes.
        negatives: how many rows with other labels each positive gets.
        min_percent, max_percent: the band of a negative's score, relative to its positive's.
        scale: a component ``x`` counts as ``floor(scale * x)``.
        block_bytes: about the most that a task holds of either side. No result depends on it.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: float = 256.0
    block_bytes: int = 2**24

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_bytes) <= 0:
            raise ValueError(f"counts, scale and block size must be positive: {self}")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"need 0 <= min_percent <= max_percent <= 100: {self}")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and the two scores.

    Higher scores come first, and ties go to the smaller id. An anchor or positive with too few
    rows to choose from gets all that there are; the band below a negative score is empty.

    Rows without an id, a label or a vector take no part, nor do vectors with a null or non-finite
    component, or so large that a score could overflow a long. Vectors of any length are compared
    as if filled up with zeros. Rows that share an id count once, as the least by label and code.
    An empty table gives no rows. Further columns are ignored, whatever their names.

    Args:
        vectors: ``vec_id``, ``embedding`` and a ``label`` of any simple type.
        is_anchor: which of those rows to mine for.
        settings: what to mine.
    """
    coded = _encode(vectors, is_anchor, settings.scale)
    search = _TileGrid(coded, settings.block_bytes).search
    anchors = coded.filter("is_anchor").select(
        F.col("id").alias("anchor_id"), "label", "numbers"
    )

    any_score = F.array(_make_band(F.lit(0), F.lit(-_INT64_MAX), F.lit(_INT64_MAX)))
    positives = search(anchors.withColumn("bands", any_score), True, settings.positives)

    hundredth = F.col("score").cast("decimal(19, 0)") / 100
    low = F.ceil(hundredth * settings.min_percent)
    high = F.floor(hundredth * settings.max_percent)
    positives = materialize(positives.filter(low <= high), "positives")
    bands = positives.groupBy("anchor_id").agg(
        F.collect_list(_make_band(F.col("id"), low, high)).alias("bands")
    )
    negatives = search(anchors.join(bands, "anchor_id"), False, settings.negatives)
    scores = positives.selectExpr(
        "anchor_id", "id AS band_id", "score AS positive_score"
    )
    return negatives.join(scores, ["anchor_id", "band_id"]).selectExpr(
        "anchor_id",
        "band_id AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _make_band(band_id: Column, low: Column, high: Column) -> Column:
    return F.struct(band_id, low, high).cast("struct<id: long, low: long, high: long>")


def _encode(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """The stored rows that take part, with their ``code``; only anchors keep their ``numbers``."""
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value * scale
    )
    # The sum is null with a null component, and NaN compares above every number.
    square = F.aggregate(scaled, F.lit(0.0), lambda total, value: total + value * value)
    rows = vectors.filter(square < _MAX_SQUARED_NORM).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(scaled, lambda value: F.floor(value)).alias("numbers"),
    )
    rows = rows.dropna(subset=["id", "label"])
    largest = F.max(F.greatest(F.array_max("numbers"), -F.array_min("numbers") - 1))
    planes = 1 + (rows.agg(largest).first()[0] or 0).bit_length()

    @F.arrow_udf("array<tinyint>")
    def pack(numbers: pa.Array) -> pa.Array:
        octets, offsets = pack_planes(RaggedArray.of_lists(numbers), planes)
        return RaggedArray(octets.view(np.int8), offsets).to_lists()

    kept = F.when(F.col("is_anchor"), F.col("numbers"))
    coded = rows.withColumns(
        {"code": pack("numbers"), "planes": F.lit(planes), "numbers": kept}
    )
    return materialize(
        top_n_per_group(coded, ["id"], ["label", "code", F.desc("is_anchor")]), "codes"
    )


class _TileGrid:
    """Blocks of the anchors against blocks of all rows, with a tile for each core at least."""

    def __init__(self, coded: DataFrame, block_bytes: int) -> None:
        sizes = coded.agg(
            F.sum(_ROW_BYTES + 8 * F.array_size("numbers")),
            F.sum(_ROW_BYTES + F.size("code")),
        ).first()
        self._rows, columns = (
            max(1, math.ceil((size or 0) / block_bytes)) for size in sizes
        )
        limits = Limits.of(coded)
        self._columns = max(columns, math.ceil(limits.cores / self._rows))
        tiles = self._rows * self._columns
        self._tasks = min(tiles, limits.tasks_for(tiles * limits.task_rows))
        self._codes = coded.select("id", "label", "code", "planes")

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The best ``count`` other rows in each of the anchors' ``bands``, with their ``rank``."""

        def match(asking: pa.Table, candidates: pa.Table) -> pa.Table:
            none = np.empty((len(_MATCH_COLUMNS), 0), np.int64)
            found = (
                _top_k_per_band(block, others, same_label, count)
                for some, others in _meetings(
                    asking, candidates.sort_by("id"), same_label
                )
                for block in some.combine_chunks().to_batches(_ANCHORS_AT_ONCE)
            )
            return pa.table(list(np.hstack([none, *found])), _MATCH_COLUMNS)

        left = self._deal(
            anchors,
            _hash_block("anchor_id", self._rows),
            _explode_blocks(self._columns),
        )
        right = self._deal(
            self._codes, _explode_blocks(self._rows), _hash_block("id", self._columns)
        )
        found = left.cogroup(right).applyInArrow(
            match, ", ".join(f"{n} long" for n in _MATCH_COLUMNS)
        )
        best_first = Window.partitionBy("anchor_id", "band_id").orderBy(
            F.desc("score"), "id"
        )
        ranked = found.withColumn("rank", F.row_number().over(best_first))
        return ranked.filter(F.col("rank") <= count)

    def _deal(self, rows: DataFrame, row: Column, column: Column) -> GroupedData:
        """Tiles go to the tasks in turn; hashing would give some tasks several and others none."""
        tile = F.col("row").cast("long") * self._columns + F.col("column")
        # Both sides come from one table, and a cogroup needs them to have columns of their own.
        placed = rows.toDF(*rows.columns).select(
            "*", row.alias("row"), column.alias("column")
        )
        placed = placed.withColumn("task", (tile % self._tasks).cast("int"))
        return placed.repartitionById(self._tasks, "task").groupBy(
            "task", "row", "column"
        )


def _hash_block(key: str, blocks: int) -> Column:
    return F.pmod(F.hash(key), F.lit(blocks))


def _explode_blocks(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


class _Candidates:
    """Rows in the order of their ids, with their codes in ``chunks`` that are ready for lookups."""

    def __init__(self, rows: pa.Table) -> None:
        labels = rows["label"].combine_chunks().dictionary_encode()
        self.names = labels.dictionary
        self.labels = labels.indices.to_numpy()
        self.ids = rows["id"].to_numpy()
        planes = rows["planes"][0].as_py()
        starts = range(0, rows.num_rows, _CANDIDATES_AT_ONCE)
        codes = (
            RaggedArray.of_lists(rows["code"].slice(start, starts.step))
            for start in starts
        )
        self.chunks = dict(
            zip(
                starts,
                (reshape_by_group(some, planes).view(np.uint8) for some in codes),
            )
        )


def _meetings(
    anchors: pa.Table, candidates: pa.Table, same_label: bool
) -> Iterator[tuple[pa.Table, _Candidates]]:
    """Anchors with the candidates that they have to score, if there are any."""
    if not same_label:
        if anchors.num_rows and candidates.num_rows:
            yield anchors, _Candidates(candidates)
        return
    names = pc.unique(anchors["label"])
    asking, answering = (
        dict(
            positions_by_value(
                pc.index_in(side["label"], names).fill_null(-1).to_numpy()
            )
        )
        for side in (anchors, candidates)
    )
    for label in asking.keys() & answering.keys():
        yield anchors.take(asking[label]), _Candidates(
            candidates.take(answering[label])
        )


def _top_k_per_band(
    anchors: pa.RecordBatch, candidates: _Candidates, same_label: bool, count: int
) -> np.ndarray:
    """The rows of ``_MATCH`` for the best ``count`` candidates in each band."""
    tables = SubsetSums(RaggedArray.of_lists(anchors["numbers"]))
    own_ids = anchors["anchor_id"].to_numpy()
    own_labels = (
        pc.index_in(anchors["label"], candidates.names).fill_null(-1).to_numpy()
    )
    band_ids, lows, highs = _band_matrices(anchors["bands"])

    best = np.empty((4, 0), np.int64)
    for start, codes in candidates.chunks.items():
        scores = tables.scores(codes)
        row, anchor = np.nonzero(scores >= lows.min(axis=1))
        score, row = scores[row, anchor], start + row
        fits = (candidates.labels[row] == own_labels[anchor]) == same_label
        fits &= candidates.ids[row] != own_ids[anchor]
        inside = (lows[anchor] <= score[:, None]) & (score[:, None] <= highs[anchor])
        hit, band = np.nonzero(inside & fits[:, None])
        best = np.hstack([best, [anchor[hit], band, row[hit], score[hit]]])

        lists = best[0] * lows.shape[1] + best[1]
        order = np.lexsort((best[2], -best[3], lists))
        places = np.arange(len(order)) - np.searchsorted(lists[order], lists[order])
        # Later candidates have greater ids, so they enter a full list only with a higher score.
        anchor, band, _, score = best[:, order[places == count - 1]]
        lows[anchor, band] = score + 1
        best = best[:, order[places < count]]
    anchor, band, row, score = best
    return np.stack(
        [own_ids[anchor], band_ids[anchor, band], candidates.ids[row], score]
    )


def _band_matrices(bands: pa.ListArray) -> np.ndarray:
    """Ids, lows and highs by anchor and band, filled up with bands that no score reaches."""
    lengths = bands.value_lengths().to_numpy()
    matrices = np.full((3, len(bands), lengths.max()), _INT64_MAX)
    fields = [field.to_numpy() for field in bands.flatten().flatten()]
    matrices[:, np.arange(lengths.max()) < lengths[:, None]] = fields
    return matrices
