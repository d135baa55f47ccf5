"""Cluster near-duplicate embeddings by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import RaggedArray, slice_by_weight, matrix_to_list_array
from farpoint.llm.joins import filter_by_keys
from farpoint.llm.learning import bounded_sample
from farpoint.llm.tiles import assign_tiles, map_tiles
from farpoint.llm.vectors.bands import Banding, unpack_band_keys, pack_band_keys
from farpoint.llm.vectors.codes import (
    QuantizedVectors,
    encode,
    estimate_cosines,
    standard_errors,
    normalize_vectors,
)
from farpoint.operators.components import connected_components, min_reachable_nodes
from farpoint.operators.salting import salted_lookup, with_group_summary
from farpoint.sources.scratch import materialize

_ENCODE_BATCH_VALUES = 2**18
_ENCODED_SCHEMA = (
    "vec_id long, digest struct<high: long, low: long>, width long, keys array<long>, "
    "bits long, signature array<int>, signs array<long>, factor float, levels array<long>, "
    "step float"
)
_DIGEST_FIELDS = ("high", "low")
_TILE_POSITION_COLUMNS = ("group", "first_block", "second_block", "block", "band", "id")
# Columns shuffled to each of a vector's LSH buckets.
_CODE_COLUMNS = ("bits", "signature", *QuantizedVectors._fields)


@dataclass(frozen=True)
class CosineSettings:
    """Similarity threshold and search settings for near-duplicate embeddings.

    Attributes:
        min_cosine: minimum cosine similarity for two vectors to be linked.
        miss_rate: probability that a pair exactly at the threshold shares no bucket. It drops
            quickly for more similar pairs.
        bucket_rows: target number of unrelated vectors that a vector collides with per bucket. Up
            to this many vectors all share a single bucket, so no pair is missed.
        sample_rows: maximum number of vectors sampled to choose the key length.
        code_deviations: number of standard errors an estimate may fall below the threshold while
            its pair is still verified exactly.
        block_rows: number of vectors per block; a task compares two blocks at a time.
    """

    min_cosine: float = 0.95
    miss_rate: float = 1e-3
    bucket_rows: int = 2_048
    sample_rows: int = 1_024
    code_deviations: float = 5.0
    block_rows: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"min_cosine and miss_rate must lie between 0 and 1: {self}"
            )


def find_similar_vectors(
    embeddings: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Link ``vec_id, embedding`` rows by cosine similarity and group them into connected components.

    Vectors are quantized before the shuffle, and exact duplicates are searched only once. Only the
    codes are shuffled to LSH buckets, where estimates and their confidence bounds prune most pairs.
    The full vectors are re-read for the remaining pairs and verified in double precision, so no
    link is below the threshold. Links are counted and merged within tasks, and never materialized
    as rows.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in the component) and ``kept`` (whether the row has that id).
    A vector that is null, empty or zero, or has a null or non-finite entry, is never linked; nor
    are vectors of different dimensions. A row with a null id is never linked and is kept with a
    null component. Duplicate rows link to each other, but sharing only an id does not create a
    link. Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    vec_id = F.col("vec_id").cast("long")
    input_df = embeddings.select(
        vec_id, "embedding", _digest(F.col("embedding")).alias("digest")
    )
    valid_df = input_df.filter(_is_valid_vector(F.col("embedding")))
    encoded_df = materialize(
        _deduplicate_vectors(_encode_vectors(valid_df, settings)), "codes"
    )

    bucket = F.xxhash64("width", "band", "key").alias("group")
    members = encoded_df.select("*", F.posexplode("keys").alias("band", "key")).select(
        bucket, "id", F.lit(1).alias("weight"), "band", *_CODE_COLUMNS
    )
    tiled_df = assign_tiles(members, settings.block_rows).drop("weight")
    candidates = materialize(
        map_tiles(tiled_df, partial(_screen_tile, settings), _TILE_POSITION_COLUMNS),
        "suspects",
    )

    candidate_embeddings = _fetch_candidate_embeddings(candidates, encoded_df, input_df)
    enriched_df = candidates.join(candidate_embeddings, "id")
    enriched_df = enriched_df.select(
        *_TILE_POSITION_COLUMNS, *_CODE_COLUMNS, "copies", "embedding"
    )
    verified_df = map_tiles(
        enriched_df, partial(_verify_tile, settings), ("id", "root", "links")
    )
    components = _groups(materialize(verified_df, "found"), encoded_df)

    component_id = F.coalesce("component_id", "vec_id")
    return salted_lookup(
        input_df.drop("embedding"), components, "digest", "vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )


def _digest(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null for a row without an id.

    ``xxhash64`` skips null entries, so the vector length is hashed as well.
    """
    hashes = (
        F.xxhash64(F.lit(field), F.size(vector), vector).alias(field)
        for field in _DIGEST_FIELDS
    )
    return F.when(F.col("vec_id").isNotNull(), F.struct(*hashes))


def _deduplicate_vectors(encoded_df: DataFrame) -> DataFrame:
    """Return one row per distinct vector, with its smallest ``vec_id``, ``copies`` and a new ``id``."""
    code = F.any_value(F.struct("width", "keys", *_CODE_COLUMNS)).alias("code")
    return (
        encoded_df.groupBy("digest")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), code)
        .select(
            F.monotonically_increasing_id().alias("id"),
            "digest",
            "vec_id",
            "copies",
            "code.*",
        )
    )


def _fetch_candidate_embeddings(
    candidates: DataFrame, encoded_df: DataFrame, input_df: DataFrame
) -> DataFrame:
    """Return the rows of ``encoded_df`` that are candidates in any tile, with their ``embedding``."""
    candidate_codes = materialize(
        encoded_df.join(candidates.select("id").distinct(), "id", "semi"), "needed"
    )
    join_key = F.struct("vec_id", "digest")
    vectors = filter_by_keys(
        input_df, join_key, candidate_codes.select(join_key), "semi"
    )
    return candidate_codes.join(
        vectors.select("digest", "embedding").dropDuplicates(["digest"]), "digest"
    )


def _groups(verified_df: DataFrame, encoded_df: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for vectors with a duplicate or a link."""
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    linked_df = (
        encoded_df.select("id", "digest", "vec_id", "copies")
        .join(
            verified_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(verified_df.select("id", "root")), "id", "left")
        .select("digest", "vec_id", n_links, F.coalesce("root", "id").alias("root"))
    )
    linked_df = materialize(linked_df.filter("n_links > 0"), "linked")
    components = with_group_summary(
        linked_df, "root", "vec_id", component_id=F.min("vec_id")
    )
    return components.select("digest", "n_links", "component_id")


def _choose_bandings(
    vectors: DataFrame, settings: CosineSettings
) -> dict[int, Banding]:
    """Fit a banding for each dimensionality that has more than ``bucket_rows`` vectors."""
    dim_col = F.size("embedding")
    frequent_dims = (
        vectors.groupBy(dim_col).count().filter(F.col("count") > settings.bucket_rows)
    )
    bandings = {}
    for dim, count in frequent_dims.collect():
        same_dim_df = vectors.filter(dim_col == dim).select("vec_id", "embedding")
        sample = bounded_sample(same_dim_df, "vec_id", settings.sample_rows).toArrow()[
            "embedding"
        ]
        unit_vectors = normalize_vectors(_to_numpy(sample))
        max_collision_rate = settings.bucket_rows / count
        bandings[dim] = Banding.fit(
            unit_vectors, max_collision_rate, settings.min_cosine, settings.miss_rate
        )
    return bandings


def _encode_vectors(vectors: DataFrame, settings: CosineSettings) -> DataFrame:
    """Encode each row as ``vec_id``, ``digest``, ``width``, bucket ``keys`` and ``_CODE_COLUMNS``."""
    bandings = _choose_bandings(vectors, settings)

    def encode_batch(batch: pa.RecordBatch, dim: int) -> pa.RecordBatch:
        unit_vectors = normalize_vectors(_to_numpy(batch["embedding"]))
        banding = bandings.get(dim, Banding())
        keys = banding.keys(unit_vectors, settings.seed)
        bits = np.full(len(batch), banding.bits)
        fields = {
            "keys": keys,
            "bits": bits,
            "signature": pack_band_keys(keys, banding.bits),
        }
        fields |= encode(unit_vectors, settings.seed)._asdict()
        columns = {name: _to_arrow(values) for name, values in fields.items()}
        id_columns = {"vec_id": batch["vec_id"], "digest": batch["digest"]}
        return pa.record_batch(id_columns | {"width": [dim] * len(batch)} | columns)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                same_dim_batch = batch.filter(dims == dim)
                for row_slice in slice_by_weight(
                    np.full(len(same_dim_batch), dim), _ENCODE_BATCH_VALUES
                ):
                    yield encode_batch(same_dim_batch[row_slice], dim)

    return vectors.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _candidate_pairs(
    settings: CosineSettings, tile: pa.RecordBatch, last_block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left and right row indices, and a mask of the pairs that the codes cannot rule out.

    A pair is only a candidate in the first band where it collides, so no link is counted twice.
    """
    is_single_block = tile["first_block"][0] == tile["second_block"][0]
    codes = QuantizedVectors(
        *(_to_numpy(tile[name]) for name in QuantizedVectors._fields)
    )
    left = codes.rows(slice(None if is_single_block else last_block))
    right = codes.rows(slice(last_block, None))
    error_margin = settings.code_deviations * standard_errors(
        left, right, settings.min_cosine
    )
    is_candidate = (
        estimate_cosines(left, right) >= (settings.min_cosine - error_margin)[:, None]
    )
    if is_single_block:
        is_candidate = np.triu(is_candidate, 1)

    left_rows, right_rows = (
        np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
    )
    is_candidate, right_rows = (
        is_candidate[np.ix_(left_rows, right_rows)],
        right_rows + last_block,
    )
    signatures, (band, bits) = _to_numpy(tile["signature"]), (
        tile[n][0] for n in ("band", "bits")
    )
    earlier_keys = (
        unpack_band_keys(signatures[rows], int(band), int(bits)).T
        for rows in (left_rows, right_rows)
    )
    for left_keys, right_keys in zip(*earlier_keys):
        is_candidate &= left_keys[:, None] != right_keys
    return left_rows, right_rows, is_candidate


def _screen_tile(
    settings: CosineSettings, tile: pa.RecordBatch, last_block: int
) -> list:
    """Return the tile position columns of the vectors with a candidate pair to verify in this tile."""
    left_rows, right_rows, is_candidate = _candidate_pairs(settings, tile, last_block)
    rows = np.union1d(
        left_rows[is_candidate.any(axis=1)], right_rows[is_candidate.any(axis=0)]
    )
    return [tile[name].to_numpy()[rows] for name in _TILE_POSITION_COLUMNS]


def _verify_tile(
    settings: CosineSettings, tile: pa.RecordBatch, last_block: int
) -> list:
    """Verify candidate pairs; return each linked vector's id, root id and link count in this tile."""
    left_rows, right_rows, is_candidate = _candidate_pairs(settings, tile, last_block)
    unit_vectors = normalize_vectors(_to_numpy(tile["embedding"]))
    edges = np.nonzero(
        is_candidate
        & (unit_vectors[left_rows] @ unit_vectors[right_rows].T >= settings.min_cosine)
    )
    left_rows = left_rows.astype(np.int32)[edges[0]]
    right_rows = right_rows.astype(np.int32)[edges[1]]

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    num_rows = len(tile)
    link_counts = np.bincount(left_rows, copies[right_rows], num_rows) + np.bincount(
        right_rows, copies[left_rows], num_rows
    )
    roots = ids[min_reachable_nodes(left_rows, right_rows, num_rows)]
    return [
        ids[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0].astype(np.int64),
    ]


def _to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if pa.types.is_list(column.type):
        return RaggedArray.of_lists(column).values.reshape(len(column), -1)
    return column.to_numpy()


def _to_arrow(values: np.ndarray) -> pa.Array:
    return matrix_to_list_array(values) if values.ndim > 1 else pa.array(values)
