"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import (
    RaggedArray,
    map_text_batches,
    matrix_to_list_array,
    run_starts,
    sanitize_text,
)
from farpoint.llm.joins import filter_by_keys
from farpoint.llm.odd_sketch import (
    MinHashSettings,
    band_keys,
    estimate_similarity,
    minhash_samples,
    odd_sketches,
    shingle_sets,
)
from farpoint.llm.tiles import spanning_links
from farpoint.operators.components import connected_components
from farpoint.operators.salting import salted_lookup, with_group_summary
from farpoint.sources.scratch import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows whose word shingle sets are similar, directly or transitively.

    1. Compute all signatures in one pass. Deduplicate identical shingle sets, keeping the lowest ID.
    2. Compare the odd sketches of documents that share a band key. Merge pairs that may meet the
       threshold into candidate groups.
    3. Re-read only the candidates' texts and verify the links against the full shingle sets.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest ID
    in the cluster) and ``kept`` (whether the row has that ID). Text is split on ASCII whitespace
    and A to Z are lowercased; a text shorter than a shingle counts as one shingle. Texts that are
    null or have no words are never linked. Neither are rows with a null ID, which are kept with a
    null component. Duplicate rows get the same result. Very long texts are processed in full, empty
    input returns no rows, and extra columns are ignored, regardless of their names.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    signatures = materialize(
        map_text_batches(
            texts, partial(_compute_signatures, settings), _SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    unique_signatures = materialize(
        signatures.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("digest", "n_shingles", "bands", "sketch")
        .agg(F.min("doc_id").alias("id")),
        "sets",
    )
    candidate_groups = _build_candidate_groups(
        _build_lsh_buckets(unique_signatures, texts, settings),
        unique_signatures,
        settings,
    )
    links = _verify_candidate_links(candidate_groups, texts, settings)
    with_roots = unique_signatures.join(connected_components(links), "id", "left")
    components = with_roots.select("digest", F.coalesce("root", "id").alias("root"))

    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return salted_lookup(doc_digests, components, "digest", "doc_id").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the lowest-ID row of each ``find_near_duplicates`` cluster, preserving all columns.

    If several rows share that ID, only the first in text order is kept. All rows with a null ID
    are kept.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, settings)
        .filter("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("not kept or rows > 1"),
        "verdicts",
    )
    unique_docs = filter_by_keys(
        docs, F.col("doc_id"), duplicate_ids.select("doc_id"), "anti"
    )
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, F.col("doc_id"), repeated_ids, "semi")
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_signatures(settings: MinHashSettings, batch: pa.RecordBatch) -> list:
    shingles = shingle_sets(batch["text"], settings.shingle_words)
    samples = minhash_samples(shingles, settings.samples)
    return [
        batch["doc_id"],
        shingles.lengths,
        [xxhash.xxh3_128_digest(shingles.row(row)) for row in range(len(batch))],
        matrix_to_list_array(band_keys(samples, *settings.banding)),
        matrix_to_list_array(odd_sketches(samples, settings.sketch_bits)),
    ]


def _build_lsh_buckets(
    signatures: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``group``, ``id`` and ``size`` for the members of LSH buckets with multiple documents.

    Shared boilerplate creates oversized buckets of otherwise dissimilar documents. Members that
    cannot match anything are pruned from those buckets to avoid comparing them with all the others.
    """
    band_collisions = with_group_summary(
        signatures.select("id", F.explode("bands").alias("band")),
        "band",
        "id",
        having=F.col("size") > 1,
        size=F.count("*"),
        # Key each bucket by a hash of its members, so buckets with the same members deduplicate.
        group=F.bit_xor(F.xxhash64("id")),
    )
    buckets = materialize(
        band_collisions.select("group", "id", "size").distinct(), "buckets"
    )
    is_oversized = F.col("size") > settings.block_documents
    oversized_buckets = buckets.filter(is_oversized)
    if oversized_buckets.isEmpty():
        return buckets
    unmatchable_ids = _find_unmatchable_ids(
        _get_member_texts(oversized_buckets, texts), signatures, settings
    )
    pruned_buckets = oversized_buckets.join(unmatchable_ids, "id", "anti")
    return materialize(
        buckets.filter(~is_oversized).unionByName(pruned_buckets), "buckets"
    )


def _find_unmatchable_ids(
    texts: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return IDs with too many unique shingles to match any other document in ``texts``."""

    def compute_shingle_id_ranges(batch: pa.RecordBatch) -> list[np.ndarray]:
        shingles = shingle_sets(batch["text"], settings.shingle_words)
        order = np.argsort(shingles.values)
        ids = batch["id"].to_numpy()[shingles.owners[order]]
        group_starts = run_starts(shingles.values[order])
        min_max_ids = np.minimum.reduceat(ids, group_starts), np.maximum.reduceat(
            ids, group_starts
        )
        return [shingles.values[order[group_starts]].view(np.int64), *min_max_ids]

    return (
        map_text_batches(
            texts, compute_shingle_id_ranges, "shingle long, id long, last long"
        )
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.max("last").alias("last"))
        .filter("id = last")
        .groupBy("id")
        .agg(F.count("*").alias("unique"))
        .join(signatures, "id")
        .filter(
            100 * F.col("unique") > (100 - settings.min_percent) * F.col("n_shingles")
        )
        .select("id")
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    ids = members.select("id").distinct()
    return filter_by_keys(texts.toDF("id", "text"), F.col("id"), ids, "semi")


def _build_candidate_groups(
    buckets: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Group documents connected by bands and sketches, ranking members by total bucket size.

    The original of many edited copies shares the most bands, so it ranks first in its group.
    """
    ranks = buckets.groupBy("id").agg(F.sum("size").alias("rank"))
    candidates = materialize(
        ranks.join(signatures.select("id", "n_shingles", "sketch"), "id"), "ranked"
    )

    members = buckets.select(
        "group", "id", F.lit(1).alias("weight"), F.lit(0).alias("rank")
    )
    sketches = candidates.select("id", "n_shingles", "sketch")
    make_predicate = partial(_make_sketch_predicate, settings)
    components = connected_components(
        spanning_links(members, sketches, make_predicate, settings.block_documents)
    )

    with_roots = components.union(components.select("root", "root").distinct()).toDF(
        "id", "group"
    )
    min_weight = max(1, settings.block_shingles // settings.block_documents)
    weight = F.greatest("n_shingles", F.lit(min_weight)).alias("weight")
    return with_roots.join(candidates, "id").select("group", "id", weight, "rank")


def _verify_candidate_links(
    members: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    members = materialize(members, "neighbourhoods")
    member_texts = materialize(_get_member_texts(members, texts).distinct(), "texts")
    return spanning_links(
        members,
        member_texts,
        partial(_make_exact_predicate, settings),
        settings.block_shingles,
    )


def _make_sketch_predicate(settings: MinHashSettings, tile: pa.RecordBatch) -> Callable:
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    sizes = tile["n_shingles"].to_numpy()
    min_estimate = settings.least_estimate

    def is_candidate(row: int, other_rows: np.ndarray) -> np.ndarray:
        estimates = estimate_similarity(
            sketches[row], sketches[other_rows], settings.samples
        )
        max_overlap = np.minimum(sizes[row], sizes[other_rows])
        passes_size_filter = _meets_jaccard_threshold(
            settings, max_overlap, sizes[row], sizes[other_rows]
        )
        return passes_size_filter & (estimates >= min_estimate)

    return is_candidate


def _make_exact_predicate(settings: MinHashSettings, tile: pa.RecordBatch) -> Callable:
    hashes = shingle_sets(tile["text"], settings.shingle_words)
    encoded = pa.array(hashes.values).dictionary_encode()
    shingle_ids = RaggedArray(encoded.indices.to_numpy(), hashes.offsets)
    sizes = hashes.lengths
    membership_mask = np.zeros(len(encoded.dictionary), bool)

    def is_near_duplicate(row: int, other_rows: np.ndarray) -> np.ndarray:
        start_row = other_rows[0]
        end_row = other_rows[-1] + 1
        offsets = shingle_ids.offsets[start_row : end_row + 1]
        membership_mask[shingle_ids.row(row)] = True
        is_shared = membership_mask.take(shingle_ids.values[offsets[0] : offsets[-1]])
        membership_mask[shingle_ids.row(row)] = False
        overlap = np.add.reduceat(is_shared, offsets[:-1] - offsets[0], dtype=np.int32)[
            other_rows - start_row
        ]
        return _meets_jaccard_threshold(
            settings, overlap.astype(np.int64), sizes[row], sizes[other_rows]
        )

    return is_near_duplicate


def _meets_jaccard_threshold(
    settings: MinHashSettings, overlap: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    return 100 * overlap >= settings.min_percent * (size + other_sizes - overlap)
