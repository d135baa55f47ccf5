"""Detect benchmark contamination in training documents using substitution-tolerant spaced seeds.

A spaced seed hashes the words at the ``#`` positions of a mask and ignores the others, so a
substitution at a ``-`` position still produces a hit (Ma, Tromp and Li, 2002).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import (
    RaggedArray,
    slice_by_weight,
    document_key,
    select_keyed_texts,
    map_text_batches,
    concat_ranges,
    matrix_to_list_array,
    run_starts,
    sanitize_text,
)
from farpoint.llm.joins import filter_by_keys
from farpoint.llm.words import hash_windows, hash_normalized_words
from farpoint.operators.salting import salted_lookup
from farpoint.sources.scratch import materialize, release

_OVERLAP_COLUMNS = (
    "doc_id",
    "text_hash",
    "item_id",
    "start",
    "end",
    "matched",
    "item_words",
)
_BLOOM_FILTER_BITS = 24
_SLOT_BITS = 22
_MAX_VALUES_PER_BATCH = 2**20


def _mask_positions(masks: tuple[str, ...]) -> list[list[int]]:
    return [[i for i, char in enumerate(mask) if char == "#"] for mask in masks]


@dataclass(frozen=True)
class SeedSettings:
    """Matching thresholds and seed masks for overlap detection.

    Attributes:
        window: number of consecutive words a document and an item must share to overlap.
        substitutions: maximum number of those words that may differ. A shorter item must match over
            its full length, with the allowed substitutions scaled to that length and rounded down.
        masks: spaced seed masks, validated to hit every qualifying window so no overlap is missed.
        shard_bytes: maximum size of benchmark text to index and broadcast. A larger benchmark stays
            distributed, and its seeds are matched to the document seeds with a shuffle join.
        telling_words: minimum item length, in words, to flag a document as contaminated. Shorter
            items are likely to occur by chance, but are still detected and reported.
        short_masks: seed masks for items shorter than the window, validated for each such length.
            An item too short to allow any substitution is hashed whole as a single seed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")
    shard_bytes: int = 8 * 2**20
    telling_words: int = 5
    short_masks: tuple[str, ...] = ("##-##",)

    def __post_init__(self) -> None:
        for size in range(self.longest_exact + 1, self.window + 1):
            placements = [
                {start + position for position in positions}
                for positions in _mask_positions(
                    self.masks if size == self.window else self.short_masks
                )
                for start in range(size - positions[-1])
            ]
            for changed in combinations(range(size), self.allowed(size)):
                if not any(placement.isdisjoint(changed) for placement in placements):
                    raise ValueError(
                        f"no mask hits {size} words with substitutions at {changed}"
                    )

    def allowed(self, item_lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of substitutions per window for the given item lengths."""
        return np.minimum(item_lengths, self.window) * self.substitutions // self.window

    @property
    def longest_exact(self) -> int:
        """The longest item length, below the window size, that requires an exact match."""
        return sum(not self.allowed(size) for size in range(1, self.window))

    @property
    def positions(self) -> list[list[int]]:
        """The hashed positions of ``masks``, ``short_masks`` and the exact-match masks, in order."""
        exact_masks = ("#" * size for size in range(1, self.longest_exact + 1))
        return _mask_positions((*self.masks, *self.short_masks, *exact_masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Find all overlaps between ``doc_id, text`` documents and ``item_id, text`` benchmark items.

    A small benchmark is indexed and broadcast, so the corpus is not shuffled. A large one uses a
    salted join on seeds, each carrying hashes of its context words, so no text is shuffled in that
    case either. Each seed hit is verified along its alignment.

    Returns ``doc_id``, ``text_hash``, ``item_id``, the document word range ``[start, end)``, the
    number of ``matched`` words in that range, and the item length ``item_words``. Texts are
    tokenized by ``hash_normalized_words`` and never truncated. An item shorter than the window must
    match in full, apart from its allowed substitutions. Only texts without words, such as null and
    empty ones, can never match; ``find_empty_items`` lists those items. Items are deduplicated by
    text, keeping the smallest id. Null and duplicate ids pass through, empty input returns no rows,
    and extra columns are ignored regardless of name.
    """
    texts = select_keyed_texts(docs)
    items = benchmark.groupBy(sanitize_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "benchmark"
    )
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    search = (
        _find_overlaps_by_broadcast
        if total_bytes <= settings.shard_bytes
        else _find_overlaps_by_join
    )
    return search(texts, items, settings)


def find_empty_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` of each item that has no words and therefore cannot be matched."""

    def select_empty_ids(batch: pa.RecordBatch) -> list:
        return [
            batch["item_id"].filter(hash_normalized_words(batch["text"]).lengths == 0)
        ]

    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text())
    return map_text_batches(items, select_empty_ids, "item_id long")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Summarize the ``find_overlaps`` results for every row of ``docs``.

    Returns ``doc_id``, ``contaminated``, ``n_overlaps``, and the ``matched_words`` and ``item_id``
    of the longest overlap. Ties go to the smallest item id, which is null if there is no overlap.
    Overlaps with items shorter than ``telling_words`` count only in ``n_generic_overlaps``.
    """
    is_significant = F.col("item_words") >= settings.telling_words
    longest = F.min(
        F.when(is_significant, F.struct(-F.col("matched"), "item_id", "matched"))
    )
    summaries = (
        find_overlaps(docs, benchmark, settings)
        .distinct()
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.count_if(is_significant).alias("n_overlaps"),
            longest.matched.alias("matched_words"),
            longest.item_id.alias("item_id"),
            F.count_if(~is_significant).alias("n_generic_overlaps"),
        )
    )
    joined = docs.select(document_key().alias("key")).join(summaries, "key", "left")
    report = joined.fillna(0, ["n_overlaps", "matched_words", "n_generic_overlaps"])
    contaminated = (F.col("n_overlaps") > 0).alias("contaminated")
    return report.select("key.doc_id", contaminated, *summaries.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` flags, leaving the rest unchanged."""
    overlaps = find_overlaps(docs, benchmark, settings)
    significant_overlaps = overlaps.filter(
        F.col("item_words") >= settings.telling_words
    )
    keys = significant_overlaps.select(F.struct("doc_id", "text_hash"))
    return filter_by_keys(docs, document_key(), keys.distinct(), "anti")


def _find_overlaps_by_broadcast(
    texts: DataFrame, items: DataFrame, settings: SeedSettings
) -> DataFrame:
    """Find and materialize overlaps with a benchmark small enough to broadcast."""
    index = _SeedIndex.build(items.toArrow(), settings)
    broadcast_index = texts.sparkSession.sparkContext.broadcast(vars(index))

    def search(batch: pa.RecordBatch) -> list:
        index = _SeedIndex(**broadcast_index.value)
        rows, items, *match_stats = index.overlaps(
            hash_normalized_words(batch["text"]), settings
        )
        keys = batch["doc_id"].take(rows), batch["text_hash"].take(rows)
        return [
            *keys,
            index.item_ids.take(items),
            *match_stats,
            np.diff(index.offsets)[items],
        ]

    overlaps = materialize(
        map_text_batches(texts, search, _long_columns_ddl(_OVERLAP_COLUMNS)), "overlaps"
    )
    broadcast_index.destroy()
    return overlaps


def _find_overlaps_by_join(
    texts: DataFrame, items: DataFrame, settings: SeedSettings
) -> DataFrame:
    """Find and materialize overlaps with a benchmark of any size, using a salted join on seeds.

    Every qualifying window contains a seed, so the windows around the hits cover the full overlap.
    Hits are verified right after the join, and only bitmaps of their matched positions are shuffled.
    """
    alignment_cols = [
        "row",
        "item",
        "shift",
        "doc_id",
        "text_hash",
        "item_id",
        "item_words",
    ]
    match_cols = ["block", "bits", "start", "end"]

    def verify_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit_indices, *columns = _compute_match_bitmaps(batch, settings)
            keys = batch.select(alignment_cols).take(hit_indices).columns
            yield pa.record_batch([*keys, *columns], alignment_cols + match_cols)

    doc_seeds, item_seeds = _materialize_seeds(texts, items, settings)
    hits = salted_lookup(doc_seeds, item_seeds, "seed", "row").dropna(subset="item")
    hits = hits.withColumn("shift", F.col("doc_at") - F.col("item_at"))
    span_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    overlaps = materialize(
        hits.select(*alignment_cols, "doc_at", "doc_around", "item_around")
        .mapInArrow(verify_hits, _long_columns_ddl(alignment_cols + match_cols))
        .groupBy(*alignment_cols, "block")
        .agg(F.bit_or("bits").alias("bits"), *span_aggs)
        .groupBy(*alignment_cols)
        .agg(F.sum(F.bit_count("bits")).alias("matched"), *span_aggs)
        .select(*_OVERLAP_COLUMNS),
        "overlaps",
    )
    release(doc_seeds)
    release(item_seeds)
    return overlaps


def _materialize_seeds(
    texts: DataFrame, items: DataFrame, settings: SeedSettings
) -> tuple[DataFrame, DataFrame]:
    """Materialize the document and item seeds, each with its position and context word hashes.

    A fixed-size Bloom filter drops most of the document seeds that occur in no item.
    """

    def build_seed_columns(
        words: RaggedArray, seeds: np.ndarray, starts: np.ndarray
    ) -> list:
        rows = words.owners[starts]
        context = matrix_to_list_array(
            _hash_context_words(words, starts, settings.window - 1)
        )
        return [rows, seeds.view(np.int64), starts - words.offsets[rows], context]

    def extract_item_seeds(batch: pa.RecordBatch) -> list:
        words = hash_normalized_words(batch["text"])
        seeds, starts, mask_ids = _compute_item_seeds(words, settings)
        rows, *columns = build_seed_columns(words, seeds, starts)
        keys = batch.select(["item", "item_id"]).take(rows).columns
        return [
            *keys,
            words.lengths[rows],
            *columns,
            mask_ids,
            *_bloom_filter_bits(seeds),
        ]

    schema = _long_columns_ddl(["item", "item_id", "item_words", "seed", "item_at"])
    schema += ", item_around array<int>, mask short, slot int, bits long"
    item_seeds = materialize(
        map_text_batches(items, extract_item_seeds, schema), "seeds"
    )
    used_masks = [
        settings.positions[mask_id]
        for (mask_id,) in item_seeds.select("mask").distinct().collect()
    ]
    slot_bits = item_seeds.groupBy("slot").agg(F.bit_or("bits")).toArrow()
    bloom = np.zeros(2**_SLOT_BITS, np.int64)
    bloom[slot_bits[0].to_numpy()] = slot_bits[1].to_numpy()
    broadcast_bloom = texts.sparkSession.sparkContext.broadcast(bloom)

    def extract_doc_seeds(batch: pa.RecordBatch) -> list:
        words = hash_normalized_words(batch["text"])
        candidates = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for positions in used_masks:
            seeds, starts = _compute_seeds(words, positions)
            slots, bits = _bloom_filter_bits(seeds)
            in_bloom = (broadcast_bloom.value[slots] & bits) == bits
            candidates.append((seeds[in_bloom], starts[in_bloom]))
        rows, *columns = build_seed_columns(
            words, *map(np.concatenate, zip(*candidates))
        )
        return [
            *batch.select(["row", "doc_id", "text_hash"]).take(rows).columns,
            *columns,
        ]

    indexed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    schema = (
        _long_columns_ddl(["row", "doc_id", "text_hash", "seed", "doc_at"])
        + ", doc_around array<int>"
    )
    doc_seeds = materialize(
        map_text_batches(indexed_texts, extract_doc_seeds, schema), "seeds"
    )
    broadcast_bloom.destroy()
    return doc_seeds, item_seeds


def _long_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _hash_context_words(
    words: RaggedArray, starts: np.ndarray, radius: int
) -> np.ndarray:
    """Return odd 32-bit hashes of the words within ``radius`` of each start, or 0 outside the text."""
    rows = words.owners[starts, None]
    indices = starts[:, None] + np.arange(-radius, radius + 1)
    in_bounds = (words.offsets[rows] <= indices) & (indices < words.offsets[rows + 1])
    return (words.values.astype(np.int32) | 1).take(indices, mode="clip") * in_bounds


def _compute_match_bitmaps(
    hits: pa.RecordBatch, settings: SeedSettings
) -> list[np.ndarray]:
    """Compute the bitmap and span of matched words for each hit and 64-word document block."""
    doc_context, item_context = (
        RaggedArray.of_lists(hits[name]).values.reshape(len(hits), -1)
        for name in ("doc_around", "item_around")
    )
    is_equal = doc_context == item_context
    window_sizes = np.minimum(hits["item_words"].to_numpy(), settings.window)
    penalties = np.where(
        (doc_context == 0) | (item_context == 0), settings.window, ~is_equal
    )
    cum_penalties = np.pad(penalties.cumsum(axis=1), [(0, 0), (1, 0)])
    starts = np.arange(settings.window)
    offsets = np.arange(doc_context.shape[1])
    ends = starts + window_sizes[:, None]
    window_penalties = (
        np.take_along_axis(cum_penalties, ends, axis=1) - cum_penalties[:, starts]
    )
    max_ends = np.maximum.accumulate(
        ends * (window_penalties <= settings.allowed(window_sizes)[:, None]), axis=1
    )
    hit_idx, offset = np.nonzero(
        is_equal & (max_ends.take(offsets, axis=1, mode="clip") > offsets)
    )

    doc_pos = hits["doc_at"].to_numpy()[hit_idx] + offset - (settings.window - 1)
    runs = np.union1d(run_starts(hit_idx), run_starts(doc_pos >> 6))
    bits = np.bitwise_or.reduceat(1 << (doc_pos & 63), runs)
    last_pos = np.maximum.reduceat(doc_pos, runs)
    return [hit_idx[runs], doc_pos[runs] >> 6, bits, doc_pos[runs], last_pos + 1]


def _bloom_filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter slot and the bitmask (up to three bits) that it sets."""
    first, second, third = (
        np.uint64(1) << ((seeds >> shift) & 63) for shift in (24, 30, 36)
    )
    return (seeds >> (64 - _SLOT_BITS)).astype(np.int32), (first | second | third).view(
        np.int64
    )


def _compute_seeds(
    words: RaggedArray, positions: list[int], selected: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one mask's seeds for the ``selected`` texts, with their start indices in ``words``."""
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - positions[-1], 0) * selected
    )
    return hash_windows(words.values, positions)[starts], starts


def _compute_item_seeds(words: RaggedArray, settings: SeedSettings) -> list[np.ndarray]:
    """Compute seeds, start indices and mask ids, choosing the masks by item length."""
    is_long = words.lengths >= settings.window
    exact_sizes = range(1, settings.longest_exact + 1)
    is_short = ~is_long & (words.lengths > settings.longest_exact)
    item_filters = [is_long] * len(settings.masks) + [is_short] * len(
        settings.short_masks
    )
    item_filters += [words.lengths == size for size in exact_sizes]
    entries = []
    for mask_id, (positions, selected) in enumerate(
        zip(settings.positions, item_filters)
    ):
        seeds, starts = _compute_seeds(words, positions, selected)
        entries.append((seeds, starts, np.full(len(seeds), mask_id, np.int16)))
    return [np.concatenate(column) for column in zip(*entries)]


@dataclass(frozen=True)
class _SeedIndex:
    """Sorted index from seed to benchmark item and position, plus the items' word hashes."""

    item_ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_positions: np.ndarray
    is_seed_prefix: np.ndarray
    used_masks: list[list[int]]

    @classmethod
    def build(cls, items: pa.Table, settings: SeedSettings) -> _SeedIndex:
        words = hash_normalized_words(items["text"].combine_chunks())
        seeds, starts, mask_ids = _compute_item_seeds(words, settings)
        used_masks = [settings.positions[mask_id] for mask_id in np.unique(mask_ids)]
        order = np.argsort(seeds)
        seeds, starts = seeds[order], starts[order]
        seed_items = words.owners[starts]
        is_prefix = np.zeros(2**_BLOOM_FILTER_BITS, bool)
        is_prefix[seeds >> (64 - _BLOOM_FILTER_BITS)] = True
        ids = items["item_id"].combine_chunks()
        return cls(
            ids,
            *words,
            seeds,
            seed_items,
            starts - words.offsets[seed_items],
            is_prefix,
            used_masks,
        )

    def overlaps(self, words: RaggedArray, settings: SeedSettings) -> np.ndarray:
        """Return overlaps as a 5 x N array of text index, item index, start, end and match count."""
        alignments = np.empty((3, 0), np.int64)
        for hits in self._hits(words):
            alignments = np.unique(np.hstack([alignments, hits]), axis=1)
        return _verify_in_batches(
            words, RaggedArray(self.words, self.offsets), alignments, settings
        )

    def _hits(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of seed hits: text index, item index and the item's offset in ``words``."""
        for positions in self.used_masks:
            seeds = hash_windows(words.values, positions)
            prefixes = (seeds >> (64 - _BLOOM_FILTER_BITS)).view(np.int64)
            starts = np.flatnonzero(self.is_seed_prefix[prefixes])
            left = np.searchsorted(self.seeds, seeds[starts], "left")
            counts = np.searchsorted(self.seeds, seeds[starts], "right") - left
            for chunk in slice_by_weight(counts, _MAX_VALUES_PER_BATCH):
                entries = concat_ranges(left[chunk], counts[chunk])
                hit_pos = starts[chunk].repeat(counts[chunk])
                texts = np.searchsorted(words.offsets, hit_pos, "right") - 1
                yield np.stack(
                    [
                        texts,
                        self.seed_items[entries],
                        hit_pos - self.seed_positions[entries],
                    ]
                )


def _verify_in_batches(
    words: RaggedArray,
    item_words: RaggedArray,
    alignments: np.ndarray,
    settings: SeedSettings,
) -> np.ndarray:
    chunks = slice_by_weight(item_words.lengths[alignments[1]], _MAX_VALUES_PER_BATCH)
    verified = (
        _verify_alignments(words, item_words, *alignments[:, chunk], settings)
        for chunk in chunks
    )
    return np.hstack([np.empty((5, 0), np.int64), *verified])


def _verify_alignments(
    words: RaggedArray,
    item_words: RaggedArray,
    texts: np.ndarray,
    items: np.ndarray,
    shifts: np.ndarray,
    settings: SeedSettings,
) -> np.ndarray:
    """Align each item with its text and return the span and count of matches in qualifying windows."""
    item_lengths = item_words.lengths[items]
    aligned_starts = np.maximum(shifts, words.offsets[texts])
    aligned_lengths = (
        np.minimum(shifts + item_lengths, words.offsets[texts + 1]) - aligned_starts
    )
    aligned = RaggedArray.of_lengths(
        concat_ranges(aligned_starts, aligned_lengths), aligned_lengths
    )
    doc_pos = aligned.values
    alignment_ids = aligned.owners
    item_pos = doc_pos + (item_words.offsets[items] - shifts)[alignment_ids]
    is_equal = words.values[doc_pos] == item_words.values[item_pos]

    starts = np.arange(len(doc_pos))
    ends = starts + np.minimum(item_lengths, settings.window)[alignment_ids]
    in_bounds = ends <= aligned.offsets[alignment_ids + 1]
    starts, ends = starts[in_bounds], ends[in_bounds]
    max_mismatches = settings.allowed(item_lengths)
    cum_mismatches = np.concatenate([[0], np.cumsum(~is_equal)])
    qualifies = (
        cum_mismatches[ends] - cum_mismatches[starts]
        <= max_mismatches[alignment_ids[starts]]
    )
    window_ends = np.zeros(len(doc_pos), np.int64)
    window_ends[starts[qualifies]] = ends[qualifies]
    matched = np.flatnonzero(
        is_equal & (np.maximum.accumulate(window_ends) > np.arange(len(doc_pos)))
    )

    runs = run_starts(alignment_ids[matched])
    counts = np.diff(runs, append=len(matched))
    verified_ids = alignment_ids[matched[runs]]
    text_offsets = words.offsets[texts[verified_ids]]
    span = (
        doc_pos[matched[runs]] - text_offsets,
        doc_pos[matched[runs + counts - 1]] + 1 - text_offsets,
    )
    return np.stack([texts[verified_ids], items[verified_ids], *span, counts])
