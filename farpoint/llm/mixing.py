"""Sample corpus sources to match target weights, with exact word counts.

Each source's documents are ordered pseudo-randomly by a seeded hash. The source's word budget is
filled with as many full epochs as fit, followed by a prefix of that order. Prefix sums of the word
counts identify the documents before the cutoff and where to truncate the one that spans it. Only
word counts are sorted, never the text, and any number of sources is supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import document_key, select_keyed_texts, sanitize_text
from farpoint.llm.prefix_sums import with_prefix_sums
from farpoint.operators.salting import salted_lookup
from farpoint.operators.skew import lookup_join
from farpoint.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a data mix.

    Attributes:
        share: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of times a document is sampled. Any budget a source cannot fill
            within this cap is redistributed to the others by weight; if all are capped, the mix
            is smaller than requested.
        seed: Random seed for the document order.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.share < math.inf or self.max_epochs < 1:
            raise ValueError(f"need a finite share >= 0 and at least one epoch: {self}")


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute ``taken``, the number of words sampled from each row of ``docs`` across all epochs.

    The other output columns are ``doc_id``, ``text_hash``, ``source``, ``size`` (the row's word
    count), ``before`` (the words preceding it in its source's order), and the source's
    ``source_size`` and ``target``. Each source contributes exactly its target, rounded to a whole
    word.

    Null or empty texts have size 0, and very long texts are counted in full. A null source is
    treated as a regular source. Duplicate rows and rows with null or duplicate IDs are all counted,
    and the result is independent of row order and partitioning. Empty input returns no rows. Extra
    columns are ignored, regardless of their names.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and ``text`` columns.
        weights: DataFrame with ``source`` and ``weight`` columns. Weights need not be normalized
            and are summed per source. A source without a positive, finite weight is not sampled.
        settings: Sampling settings.
    """
    word_count = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = select_keyed_texts(docs, F.col("source")).select(
        "doc_id", "text_hash", "source", word_count
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))

    with_sort_key = doc_sizes.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash")
    )
    with_offsets = with_prefix_sums(
        with_sort_key, ["source"], ["draw", "doc_id", "text_hash"], before="size"
    )
    with_offsets = lookup_join(
        with_offsets,
        compute_source_targets(source_sizes, weights, settings),
        ["source"],
        "draw",
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        "size", F.greatest(budget % epoch_size - F.col("before"), F.lit(0))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return with_offsets.withColumn("taken", sampled_words).drop("draw")


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix: ``doc_id``, ``source``, zero-based ``epoch``, ``text`` and ``n_words``.

    Each document has one row per epoch it is sampled in; documents with no words are dropped. For
    each source, the text that spans the cutoff is truncated after its last sampled word. Sort by
    ``shuffle_key`` to interleave sources and epochs. See ``plan_mix`` for arguments and edge cases.
    """
    plan = plan_mix(docs, weights, settings).filter("taken > 0")
    plan = plan.withColumn("key", F.struct("doc_id", "text_hash"))
    texts = docs.select(document_key().alias("key"), sanitize_text()).dropDuplicates(
        ["key"]
    )
    size, epoch = F.col("size"), F.col("epoch")
    last_epoch = F.call_function("div", F.col("taken") - 1, size).cast("int")
    n_words = F.least(size, F.col("taken") - epoch * size)
    return (
        salted_lookup(plan, texts, "key", "before")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .select(
            "doc_id",
            "source",
            "epoch",
            F.when(n_words < size, _truncate_to_words(n_words))
            .otherwise(F.col("text"))
            .alias("text"),
            n_words.alias("n_words"),
            F.xxhash64(F.lit(settings.seed), "source", "before", "epoch").alias(
                "shuffle_key"
            ),
        )
    )


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Sources whose allocation exceeds the epoch limit are capped, and the remaining budget is
    redistributed until no more sources hit the cap. Each iteration runs one aggregation over the
    sources.
    """
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < math.inf)).select(
        "source", weight
    )
    by_source = source_sizes.unionByName(
        valid_weights, allowMissingColumns=True
    ).groupBy("source")
    source_stats = by_source.agg(
        *(F.sum(name).alias(name) for name in ("source_size", "weight"))
    )
    source_stats = materialize(
        source_stats.dropna(subset="source_size").fillna(0, ["weight"]), "sources"
    )

    cap = F.col("source_size") * settings.max_epochs
    is_capped, prev_n_capped = F.lit(False), -1
    while True:
        remaining_budget, uncapped_weight, n_capped = source_stats.agg(
            F.sum("source_size") * settings.share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        allocation = (
            weight * remaining_budget / uncapped_weight
            if uncapped_weight
            else F.lit(0.0)
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.when(is_capped, cap).otherwise(F.least(allocation, cap))
            return source_stats.select("source", "source_size", target.alias("target"))
        is_capped = allocation > cap
        prev_n_capped = n_capped


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("one", F.lit(1)), "sources"
    )
    indexed_sources = with_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], number="one"
    )
    weight = F.get(
        F.lit(list(weight_cycle)), (F.col("number") % len(weight_cycle)).cast("int")
    )
    return indexed_sources.select("source", weight.alias("weight"))


def _truncate_to_words(n_words: Column) -> Column:
    return F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, n_words.cast("int")), ""
    )
