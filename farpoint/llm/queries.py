"""Queries that run the corpus operators on full tables, given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import language, packing, secret_scan
from farpoint.llm.batches import small_batches
from farpoint.llm.decontamination import contamination_report
from farpoint.llm.license_scan import scan_licenses
from farpoint.llm.mixing import assign_round_robin_weights, plan_mix
from farpoint.llm.near_duplicates import find_near_duplicates
from farpoint.llm.odd_sketch import MinHashSettings
from farpoint.llm.pii.examples import generate_examples
from farpoint.llm.pii.formats import KINDS
from farpoint.llm.pii.scan import scan_personal_data
from farpoint.llm.pii.tagger import train_tagger
from farpoint.llm.scoring.neural import score_documents, tokenize_corpus, train_model
from farpoint.llm.scoring.unigram import score_by_word_counts
from farpoint.llm.spans import count_spans_by_kind, format_spans
from farpoint.llm.vectors.duplicates import find_similar_vectors
from farpoint.llm.web.examples import synthesize_labelled_pages
from farpoint.llm.web.extraction import extract_main_text, train_classifier
from farpoint.sources.tables import read_table, repartition_small_scan


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    with small_batches(spark):
        return find_near_duplicates(
            _read_documents(spark, sf_dir), MinHashSettings(min_percent=85)
        )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, and the item with the longest match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    with small_batches(spark):
        return contamination_report(_read_documents(spark, sf_dir), benchmark)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-format matches, plus all spans."""
    findings_df = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    known_format_spans = F.filter(
        "spans", lambda span: span.kind.isin(*secret_scan.FORMAT_KINDS)
    )
    return _build_span_report(findings_df, known_format_spans, secret_scan.FORMAT_KINDS)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the strict spans, plus all spans."""
    tagger = train_tagger(generate_examples(read_table(spark, sf_dir, "documents")))
    findings_df = scan_personal_data(_read_documents(spark, sf_dir), tagger)
    return _build_span_report(findings_df, F.col("strict"), KINDS)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    with small_batches(spark):
        pieces_df = packing.pack_documents(_read_documents(spark, sf_dir))
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with unigram and attention models, holding out 10% from training."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = _is_held_out(folds=10)
    with small_batches(spark):
        corpus = tokenize_corpus(docs, ~is_held_out)
        neural_scores_df = score_documents(corpus, train_model(corpus))
        unigram_scores_df = score_by_word_counts(docs, ~is_held_out)
    join_key = F.struct("doc_id", "text_hash").alias("key")
    deduped_scores_df = neural_scores_df.groupBy(join_key).agg(
        *(F.max(name).alias(name) for name in ("score", "n_subwords"))
    )
    joined_df = unigram_scores_df.select("*", join_key).join(deduped_scores_df, "key")
    unigram_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    return joined_df.select(
        "doc_id", is_held_out.alias("held_out"), *unigram_cols, "score", "n_subwords"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(
        repartition_small_scan(pages),
        train_classifier(synthesize_labelled_pages(pages)),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.95 and return the resulting groups."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"))


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, with the position and text of every notice."""
    return scan_licenses(_read_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from profile training."""
    docs = _read_documents(spark, sf_dir)
    is_held_out = _is_held_out(folds=5)
    predictions_df = language.identify_languages(
        docs, language.train_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the word counts for a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, sf_dir, "documents")
    plan_df = plan_mix(
        repartition_small_scan(docs), assign_round_robin_weights(docs, (5, 2, 1))
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def _build_span_report(
    findings_df: DataFrame, strict_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``strict_spans``, plus all ``spans`` as a string."""
    return findings_df.select(
        "doc_id",
        *(count_spans_by_kind(strict_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
