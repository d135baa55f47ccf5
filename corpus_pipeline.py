"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.

Every stage handles very long texts without truncation, returns empty output for empty input, and
accepts extra columns of any name: the first four pass them through, and the last ignores them.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.batches import small_batches
from farpoint.llm.decontamination import drop_contaminated
from farpoint.llm.language import filter_by_language, train_profiles
from farpoint.llm.near_duplicates import drop_near_duplicates
from farpoint.llm.packing import pack_documents
from farpoint.llm.secret_scan import redact_secrets
from farpoint.sources.scratch import materialize_job, release
from farpoint.sources.tables import read_table, repartition_small_scan


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile trained on the ``lang`` column's labels.

    Drops texts that are null, empty, contain no letters or match no profile. A null ``lang`` does
    not exclude a document, and duplicate rows are kept or dropped together. If no document is
    labelled, no profile can be trained, so all texts with letters are kept and a warning is logged.
    """
    with small_batches(spark):
        return filter_by_language(docs, train_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Keeps one row per cluster, with the smallest id. Documents with no words or no id are not
    clustered and are always kept.
    """
    with small_batches(spark):
        return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table; null and empty texts never match."""
    with small_batches(spark):
        return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping every row.

    A null text stays null and keeps its original ``n_chars``.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return redact_secrets(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into segments of 1,024-token sequences; a null text yields only EOS."""
    with small_batches(spark):
        return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    current_df = documents_df = repartition_small_scan(
        read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES:
        result_df = materialize_job(
            spark, partial(stage, spark, current_df, sf_dir), name
        )
        if current_df is not documents_df:
            release(current_df)
        current_df = result_df
    return current_df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
