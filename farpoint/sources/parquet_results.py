"""Parquet result storage, with the same rows, columns and metadata as CSV but far more compact."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.sources.csv_files import read_notes, replacing_result, result_paths
from farpoint.sources.folders import writer_with_success_marker


def write_parquet_result(
    result: DataFrame, folder: str, notes: Mapping[str, object]
) -> None:
    """Write a classified result with ``distances``, using the commit protocol of ``write_result``."""
    values_col = F.col("features").alias("values")
    output_df = result.select("id", "ia", "distances", values_col, "classification")
    with replacing_result(
        result.sparkSession, folder, {**notes, "format": "parquet"}
    ) as staging_dir:
        writer_with_success_marker(output_df).parquet(staging_dir)


def is_parquet_result(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a result written by ``write_parquet_result``."""
    return read_notes(spark, folder).get("format") == "parquet"


def read_parquet_result(
    spark: SparkSession, folder: str, id_type: str = "string"
) -> DataFrame:
    """Read a Parquet result, casting ``id`` and renaming ``values`` to ``features``."""
    df = spark.read.parquet(*result_paths(spark, folder))
    return df.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed(
        "values", "features"
    )
