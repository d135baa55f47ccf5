"""Reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.limits import Limits


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if ``paths`` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)


def write_with_metrics(table: DataFrame, path: str, **aggregates: Column) -> dict:
    """Write a new Parquet table and return its observed row count (``rows``) and aggregates."""
    observation = Observation()
    metric_exprs = {"rows": F.count("*"), **aggregates}
    table.observe(
        observation, *(metric_exprs[name].alias(name) for name in metric_exprs)
    ).write.parquet(path)
    return observation.get


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan of very few files across all cores before expensive per-row work.

    Such files often have a single row group, which only one task can read. Any other scan is
    returned unchanged.
    """
    cores = Limits.of(df).cores
    if df.rdd.getNumPartitions() > cores or len(df.inputFiles()) >= cores // 2:
        return df
    # Avoid the sort that ``repartition`` does first; a file's row order is already deterministic.
    return df.repartitionById(
        cores, (F.monotonically_increasing_id() % cores).cast("int")
    )
