"""Column projection helpers for large query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns by simple name, analyzing the plan once instead of once per column."""
    to_drop = [f"`{name}`" for name in columns if name in df.columns]
    return df.selectExpr(f"* EXCEPT ({', '.join(to_drop)})") if to_drop else df
