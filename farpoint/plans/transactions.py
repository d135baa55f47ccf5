"""Reports on bank transactions in the schema produced by ``assemble_transactions``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.scores import is_flagged


def account_alerts(
    classified: DataFrame, account_keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Report counts, flagged amount and maximum score per account with a flagged transaction."""
    return (
        classified.groupBy(*account_keys)
        .agg(
            F.count("*").alias("n_movements"),
            F.count_if(is_flagged()).alias("n_flagged"),
            F.sum(F.when(is_flagged(), F.abs("amount"))).alias("flagged_amount"),
            F.max("ia").alias("max_ia"),
        )
        .filter(F.col("n_flagged") > 0)
    )
