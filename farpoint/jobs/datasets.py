"""CSV input datasets and quarantining of invalid rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.features import (
    ColumnLayout,
    assemble_features,
    flag_invalid_rows,
)
from farpoint.sources.csv_files import MALFORMED_LINE, read_all_lines, read_dataset
from farpoint.sources.scratch import materialize


@dataclass(frozen=True)
class Dataset:
    """A CSV source with a header row, and its read options.

    Attributes:
        path: path to the CSV file or directory.
        layout: which columns contain the id, the features and the label.
        strict: fail on an invalid row instead of skipping it.
        multi_line: allow line breaks inside quoted fields.
    """

    path: str
    layout: ColumnLayout = ColumnLayout()
    strict: bool = False
    multi_line: bool = False

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the raw rows as string columns."""
        return read_dataset(spark, self.path, self.strict, self.multi_line)

    def points(self, spark: SparkSession) -> DataFrame:
        """Return the validated points, materialized so that they are parsed only once."""
        return materialize(
            assemble_features(self.rows(spark), self.layout, self.strict), "points"
        )

    def quarantine(
        self, spark: SparkSession, clean_path: str, quarantine_path: str
    ) -> DataFrame:
        """Run ``quarantine_bad_rows`` on all data lines, including any with a wrong field count."""
        lines_df = materialize(
            read_all_lines(spark, self.path, self.multi_line), "lines"
        )
        is_parsed = F.col(MALFORMED_LINE).isNull()
        parsed_df = lines_df.filter(is_parsed).drop(MALFORMED_LINE)
        malformed_df = lines_df.filter(~is_parsed)
        return quarantine_bad_rows(
            parsed_df, clean_path, quarantine_path, self.layout, malformed_df
        )


def quarantine_bad_rows(
    df: DataFrame,
    clean_path: str,
    quarantine_path: str,
    layout: ColumnLayout = ColumnLayout(),
    malformed_df: DataFrame | None = None,
) -> DataFrame:
    """Split raw rows, unmodified, into a new clean table and a new quarantine table.

    Quarantined rows get a ``reason`` column, set to ``malformed`` for rows from ``malformed_df``.
    Returns the quarantined row count (``n_rows``) per trimmed ``id`` and reason. Missing ids are
    reported as empty strings.
    """
    flagged_df = flag_invalid_rows(df, layout)
    is_valid = F.col("reason").isNull()
    flagged_df.filter(is_valid).drop("reason").write.parquet(clean_path)
    if malformed_df is not None:
        flagged_malformed_df = malformed_df.withColumn("reason", F.lit("malformed"))
        flagged_df = flagged_df.unionByName(
            flagged_malformed_df, allowMissingColumns=True
        )
    flagged_df.filter(~is_valid).write.parquet(quarantine_path)

    rejected_df = df.sparkSession.read.schema(flagged_df.schema).parquet(
        quarantine_path
    )
    trimmed_id = F.coalesce(layout.trimmed_id(df), F.lit(""))
    return rejected_df.groupBy(trimmed_id.alias("id"), "reason").agg(
        F.count("*").alias("n_rows")
    )
