"""Parse raw rows into points: one row per id, with a feature vector of finite doubles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.text import named, parse_decimal, parse_integer, truncate_to_int
from farpoint.functions.vectors import is_valid_vector
from farpoint.operators.skew import top_n_per_group, lookup_join
from farpoint.sources.scratch import materialize


@dataclass(frozen=True)
class ColumnLayout:
    """Specifies which columns of a wide table hold the id, features and ground-truth label.

    Attributes:
        id_column: name of the id column, matched case-insensitively.
        labelled: whether the last non-id column is a label. The label is excluded from the
            feature vector unless it is also listed in ``feature_columns``.
        feature_columns: feature column names. Defaults to all remaining columns, in order.
    """

    id_column: str = "id"
    labelled: bool = True
    feature_columns: tuple[str, ...] | None = None

    def trimmed_id(self, df: DataFrame) -> Column:
        """Return the id with surrounding spaces trimmed, or null if it is blank."""
        return F.nullif(F.trim(named(self._id_name(df)).cast("string")), F.lit(""))

    def parse(self, df: DataFrame) -> DataFrame:
        """Add ``_id`` and ``_record`` (struct of ``features`` and ``label``), null if invalid."""
        value_cols = [name for name in df.columns if name != self._id_name(df)]
        label_cols = [value_cols.pop()] if self.labelled and value_cols else []
        feature_cols = self.feature_columns or value_cols
        if not feature_cols:
            raise ValueError(f"no feature column among {df.columns}")
        values = (
            parse_decimal(named(c).cast("string")) for c in [*feature_cols, *label_cols]
        )
        record = F.struct(
            F.slice("_record", 1, len(feature_cols)).alias("features"),
            F.get("_record", len(feature_cols)).alias("label"),
        )
        is_valid = is_valid_vector(len(feature_cols) + len(label_cols), "_record")
        parsed_df = df.withColumns(
            {"_id": self.trimmed_id(df), "_record": F.array(*values)}
        )
        return parsed_df.withColumn("_record", F.when(is_valid, record))

    def _id_name(self, df: DataFrame) -> str:
        for name in df.columns:
            if name.lower() == self.id_column.lower():
                return name
        raise ValueError(f"no column named {self.id_column!r} among {df.columns}")


def assemble_features(
    df: DataFrame, layout: ColumnLayout = ColumnLayout(), strict: bool = False
) -> DataFrame:
    """Parse a wide table, usually of string columns, into ``id``, ``features`` and ``label``.

    A valid row has a non-empty id and finite decimals in all other fields. Rows are deduplicated
    after parsing. An id with conflicting valid rows is dropped, since there is no way to tell
    which is correct. With ``strict``, an invalid row or a conflict fails the job instead.
    """
    grouped_df = (
        layout.parse(df)
        .groupBy(F.col("_id").alias("id"))
        .agg(
            F.min("_record").alias("record"),
            F.max("_record").alias("other"),
            F.count_if(F.col("_record").isNull()).alias("invalid"),
        )
    )
    is_valid = F.col("id").isNotNull() & (F.col("record") == F.col("other"))
    if strict:
        error_message = F.format_string("invalid or conflicting rows for id %s", "id")
        is_valid = F.when(is_valid & (F.col("invalid") == 0), True).otherwise(
            F.raise_error(error_message)
        )
    return grouped_df.filter(is_valid).select(
        "id", "record.features", truncate_to_int(F.col("record.label")).alias("label")
    )


def flag_invalid_rows(
    df: DataFrame, layout: ColumnLayout = ColumnLayout()
) -> DataFrame:
    """Return all input rows with a ``reason`` column saying why ``assemble_features`` drops them.

    The reason is the first match among ``missing_id``, ``bad_number``, ``conflicting_id`` and
    ``repeat``. It is null for the one accepted row per id.
    """
    # Materialize so that the generated row ids are stable across the two reads below.
    indexed_df = layout.parse(df).withColumn("_row", F.monotonically_increasing_id())
    parsed_df = materialize(indexed_df, "parsed")
    duplicate_ids_df = (
        parsed_df.dropna(subset=["_id", "_record"])
        .groupBy("_id")
        .agg(
            F.count("*").alias("_copies"),
            F.min("_row").alias("_first"),
            (F.min("_record") != F.max("_record")).alias("_conflict"),
        )
        .filter(F.col("_copies") > 1)
    )
    reason = (
        F.when(F.col("_id").isNull(), "missing_id")
        .when(F.col("_record").isNull(), "bad_number")
        .when(F.col("_conflict"), "conflicting_id")
        .when(F.col("_row") != F.col("_first"), "repeat")
    )
    joined_df = lookup_join(parsed_df, duplicate_ids_df, ["_id"], row_id="_row")
    return joined_df.select(*map(named, df.columns), reason.alias("reason"))


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows whose ``features`` has exactly ``dimension`` finite values, cast to doubles."""
    features = F.col("features").cast("array<double>")
    return df.filter(is_valid_vector(dimension)).withColumn("features", features)


def deduplicate_by_id(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per id by ``order_by``. Safe for heavily skewed ids."""
    return top_n_per_group(df, ["id"], order_by)


def drop_conflicting_ids(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``id`` and ``features`` for ids with exactly one distinct non-null vector."""
    return (
        df.groupBy(*by, "id")
        .agg(F.min("features").alias("features"), F.max("features").alias("other"))
        .filter(F.col("features") == F.col("other"))
        .drop("other")
    )


def assemble_transactions(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Parse bank transactions whose first three columns are day of month, amount and id.

    Keeps the first valid row per id by ``order_by``, passes the remaining columns through, and
    adds ``[day_of_month, amount]`` as ``features``.
    """
    day, amount, transaction_id = (
        named(name).cast("string") for name in df.columns[:3]
    )
    typed_df = df.select(
        parse_integer(transaction_id).alias("id"),
        parse_integer(day).try_cast("int").alias("day_of_month"),
        parse_decimal(amount).alias("amount"),
        *map(named, df.columns[3:]),
    )
    valid_df = typed_df.dropna(subset=["id", "amount"]).filter(
        F.col("day_of_month").between(1, 31)
    )
    return deduplicate_by_id(
        valid_df, [*order_by, "day_of_month", "amount"]
    ).withColumn("features", transaction_vector())


def transaction_vector() -> Column:
    """Build the ``[day_of_month, amount]`` vector expected by the transaction distance metric."""
    return F.array(F.col("day_of_month").cast("double"), "amount")
