"""Test helpers for converting between Python values and DataFrames."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, rows, ddl):
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_points_df(spark, points, id_type="bigint", id_name="id"):
    rows = [(key, [float(x) for x in vector]) for key, vector in points.items()]
    return make_df(spark, rows, f"{id_name} {id_type}, features array<double>")


def collect_by_id(df, *columns):
    """A dictionary from id to one column's value, or to a tuple of several; ids must be unique."""
    rows = df.select("id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def collect_sorted_tuples(df):
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
