import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from farpoint.functions.text import parse_decimal, parse_integer
from farpoint.operators import features
from farpoint.operators.features import ColumnLayout
from tests.frames import collect_by_id, make_df, collect_sorted_tuples

# Synthetic rows, mostly invalid by design, each paired with its rejection reason (None if valid).
RAW_CASES = [
    (("1", "1", "7", "1"), None),
    ((" 2 ", "1e-4", " +3. ", "0.9"), None),
    (("02", ".5", "-0", "1e99"), None),
    (("3", "", "3", "0"), "bad_number"),
    (("4", "NaN", "3", "0"), "bad_number"),
    (("4", "1", "3", "-1.5"), None),
    (("5", "1", "3", None), "bad_number"),
    (("6", "1", "0", "0"), None),
    (("6 ", "1.0", "-0.0", "0e0"), "repeat"),
    (("7", "1", "2", "0"), "conflicting_id"),
    (("7", "1", "2", "0.5"), "conflicting_id"),
    (("  ", "1", "2", "0"), "missing_id"),
    ((None, "x", "2", "0"), "missing_id"),
]


def make_raw_df(spark, rows):
    return make_df(spark, rows, "ID string, `f.1` string, f2 string, label string")


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_decimal, {" 1.50 ": 1.5, "-.5E+1": -5, "5.": 5, "1e-999": 0, "007": 7}),
        (parse_decimal, dict.fromkeys(["", ".", "1e999", "inf", "12,5"])),
        (parse_decimal, dict.fromkeys(["1d", "0x1p3", "1\n", "\u0663"])),
        (
            parse_integer,
            {" +007 ": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1},
        ),
        (
            parse_integer,
            dict.fromkeys(["9223372036854775808", "1.0", "1e3", "\t1", "-", "7th"]),
        ),
    ],
)
def test_number_parsing(spark, parse, cases):
    df = make_df(spark, [(text,) for text in cases], "id string")
    assert collect_by_id(df.withColumn("number", parse(F.col("id"))), "number") == cases


def test_assemble_features(spark):
    points_df = features.assemble_features(
        make_raw_df(spark, [row for row, _ in RAW_CASES])
    )
    assert collect_by_id(points_df, "features", "label") == {
        "1": ([1, 7], 1),
        "2": ([0.0001, 3], 0),
        "02": ([0.5, 0], 2**31 - 1),
        "4": ([1, 3], -1),
        "6": ([1, 0], 0),
    }


def test_column_layout_options(spark):
    raw_df = make_raw_df(spark, [("1", "2", "3", "0")])

    def assemble_rows(**layout):
        return collect_sorted_tuples(
            features.assemble_features(raw_df, ColumnLayout(**layout))
        )

    assert assemble_rows(labelled=False) == [("1", [2, 3, 0], None)]
    assert assemble_rows(id_column="f2") == [("3", [1, 2], 0)]
    assert assemble_rows(feature_columns=("f2", "label")) == [("1", [3, 0], 0)]
    with pytest.raises(ValueError, match="no column named"):
        assemble_rows(id_column="key")


@pytest.mark.parametrize("reason", ["bad_number", "conflicting_id", "missing_id"])
def test_strict_mode_fails_on_invalid_rows(spark, reason):
    raw_df = make_raw_df(
        spark, [row for row, row_reason in RAW_CASES if row_reason in (None, reason)]
    )
    with pytest.raises(SparkRuntimeException, match="invalid or conflicting"):
        features.assemble_features(raw_df, strict=True).count()


def test_strict_mode_accepts_duplicates(spark):
    raw_df = make_raw_df(
        spark, [row for row, reason in RAW_CASES if reason in (None, "repeat")]
    )
    assert features.assemble_features(raw_df, strict=True).count() == 5


def test_flag_invalid_rows_adds_reason_and_preserves_raw_values(spark, regime):
    flagged_df = features.flag_invalid_rows(
        make_raw_df(spark, [row for row, _ in RAW_CASES])
    )
    assert sorted(map(tuple, flagged_df.collect()), key=str) == sorted(
        ((*row, reason) for row, reason in RAW_CASES), key=str
    )


def test_filter_valid_vectors(spark):
    vectors = [
        [1, 2],
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
    ]
    df = make_df(spark, enumerate(vectors), "id int, features array<float>")
    valid_df = features.filter_valid_vectors(df, 2)
    assert collect_sorted_tuples(valid_df) == [(0, [1, 2])]
    assert dict(valid_df.dtypes)["features"] == "array<double>"


def test_assemble_transactions_keeps_the_first_valid_entry(spark):
    # Synthetic transactions; the two large ids would collide if cast to double.
    rows = [
        ("32", "1", "9007199254740993", 1),
        (" 07", "-1.5e2", "009007199254740993", 2),
        ("1", "5", "9007199254740993", 3),
        ("31", "0", "9007199254740992", 4),
        ("1", "12,5", "5", 5),
        ("99999999999", "1", "6", 6),
        ("1", "1", None, 7),
    ]
    raw_df = make_df(spark, rows, "day string, sum string, key string, entry_no int")
    transactions_df = features.assemble_transactions(raw_df, ["entry_no"])
    assert collect_by_id(transactions_df, "features", "entry_no") == {
        9007199254740993: ([7, -150], 2),
        9007199254740992: ([31, 0], 4),
    }
