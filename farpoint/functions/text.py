"""Strict parsing of numbers and CSV lines, and string serialization of numeric arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# A cast alone would also accept "NaN", "1d", "0x1p3" and tabs.
_DECIMAL = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long lines.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE = rf"\A(?>{_CSV_FIELD})(?:,(?>{_CSV_FIELD}))*+\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks that headers may have."""
    return F.col("`" + name.replace("`", "``") + "`")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, ignoring surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse a signed integer as a bigint, ignoring surrounding spaces; null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def json_number(text: Column, key: str) -> Column:
    """Extract the number at ``key`` if the text is exactly one JSON object; null otherwise."""
    # The parser ignores trailing content. To detect it, wrap the text in an array followed by a
    # sentinel that the text cannot forge (its own MD5), and check that the sentinel comes second.
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), F.md5(text), F.lit('"}]')
    )
    entry_schema = StructType().add(key, "double").add("_seal", "string")
    entries = F.from_json(
        wrapped, ArrayType(entry_schema), {"allowSingleQuotes": "false"}
    )
    return F.when(F.get(entries, 1)["_seal"] == F.md5(text), F.get(entries, 0)[key])


def truncate_to_int(number: Column) -> Column:
    """Truncate a double toward zero and clamp it to the int range, preserving nulls."""
    clamped = F.least(F.greatest(number, F.lit(-(2.0**31))), F.lit(2.0**31 - 1))
    return F.when(number.isNotNull(), clamped.cast("int"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), F.transform(fields, unquote)
    )


def format_list(numbers: Column) -> Column:
    """Format an array of doubles as ``[a,b,c]``, with enough precision to round-trip exactly."""
    return F.concat(
        F.lit("["), F.array_join(numbers.cast("array<string>"), ","), F.lit("]")
    )


def parse_list(text: Column) -> Column:
    """Parse the output of ``format_list``; ``[]`` yields an empty array."""
    items = F.split(F.btrim(text, F.lit("[]")), ",")
    return F.array_remove(items, "").cast("array<double>")
