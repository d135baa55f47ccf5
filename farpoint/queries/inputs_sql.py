"""DuckDB common table expressions that select the valid rows of each input table.

Every relation has an ``id`` column, and those that hold points also have ``features``.
"""

from __future__ import annotations

_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_LABELLED_FIELDS = ", ".join([*(f"f{band:02}" for band in range(1, 13)), "label"])


def has_valid_features(width: int) -> str:
    """Return a predicate checking that ``features`` holds exactly ``width`` finite numbers."""
    finite_count = "len(list_filter(features, lambda x: isfinite(x)))"
    return f"coalesce(len(features) = {width} AND {finite_count} = {width}, false)"


def _parse_decimal(expr: str) -> str:
    parsed = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    is_decimal = f"regexp_full_match(trim({expr}, ' '), '{_DECIMAL_PATTERN}')"
    return f"CASE WHEN {is_decimal} AND isfinite({parsed}) THEN {parsed} END"


def _parse_integer(expr: str) -> str:
    is_integer = f"regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast(trim({expr}, ' ') AS BIGINT) END"


def _feed_cte(name: str, order_by: str) -> str:
    return f"""{name} AS (
        SELECT * FROM point_feed WHERE {has_valid_features(12)}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"""


def _movements_cte(name: str, order_by: str) -> str:
    return f"""{name} AS (
        SELECT *, [day_of_month::DOUBLE, amount] AS features
        FROM (
            SELECT {_parse_integer("id")} AS id,
                try_cast({_parse_integer("day_of_month")} AS INTEGER) AS day_of_month,
                {_parse_decimal("amount")} AS amount, account_id, statement_month, batch_no, entry_no
            FROM bank_movements)
        WHERE id IS NOT NULL AND day_of_month BETWEEN 1 AND 31 AND amount IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"""


HISTORY = (
    f"history AS (SELECT DISTINCT ON (id) * FROM points WHERE {has_valid_features(12)})"
)
FEED = _feed_cte("feed", "arrival_no")
STREAMED = _feed_cte("streamed", "batch_no, arrival_no")
HISTORY_AND_BATCH = f"""{HISTORY}, {FEED},
    fresh AS (SELECT * FROM feed WHERE id NOT IN (SELECT id FROM history)),
    together AS (
        SELECT id, features, 0 AS batch_no, false AS is_new FROM history
        UNION ALL SELECT id, features, 1, true FROM fresh)"""
WIDE = f"""wide AS (
    SELECT id, site_id, features::DOUBLE[] AS features FROM wide_points WHERE {has_valid_features(96)})"""
SPECTRA = f"spectra AS (SELECT pivot_id AS id, features FROM given_pivots WHERE {has_valid_features(12)})"
MOVEMENTS = _movements_cte("movements", "entry_no")
STREAMED_MOVEMENTS = _movements_cte("movements", "batch_no, entry_no")

PARSED_ROWS = f"""parsed_rows AS (
    SELECT coalesce(trim(id, ' '), '') AS id,
        list_transform([{_LABELLED_FIELDS}], lambda x: {_parse_decimal("x")}) AS numbers
    FROM labelled_rows)"""
LABELLED = f"""{PARSED_ROWS}, labelled AS (
    SELECT id, numbers[1:12] AS features,
        trunc(least(greatest(numbers[13], -2147483648), 2147483647))::INTEGER AS label
    FROM (SELECT DISTINCT * FROM parsed_rows WHERE id <> '' AND list_count(numbers) = 13)
    QUALIFY count(*) OVER (PARTITION BY id) = 1)"""

RECORDS = f"""split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN
        list_transform(
            regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
        END AS cells
    FROM csv_lines),
headers AS (
    SELECT file_id, line AS header, len(cells) AS width,
        list_position(list_transform(cells, lambda x: lower(x)), 'id') AS id_at
    FROM split_lines WHERE line_no = 1),
records AS (
    SELECT file_id, line_no,
        CASE WHEN id_at IS NULL THEN 'no_id_column' WHEN len(cells) = width THEN 'ok'
            ELSE 'malformed' END AS status,
        CASE WHEN status = 'ok' THEN cells[id_at] END AS id,
        CASE WHEN status = 'ok' THEN list_filter(cells, lambda x, i: i <> id_at) END AS fields
    FROM split_lines LEFT JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> '' AND line IS DISTINCT FROM header)"""
UPLOADED = f"""{RECORDS}, uploaded AS (
    SELECT file_id, id, numbers[1:-2] AS features
    FROM (
        SELECT DISTINCT file_id, trim(id, ' ') AS id,
            list_transform(fields, lambda x: {_parse_decimal("x")}) AS numbers
        FROM records WHERE status = 'ok')
    WHERE id <> '' AND list_count(numbers) = len(numbers)
    QUALIFY count(*) OVER (PARTITION BY file_id, id) = 1)"""

EVENT_POINTS = f"""event_points AS (
    SELECT * FROM (
        SELECT DISTINCT event_id AS id, [value, hour(ts), {_parse_decimal("k")}] AS features
        FROM (
            SELECT *, CASE WHEN json_valid(props) THEN json_extract(props, '$.k')::VARCHAR END AS k
            FROM events))
    WHERE {has_valid_features(3)}
    QUALIFY count(*) OVER (PARTITION BY id) = 1)"""
