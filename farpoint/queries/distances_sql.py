"""Reference SQL defining the expected results of the queries in ``distances``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables


def _pairwise_distance_query(
    left: str, right: str, distance: str, on: str = "true"
) -> str:
    return f"""SELECT a.id AS left_id, b.id AS right_id, {distance}::DOUBLE AS distance
    FROM {left} a JOIN {right} b ON {on}"""


_SAME_SITE_CONDITION = "a.site_id = b.site_id"

PAIRWISE_MANHATTAN = sql.build_query(
    tables.HISTORY,
    _pairwise_distance_query(
        "history", "history", sql.MANHATTAN, f"{_SAME_SITE_CONDITION} AND a.id < b.id"
    ),
)

PAIRWISE_EUCLIDEAN_RAW = sql.build_query(
    tables.WIDE,
    _pairwise_distance_query(
        "wide", "wide", sql.euclidean(96), f"{_SAME_SITE_CONDITION} AND a.id < b.id"
    ),
)

PAIRWISE_CHEBYSHEV = sql.build_query(
    tables.HISTORY_AND_BATCH,
    _pairwise_distance_query("fresh", "history", sql.CHEBYSHEV, _SAME_SITE_CONDITION),
)

PAIRWISE_EUCLIDEAN = sql.build_query(
    tables.FEED,
    tables.SPECTRA,
    _pairwise_distance_query(
        "feed", "spectra", sql.round_to_nine_decimals(sql.EUCLIDEAN)
    ),
)

PAIRWISE_TRANSACTION = sql.build_query(
    tables.MOVEMENTS,
    """patterns AS (
        SELECT watch_id AS id, [day_of_month::DOUBLE, amount] AS features FROM watch_movements
        WHERE day_of_month BETWEEN 1 AND 31 AND isfinite(amount))""",
    _pairwise_distance_query("movements", "patterns", sql.BANDED_DISTANCE),
)
