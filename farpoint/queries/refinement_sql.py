"""Reference SQL defining the expected results of the queries in ``refinement``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

KNN_WITHIN_BLOCKS = sql.build_query(
    tables.HISTORY,
    sql.block_scores("scores", "history", block="sensor_id"),
    "SELECT id, sensor_id, ia FROM scores",
)

TOP_FRACTION = sql.build_query(
    tables.HISTORY,
    sql.block_scores("scores", "history"),
    """SELECT id, row_number() OVER (ORDER BY ia DESC, id) AS score_rank, ia
    FROM scores QUALIFY score_rank <= count(*) OVER () // 10""",
)

REFINE_CANDIDATES = sql.build_query(
    tables.WIDE,
    sql.two_phase_scores("scores", "wide", sql.euclidean(96)),
    "SELECT id, local_ia, ia FROM scores WHERE refined",
)

APPLY_REFINED_SCORES = sql.build_query(
    tables.HISTORY,
    sql.two_phase_scores("scores", "history", block="sensor_id"),
    "SELECT id, local_ia, refined, ia FROM scores",
)
