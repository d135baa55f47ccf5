"""DuckDB reference SQL defining the expected results of the queries in ``bank``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

ASSEMBLE_TRANSACTIONS = sql.build_query(
    tables.MOVEMENTS, "SELECT id, day_of_month, amount, entry_no FROM movements"
)

DETECT_TRANSACTIONS = sql.build_query(
    tables.MOVEMENTS,
    sql.two_phase_scores("scores", "movements", sql.BANDED_DISTANCE),
    sql.classes("result", "scores"),
    "SELECT id, day_of_month, amount, ia, classification FROM result",
)

_DAY_AMOUNT_AND_MEMO = """(abs(a.features.day_of_month - b.features.day_of_month)
    + least(abs(a.features.amount - b.features.amount), 2000) / 50
    + CASE WHEN a.features.memo IS DISTINCT FROM b.features.memo THEN 10 ELSE 0 END)"""
DETECT_BY_FORMULA = sql.build_query(
    tables.MOVEMENTS,
    """records AS (
        SELECT m.id, struct_pack(m.day_of_month, m.amount, memo) AS features
        FROM movements m JOIN bank_movements USING (entry_no))""",
    sql.cell_scores("scores", "records", _DAY_AMOUNT_AND_MEMO),
    sql.classes("result", "scores"),
    "SELECT id, pivot_id, ia, classification FROM result",
)

SCORE_WITHIN_ACCOUNTS = sql.build_query(
    tables.MOVEMENTS,
    sql.block_scores("scores", "movements", sql.BANDED_DISTANCE, "account_id"),
    "SELECT id, account_id, ia FROM scores",
)

_REFINED_ACCOUNT_SCORES = sql.two_phase_scores(
    "scores", "movements", sql.BANDED_DISTANCE, "account_id"
)

REFINE_ACCOUNT_CANDIDATES = sql.build_query(
    tables.MOVEMENTS,
    _REFINED_ACCOUNT_SCORES,
    "SELECT id, day_of_month, amount, local_ia, ia FROM scores WHERE refined",
)

APPLY_REFINED_ACCOUNT_SCORES = sql.build_query(
    tables.MOVEMENTS,
    _REFINED_ACCOUNT_SCORES,
    "SELECT id, local_ia, refined, ia FROM scores",
)

DETECT_MONTHLY = sql.build_query(
    tables.MOVEMENTS,
    sql.block_scores("scores", "movements", sql.BANDED_DISTANCE, "statement_month"),
    sql.classes("result", "scores", per="statement_month"),
    "SELECT id, statement_month, ia, classification FROM result",
)

ALERTED_ACCOUNTS = sql.build_query(
    tables.MOVEMENTS,
    sql.knn_scores("scores", "movements", "movements", sql.BANDED_DISTANCE),
    sql.classes("result", "scores"),
    """SELECT account_id, count(*) AS n_movements, count(*) FILTER (flagged) AS n_flagged,
        sum(abs(amount)) FILTER (flagged) AS flagged_amount, max(ia) AS max_ia
    FROM result GROUP BY account_id HAVING n_flagged > 0""",
)
