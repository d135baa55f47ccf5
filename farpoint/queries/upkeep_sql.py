"""Reference SQL defining the expected results of the queries in ``upkeep``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

_SAME_CELL_CONDITION = "a.pivot_id = b.pivot_id AND a.id <> b.id"
_NOT_BOTH_NEW_CONDITION = f"{_SAME_CELL_CONDITION} AND NOT (a.is_new AND b.is_new)"
_STORED_LABEL_DISTANCE = (
    "CASE WHEN a.is_new OR b.is_new THEN 0 ELSE abs(a.label - b.label) END"
)

CONTINUE_LABELLED_RESULT = sql.build_query(
    tables.HISTORY,
    "inherited AS (SELECT id, features, label, false AS is_new FROM history WHERE label NOT NULL)",
    f"""together AS (
        FROM inherited UNION ALL
        SELECT id, features, label, true FROM point_feed
        WHERE {tables.has_valid_features(12)} AND label NOT NULL AND id NOT IN (SELECT id FROM inherited)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no) = 1)""",
    sql.pivots("centres", "inherited"),
    sql.assign_cells("members", "together", "centres"),
    sql.knn_scores(
        "scores",
        "members",
        "members",
        f"{sql.MANHATTAN} + {_STORED_LABEL_DISTANCE}",
        _NOT_BOTH_NEW_CONDITION,
    ),
    sql.classes("result", "scores"),
    """SELECT id, label, distances, ia,
        CASE WHEN label = 1 AND flagged THEN 'tp' WHEN label <> 0 THEN 'fn'
            WHEN flagged THEN 'fp' ELSE 'tn' END AS outcome
    FROM result""",
)

UPDATE_MATCHING_RESULTS = sql.build_query(
    tables.HISTORY_AND_BATCH,
    sql.final_online_scores("updated", "together"),
    sql.cell_scores("longer", "history", k=30),
    sql.cell_scores("by_largest_gap", "history", sql.CHEBYSHEV),
    """scores AS (
        SELECT 5 AS k, 'manhattan' AS metric, id, 'updated' AS status, ia FROM updated
        UNION ALL SELECT 30, 'manhattan', id, 'refused', ia FROM longer
        UNION ALL SELECT 5, 'chebyshev', id, 'refused', ia FROM by_largest_gap)""",
    sql.classes("result", "scores", per="k, metric"),
    "SELECT k, metric, id, status, ia, classification FROM result",
)

APPLY_CORRECTIONS = sql.build_query(
    tables.HISTORY,
    sql.pivots("centres", "history"),
    sql.cell_scores("at_first", "history", centres="centres"),
    f"""latest AS (
        SELECT id, arg_max(features, arrival_no) AS correction FROM point_feed
        WHERE {tables.has_valid_features(12)} GROUP BY id)""",
    """present AS (
        SELECT id, coalesce(correction <> at_first.features, false) AS corrected, ia AS ia_before,
            coalesce(correction, at_first.features) AS features
        FROM at_first LEFT JOIN latest USING (id))""",
    sql.assign_cells("members", "present", "centres"),
    sql.knn_scores("scores", "members", "members", sql.MANHATTAN, _SAME_CELL_CONDITION),
    sql.classes("result", "scores"),
    "SELECT id, corrected, ia_before, distances, ia, classification FROM result",
)

EXPIRE_HISTORY = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("at_first", "history"),
    """remaining AS (
        SELECT id, features, pivot_id, ia AS ia_before FROM at_first
        WHERE coalesce(epoch_us(captured_at) >= epoch_us(TIMESTAMP '2024-02-01'), true))""",
    sql.knn_scores(
        "scores", "remaining", "remaining", sql.MANHATTAN, _SAME_CELL_CONDITION
    ),
    sql.classes("result", "scores"),
    "SELECT id, ia_before, distances, ia, classification FROM result",
)
