"""DuckDB reference SQL defining the expected results of the queries in ``cells``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

ASSIGN_CELLS = sql.build_query(
    tables.HISTORY,
    tables.SPECTRA,
    sql.assign_cells("members", "history", "spectra"),
    "SELECT id, pivot_id, pivot_distance AS distance FROM members",
)

BUILD_CELLS = sql.build_query(
    tables.HISTORY,
    sql.pivots("centres", "history"),
    sql.assign_cells("members", "history", "centres"),
    """SELECT pivot_id, count(*) AS n_points, max(pivot_distance) AS radius,
        avg(pivot_distance) AS mean_distance
    FROM members GROUP BY pivot_id""",
)

ANOMALY_INDEX = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("scores", "history"),
    "SELECT id, len(distances)::INTEGER AS n_neighbors, ia FROM scores",
)

_CANBERRA_DISTANCE = " + ".join(
    f"coalesce(abs({a} - {b}) / nullif(abs({a}) + abs({b}), 0), 0)"
    for a, b in (
        (f"a.features[{band}]", f"b.features[{band}]") for band in range(1, 13)
    )
)
KNN_CUSTOM_METRIC = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("scores", "history", _CANBERRA_DISTANCE),
    "SELECT id, pivot_id, ia FROM scores",
)

K_SMALLEST = sql.build_query(
    tables.HISTORY,
    tables.SPECTRA,
    sql.knn_scores("scores", "history", "spectra", sql.MANHATTAN),
    "SELECT id, distances, ia FROM scores",
)

MERGE_K_SMALLEST = sql.build_query(
    tables.HISTORY_AND_BATCH,
    sql.knn_scores(
        "scores", "history", "fresh", sql.MANHATTAN, "a.sensor_id = b.sensor_id"
    ),
    """SELECT id,
        (SELECT count(DISTINCT batch_no) FROM fresh WHERE sensor_id = s.sensor_id)::INTEGER
            AS n_lists,
        distances, ia
    FROM scores s""",
)

_CELL_MEMBERS_CTES = ",\n".join(
    [
        tables.HISTORY_AND_BATCH,
        sql.pivots("centres", "history"),
        sql.assign_cells("members", "together", "centres"),
    ]
)
_SAME_CELL_CONDITION = "a.pivot_id = b.pivot_id AND a.id <> b.id"
_HISTORY_KNN_CTE = sql.knn_scores(
    "among_old",
    "members",
    "members",
    sql.MANHATTAN,
    f"{_SAME_CELL_CONDITION} AND NOT b.is_new",
)
_MERGED_KNN_CTE = sql.knn_scores(
    "folded",
    "members",
    "members",
    sql.MANHATTAN,
    f"{_SAME_CELL_CONDITION} AND NOT (a.is_new AND b.is_new)",
)
_AFFECTED_CELL_FILTER = "folded.pivot_id IN (SELECT pivot_id FROM members WHERE is_new)"

ALIGN_BATCH_CELLS = sql.build_query(
    _CELL_MEMBERS_CTES,
    """SELECT pivot_id, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
        n_new > 0 AS touched
    FROM members GROUP BY pivot_id""",
)

KNN_NEW_VS_HISTORY = sql.build_query(
    _CELL_MEMBERS_CTES,
    _HISTORY_KNN_CTE,
    "SELECT id, pivot_id, distances, ia FROM among_old WHERE is_new",
)

REFRESH_HISTORY_NEIGHBORS = sql.build_query(
    _CELL_MEMBERS_CTES,
    _HISTORY_KNN_CTE,
    _MERGED_KNN_CTE,
    f"""SELECT id, among_old.ia AS ia_before, folded.distances, folded.ia
    FROM folded JOIN among_old USING (id) WHERE NOT folded.is_new AND {_AFFECTED_CELL_FILTER}""",
)

COMBINE_SCORED = sql.build_query(
    _CELL_MEMBERS_CTES,
    _MERGED_KNN_CTE,
    f"SELECT id, is_new, distances, ia FROM folded WHERE {_AFFECTED_CELL_FILTER}",
)

UPSERT_BATCH_SCORES = sql.build_query(
    _CELL_MEMBERS_CTES,
    _HISTORY_KNN_CTE,
    _MERGED_KNN_CTE,
    """SELECT id,
        CASE WHEN folded.is_new THEN 'inserted'
            WHEN folded.distances <> among_old.distances THEN 'updated'
            ELSE 'unchanged' END AS action,
        CASE WHEN NOT folded.is_new THEN among_old.ia END AS ia_before, folded.ia
    FROM folded JOIN among_old USING (id)""",
)
