"""Reference SQL defining the expected results of the queries in ``detectors``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

_CLASSIFICATION_CTE = sql.classes("result", "scores")
_RESULT_SELECT = "SELECT id, ia, classification FROM result"

DETECT_PIVOT = sql.build_query(
    tables.LABELLED,
    sql.cell_scores("scores", "labelled"),
    _CLASSIFICATION_CTE,
    "SELECT id, distances, ia, classification FROM result",
)

ONLINE_DETECTION_JOB = sql.build_query(
    tables.LABELLED,
    sql.split("batches", "labelled", 5),
    sql.final_online_scores("scores", "batches"),
    _CLASSIFICATION_CTE,
    "SELECT id, batch_no, distances, ia, classification FROM result",
)

DETECT_INCREMENTAL = sql.build_query(
    tables.HISTORY_AND_BATCH,
    sql.final_online_scores("scores", "together"),
    _CLASSIFICATION_CTE,
    "SELECT id, is_new, distances, ia, classification FROM result",
)

DETECT_TWO_PHASE = sql.build_query(
    tables.LABELLED,
    sql.two_phase_scores("scores", "labelled"),
    _CLASSIFICATION_CTE,
    "SELECT id, ia, refined, classification FROM result",
)

_VARIABLE_WIDTH_MANHATTAN = sql.total(
    "list_transform(a.features, lambda x, i: abs(x - b.features[i]))"
)
DETECT_CSV_FILES = sql.build_query(
    tables.UPLOADED,
    f"""centres AS (
        SELECT * FROM (SELECT *, {sql.uniform_hash("pivot")} AS draw FROM uploaded)
        QUALIFY draw < 0.001 OR row_number() OVER (PARTITION BY file_id ORDER BY draw, id) = 1)""",
    f"""members AS (
        SELECT a.*, b.id AS pivot_id FROM uploaded a JOIN centres b USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY file_id, a.id ORDER BY {_VARIABLE_WIDTH_MANHATTAN}, b.id DESC) = 1
    )""",
    f"""lists AS (
        SELECT file_id, a.id, min({_VARIABLE_WIDTH_MANHATTAN}, 5) FILTER (a.id <> b.id) AS found
        FROM members a JOIN members b USING (file_id, pivot_id) GROUP BY file_id, a.id)""",
    f"scores AS (SELECT *, {sql.total('found')} AS ia FROM lists)",
    sql.classes("result", "scores", per="file_id"),
    "SELECT file_id, id, ia, classification FROM result",
)

DETECT_PIVOT_EUCLIDEAN = sql.build_query(
    tables.WIDE,
    sql.cell_scores("scores", "wide", sql.round_to_nine_decimals(sql.euclidean(96))),
    _CLASSIFICATION_CTE,
    _RESULT_SELECT,
)

DETECT_PIVOT_CHEBYSHEV = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("scores", "history", sql.CHEBYSHEV),
    _CLASSIFICATION_CTE,
    _RESULT_SELECT,
)

DETECT_PIVOT_SQRT_CELLS = sql.build_query(
    tables.HISTORY,
    f"""centres AS (
        SELECT * FROM history
        QUALIFY row_number() OVER (ORDER BY {sql.uniform_hash("pivot")}, id) <= ceil(sqrt(count(*) OVER ()))
    )""",
    sql.cell_scores("scores", "history", centres="centres"),
    _CLASSIFICATION_CTE,
    "SELECT id, pivot_id, ia, classification FROM result",
)

DETECT_EXACT = sql.build_query(
    tables.HISTORY,
    sql.knn_scores("scores", "history", "history", sql.MANHATTAN, "a.id <> b.id"),
    _CLASSIFICATION_CTE,
    _RESULT_SELECT,
)

_SAME_SENSOR_CONDITION = "a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND a.id <> b.id"
SENSOR_SCORES = sql.knn_scores(
    "scores", "history", "history", sql.MANHATTAN, _SAME_SENSOR_CONDITION
)
DETECT_PER_SENSOR = sql.build_query(
    tables.HISTORY,
    SENSOR_SCORES,
    sql.classes("result", "scores", per="sensor_id"),
    "SELECT id, sensor_id, ia, threshold, classification FROM result",
)

DETECT_EVENT_OUTLIERS = sql.build_query(
    tables.EVENT_POINTS,
    sql.cell_scores("scores", "event_points", sql.manhattan(3)),
    _CLASSIFICATION_CTE,
    _RESULT_SELECT,
)


def _outlier_layer_ctes(number: int) -> str:
    return f"""{sql.cell_scores(f"scores{number}", f"rest{number - 1}")},
    {sql.classes(f"layer{number}", f"scores{number}")},
    rest{number} AS (SELECT id, features FROM layer{number} WHERE NOT flagged)"""


PEEL_OUTLIERS = sql.build_query(
    tables.HISTORY,
    "rest0 AS (SELECT id, features FROM history)",
    *map(_outlier_layer_ctes, (1, 2, 3)),
    " UNION ALL ".join(
        f"SELECT id, {round_no} AS round_no, ia, threshold FROM layer{round_no} WHERE flagged"
        for round_no in (1, 2, 3)
    ),
)

TOP_OUTLIERS_EXACT = sql.build_query(
    tables.WIDE,
    sql.knn_scores("scores", "wide", "wide", sql.manhattan(96), "a.id <> b.id"),
    """SELECT id, (row_number() OVER (ORDER BY ia DESC, id))::INTEGER AS score_rank, ia
    FROM scores QUALIFY score_rank <= 100""",
)

_HISTORY_NEIGHBOR_CONDITION = (
    "a.pivot_id = b.pivot_id AND a.id <> b.id AND NOT b.is_new"
)
GROUP_ALERTS_INTO_INCIDENTS = sql.build_query(
    f"RECURSIVE {tables.HISTORY_AND_BATCH}",
    sql.pivots("centres", "history"),
    sql.assign_cells("members", "together", "centres"),
    sql.knn_scores(
        "scores", "members", "members", sql.MANHATTAN, _HISTORY_NEIGHBOR_CONDITION
    ),
    "bar AS (SELECT avg(ia) + 3 * stddev_samp(ia) AS threshold FROM scores WHERE NOT is_new)",
    "alerts AS (FROM scores, bar WHERE is_new AND ia > threshold)",
    f"""links AS (
        SELECT a.id, b.id AS other FROM alerts a, alerts b WHERE {sql.MANHATTAN} <= a.threshold / 5
    )""",
    """chains AS (
        FROM links UNION SELECT c.id, l.other FROM chains c JOIN links l ON c.other = l.id)""",
    """SELECT id, ia, min(other) AS incident_id, count(*) AS n_alerts
    FROM alerts JOIN chains USING (id) GROUP BY id, ia""",
)

_NULL_SAFE_MANHATTAN = " + ".join(
    f"coalesce(abs(a.features[{band}] - b.features[{band}]), 0)"
    for band in range(1, 13)
)
_IMPUTED_FEATURES = ", ".join(
    f"coalesce(own[{band}], avg(other[{band}]))" for band in range(1, 13)
)

SCORE_INCOMPLETE_READINGS = sql.build_query(
    tables.HISTORY,
    sql.knn_scores("complete", "history", "history", sql.MANHATTAN, "a.id <> b.id"),
    """gappy AS (
        SELECT *, (12 - list_count(features))::INTEGER AS n_missing
        FROM (
            SELECT DISTINCT ON (id) id,
                list_transform(features, lambda x: CASE WHEN isfinite(x) THEN x END) AS features
            FROM points WHERE len(points.features) = 12)
        WHERE n_missing BETWEEN 1 AND 11)""",
    f"""donors AS (
        SELECT a.id, n_missing, a.features AS own, b.features AS other,
            {_NULL_SAFE_MANHATTAN} AS distance
        FROM gappy a, history b
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id) <= 5)""",
    f"""filled AS (
        SELECT id, n_missing, [{_IMPUTED_FEATURES}] AS features, sum(distance) * 12 / (12 - n_missing) AS ia
        FROM donors GROUP BY id, n_missing, own)""",
    """SELECT *, CASE WHEN ia > (SELECT avg(ia) + 3 * stddev_samp(ia) FROM complete) THEN 'anomaly'
        ELSE 'normal' END AS classification
    FROM filled""",
)
