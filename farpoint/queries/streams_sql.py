"""Reference SQL defining the expected final results of the queries in ``streams``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

DETECT_STREAM = sql.build_query(
    tables.STREAMED,
    sql.final_online_scores("scores", "streamed"),
    sql.classes("result", "scores"),
    "SELECT id, batch_no, distances, ia, classification FROM result",
)

_STEP_RESULT_CTES = ",\n".join(
    [
        tables.STREAMED,
        sql.online_scores("scores", "streamed"),
        sql.classes("result", "scores", per="step"),
    ]
)

BATCH_QUALITY_REPORT = sql.build_query(
    _STEP_RESULT_CTES,
    sql.with_rates(
        f"SELECT step AS batch_no, {sql.CONFUSION_COUNTS} FROM result GROUP BY step"
    ),
)

STREAM_CLASS_CHANGES = sql.build_query(
    _STEP_RESULT_CTES,
    """SELECT step AS batch_no, id, CASE WHEN flagged THEN 'raised' ELSE 'cleared' END AS change, ia
    FROM result QUALIFY flagged <> lag(flagged, 1, false) OVER (PARTITION BY id ORDER BY step)""",
)

RESUME_STREAM_AFTER_STOP = sql.build_query(
    tables.HISTORY,
    tables.STREAMED,
    """batches AS (
        SELECT id, features, -9999999999 AS batch_no FROM history
        UNION ALL
        SELECT id, features, batch_no FROM streamed WHERE id NOT IN (SELECT id FROM history))""",
    sql.final_online_scores("scores", "batches"),
    sql.classes("result", "scores"),
    "SELECT id, distances, ia, classification FROM result",
)

STREAM_VERSIONED_RESULT = sql.build_query(
    tables.HISTORY,
    tables.STREAMED,
    """numbers AS (
        SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INTEGER AS number
        FROM (SELECT DISTINCT batch_no FROM point_feed))""",
    """batches AS (
        SELECT id, features, 0 AS batch_no FROM history
        UNION ALL
        SELECT id, features, number FROM streamed JOIN numbers USING (batch_no)
        WHERE id NOT IN (SELECT id FROM history))""",
    sql.online_scores("scores", "batches"),
    """changes AS (
        FROM scores
        QUALIFY distances IS DISTINCT FROM lag(distances) OVER (PARTITION BY id ORDER BY step))""",
    """SELECT id, step AS valid_from, lead(step) OVER (PARTITION BY id ORDER BY step) AS valid_to,
        distances, ia
    FROM changes""",
)

STREAM_ADMISSION_REPORT = sql.build_query(
    tables.HISTORY,
    tables.STREAMED,
    f"""fates AS (
        SELECT batch_no,
            CASE WHEN NOT {tables.has_valid_features(12)} THEN 'invalid'
                WHEN id IN (SELECT id FROM history) THEN 'known'
                WHEN arrival_no NOT IN (SELECT arrival_no FROM streamed) THEN 'repeated'
                ELSE 'admitted' END AS fate
        FROM point_feed)""",
    """SELECT batch_no, count(*) AS n_rows, count(*) FILTER (fate = 'invalid') AS n_invalid,
        count(*) FILTER (fate = 'known') AS n_known,
        count(*) FILTER (fate = 'repeated') AS n_repeated,
        count(*) FILTER (fate = 'admitted') AS n_admitted
    FROM fates GROUP BY batch_no""",
)

STREAM_SCORE_AGAINST_HISTORY = sql.build_query(
    tables.HISTORY,
    sql.pivots("centres", "history"),
    sql.cell_scores("frozen", "history", centres="centres"),
    f"""arrivals AS (
        SELECT arrival_no AS id, point_feed.id AS reading, features
        FROM point_feed WHERE {tables.has_valid_features(12)})""",
    sql.assign_cells("placed", "arrivals", "centres"),
    sql.knn_scores(
        "scores", "placed", "frozen", sql.MANHATTAN, "a.pivot_id = b.pivot_id"
    ),
    """SELECT id AS arrival_no, reading AS id, ia,
        CASE WHEN ia > (SELECT avg(ia) + 3 * stddev_samp(ia) FROM frozen) THEN 'anomaly'
            ELSE 'normal' END AS classification
    FROM scores""",
)

STREAM_CELL_COUNTS = sql.build_query(
    tables.STREAMED,
    tables.SPECTRA,
    sql.assign_cells("members", "streamed", "spectra"),
    """SELECT pivot_id, make_timestamp(epoch_us(captured_at))::DATE AS capture_day,
        count(*) AS n_points, avg(pivot_distance) AS mean_distance
    FROM members GROUP BY ALL""",
)

DETECT_MOVEMENT_STREAM = sql.build_query(
    tables.STREAMED_MOVEMENTS,
    sql.knn_scores(
        "on_arrival",
        "movements",
        "movements",
        sql.BANDED_DISTANCE,
        "b.batch_no <= a.batch_no",
    ),
    sql.knn_scores("scores", "movements", "movements", sql.BANDED_DISTANCE),
    sql.classes("result", "scores"),
    """SELECT id, on_arrival.ia AS arrival_ia, result.ia, classification
    FROM result JOIN on_arrival USING (id)""",
)
