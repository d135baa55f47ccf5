"""Reference SQL defining the expected results of the queries in ``preparation``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables
from farpoint.queries.detectors_sql import SENSOR_SCORES

READ_POINTS_CSV = sql.build_query(tables.RECORDS, "SELECT * FROM records")

ASSEMBLE_FEATURES = sql.build_query(tables.LABELLED, "SELECT * FROM labelled")

QUARANTINE_BAD_ROWS = sql.build_query(
    tables.PARSED_ROWS,
    """SELECT id, 'missing_id' AS reason, count(*) AS n_rows
    FROM parsed_rows WHERE id = '' GROUP BY id
    UNION ALL
    SELECT id, 'bad_number', count(*)
    FROM parsed_rows WHERE id <> '' AND list_count(numbers) < 13 GROUP BY id
    UNION ALL
    SELECT id, CASE WHEN count(DISTINCT numbers) > 1 THEN 'conflicting_id' ELSE 'repeat' END,
        CASE WHEN count(DISTINCT numbers) > 1 THEN count(*) ELSE count(*) - 1 END
    FROM parsed_rows WHERE id <> '' AND list_count(numbers) = 13
    GROUP BY id HAVING count(*) > 1""",
)

SAMPLE_FRACTION = f"SELECT DISTINCT id, sensor_id, label FROM points WHERE {sql.uniform_hash('sample')} < 0.7"

SPLIT_WEIGHTED = f"""
    SELECT id, CASE WHEN draw < 0.6 THEN 0 WHEN draw < 0.7 THEN 1 WHEN draw < 0.8 THEN 2
        WHEN draw < 0.9 THEN 3 ELSE 4 END AS batch_no
    FROM (SELECT DISTINCT id, {sql.uniform_hash("split")} AS draw FROM points)"""

SELECT_PIVOTS = sql.build_query(
    tables.HISTORY,
    sql.pivots("centres", "history"),
    "SELECT id AS pivot_id, draw, features FROM centres",
)

SAVE_AND_RELOAD_SCORES = sql.build_query(
    tables.HISTORY,
    SENSOR_SCORES,
    sql.classes("result", "scores"),
    "SELECT id, ia, distances, features, classification FROM result",
)

LOAD_SCORES_CSV = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("scores", "history"),
    "SELECT id, features, distances FROM scores",
)
