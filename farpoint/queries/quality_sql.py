"""Reference SQL defining the expected results of the queries in ``quality``."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables

_SCORES_CTES = f"{tables.HISTORY},\n{sql.cell_scores('scores', 'history')}"

SCORE_STATS = sql.build_query(
    _SCORES_CTES,
    """SELECT count(*) AS n_points, min(ia) AS min_ia, max(ia) AS max_ia, avg(ia) AS mean_ia,
        stddev_samp(ia) AS stddev_ia, mean_ia + 3 * stddev_ia AS threshold
    FROM scores""",
)

CLASSIFY_SIGMA = sql.build_query(
    _SCORES_CTES,
    sql.classes("result", "scores", "2"),
    "SELECT id, ia, classification FROM result",
)

SIGMA_CLIP_THRESHOLD = sql.build_query(
    _SCORES_CTES,
    sql.classes("pass1", "(SELECT ia FROM scores)"),
    *(
        sql.classes(
            f"pass{round_no}", f"(SELECT ia FROM pass{round_no - 1} WHERE NOT flagged)"
        )
        for round_no in range(2, 11)
    ),
    "passes AS ("
    + " UNION ALL ".join(
        f"""SELECT {round_no} AS round_no, count(*) AS n_points, max(threshold) AS threshold,
            count(*) FILTER (flagged) AS n_removed FROM pass{round_no}"""
        for round_no in range(1, 11)
    )
    + ")",
    "SELECT * FROM passes QUALIFY lag(n_removed, 1, 1) OVER (ORDER BY round_no) > 0",
)

CONFUSION_MATRIX = sql.build_query(
    _SCORES_CTES,
    sql.classes("result", "scores"),
    f"SELECT sensor_id, {sql.CONFUSION_COUNTS} FROM result GROUP BY sensor_id",
)

QUALITY_METRICS = sql.build_query(
    _SCORES_CTES,
    sql.classes("result", "scores"),
    sql.with_rates(f"SELECT {sql.CONFUSION_COUNTS} FROM result"),
)

RANKING_QUALITY = sql.build_query(
    _SCORES_CTES,
    """anomalies AS (
        SELECT avg((sign(a.ia - b.ia) + 1) / 2) FILTER (b.label = 0) AS outscored,
            avg(b.label) FILTER (b.ia >= a.ia) AS precise
        FROM scores a, scores b WHERE a.label = 1 AND b.label IN (0, 1) GROUP BY a.id)""",
    """SELECT count(*) AS n_anomalies, (SELECT count(*) FROM scores WHERE label = 0) AS n_normal,
        avg(outscored) AS roc_auc, avg(precise) AS average_precision
    FROM anomalies""",
)

SWEEP_SIGMAS = sql.build_query(
    _SCORES_CTES,
    "runs AS (SELECT ia, label, step / 2 AS sigmas FROM scores, range(13) steps(step))",
    sql.classes("result", "runs", "sigmas", per="sigmas"),
    f"SELECT sigmas, max(threshold) AS threshold, {sql.CONFUSION_COUNTS} FROM result GROUP BY sigmas",
)

LEARN_SIGMA_THRESHOLD = sql.build_query(
    _SCORES_CTES,
    f"""runs AS (
        SELECT ia, label, {sql.uniform_hash("split")} < 0.6 AS training, step / 4 AS sigmas
        FROM scores, range(25) steps(step))""",
    sql.classes("result", "runs", "sigmas", per="sigmas"),
    f"""best AS (
        SELECT sigmas FROM (SELECT sigmas, {sql.CONFUSION_COUNTS} FROM result WHERE training GROUP BY sigmas)
        ORDER BY coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) DESC, sigmas DESC LIMIT 1)""",
    f"""SELECT sigmas, max(threshold) AS threshold, {sql.CONFUSION_COUNTS}
    FROM result JOIN best USING (sigmas) WHERE NOT training GROUP BY sigmas""",
)


def _two_phase_run_ctes(name: str, source_query: str) -> str:
    return f"""{name}_points AS ({source_query}),
    {sql.two_phase_scores(f"{name}_scores", f"{name}_points")},
    {sql.classes(name, f"{name}_scores")}"""


SAMPLE_QUALITY_REPORT = sql.build_query(
    tables.LABELLED,
    *(
        _two_phase_run_ctes(
            f"run{percent}",
            f"FROM labelled WHERE {sql.uniform_hash('sample')} < {percent / 100}",
        )
        for percent in (70, 80, 90, 100)
    ),
    sql.with_rates(
        " UNION ALL ".join(
            f"SELECT {percent / 100}::DOUBLE AS fraction, {sql.CONFUSION_COUNTS} FROM run{percent}"
            for percent in (70, 80, 90, 100)
        )
    ),
)

ONLINE_VS_TWO_PHASE_REPORT = sql.build_query(
    tables.LABELLED,
    sql.split("batches", "labelled", 5),
    sql.online_scores("scores", "batches"),
    sql.classes("online", "scores", per="step"),
    *(
        _two_phase_run_ctes(f"run{step}", f"FROM batches WHERE batch_no <= {step}")
        for step in range(5)
    ),
    sql.with_rates(
        f"SELECT step AS batch_no, 'online' AS detector, {sql.CONFUSION_COUNTS} FROM online GROUP BY step"
        + "".join(
            f" UNION ALL SELECT {step}, 'two_phase', {sql.CONFUSION_COUNTS} FROM run{step}"
            for step in range(5)
        )
    ),
)
