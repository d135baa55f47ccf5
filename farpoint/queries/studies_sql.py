"""Reference SQL for the queries in ``studies``. Each run of a study is computed independently."""

from farpoint.queries import definitions_sql as sql
from farpoint.queries import inputs_sql as tables


def _union_and_classify_runs(
    parameter: str, values: list[str], columns: str = "id, label, ia"
) -> str:
    """Build SQL that unions ``run0``, ``run1``, ... and classifies rows per parameter value."""
    union_sql = " UNION ALL ".join(
        f"SELECT {value} AS {parameter}, {columns} FROM run{run_index}"
        for run_index, value in enumerate(values)
    )
    return sql.classes("result", f"({union_sql})", per=parameter)


def _report_query(parameter: str) -> str:
    return f"SELECT {parameter}, max(threshold) AS threshold, {sql.CONFUSION_COUNTS} FROM result GROUP BY 1"


SWEEP_K = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("scores", "history", k=30),
    f"""runs AS (
        SELECT k, label, {sql.total("distances[1:k]")} AS ia
        FROM scores, (VALUES (1), (3), (5), (10), (30)) choices(k))""",
    sql.classes("result", "runs", per="k"),
    _report_query("k"),
)

_PIVOT_FRACTIONS = (0.0005, 0.001, 0.01)
SWEEP_PIVOT_FRACTION = sql.build_query(
    tables.HISTORY,
    *(
        sql.cell_scores(f"run{n}", "history", fraction=fraction)
        for n, fraction in enumerate(_PIVOT_FRACTIONS)
    ),
    _union_and_classify_runs(
        "pivot_fraction",
        [f"{fraction}::DOUBLE" for fraction in _PIVOT_FRACTIONS],
        "pivot_id, label, ia, count(*) OVER (PARTITION BY pivot_id) AS cell_size",
    ),
    f"""SELECT pivot_fraction, count(DISTINCT pivot_id) AS n_cells, max(cell_size) AS largest_cell,
        {sql.CONFUSION_COUNTS}
    FROM result GROUP BY pivot_fraction""",
)

_REFINE_PERCENTS = (0, 1, 5, 10)
SWEEP_REFINE_FRACTION = sql.build_query(
    tables.HISTORY,
    sql.block_scores("blocks", "history"),
    *(
        sql.refined_scores(f"run{n}", "blocks", percent=percent)
        for n, percent in enumerate(_REFINE_PERCENTS)
    ),
    _union_and_classify_runs("refine_percent", list(map(str, _REFINE_PERCENTS))),
    _report_query("refine_percent"),
)

_BATCH_COUNTS = (1, 5, 10)
SWEEP_BATCH_COUNT = sql.build_query(
    tables.HISTORY,
    *(
        sql.split(f"batches{n}", "history", count)
        for n, count in enumerate(_BATCH_COUNTS)
    ),
    *(
        sql.final_online_scores(f"run{n}", f"batches{n}")
        for n in range(len(_BATCH_COUNTS))
    ),
    _union_and_classify_runs("n_batches", list(map(str, _BATCH_COUNTS))),
    f"SELECT n_batches, {sql.CONFUSION_COUNTS} FROM result GROUP BY n_batches",
)

COMPARE_DISTANCES = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("run0", "history", sql.MANHATTAN),
    sql.cell_scores("run1", "history", sql.round_to_nine_decimals(sql.EUCLIDEAN)),
    sql.cell_scores("run2", "history", sql.CHEBYSHEV),
    _union_and_classify_runs("metric", ["'manhattan'", "'euclidean'", "'chebyshev'"]),
    _report_query("metric"),
)

_SEEDS = (12341234, 83272864, 18029682)
SEED_STABILITY = sql.build_query(
    tables.HISTORY,
    *(
        sql.cell_scores(f"run{n}", "history", seed=seed)
        for n, seed in enumerate(_SEEDS)
    ),
    _union_and_classify_runs("seed", list(map(str, _SEEDS))),
    """SELECT id, (count(*) FILTER (flagged))::INTEGER AS n_flags, min(ia) AS min_ia,
        max(ia) AS max_ia
    FROM result GROUP BY id HAVING n_flags > 0""",
)

COMPARE_DETECTORS = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("in_cells", "history"),
    sql.two_phase_scores("in_phases", "history"),
    sql.classes("one", "in_cells"),
    sql.classes("other", "in_phases"),
    """SELECT id, one.ia AS pivot_ia, other.ia AS two_phase_ia,
        CASE WHEN NOT other.flagged THEN 'pivot' WHEN NOT one.flagged THEN 'two_phase'
            ELSE 'both' END AS flagged_by
    FROM one JOIN other USING (id) WHERE one.flagged OR other.flagged""",
)

INCREMENTAL_VS_RECOMPUTE = sql.build_query(
    tables.HISTORY_AND_BATCH,
    sql.final_online_scores("folded", "together"),
    sql.cell_scores("recomputed", "together"),
    sql.classes("one", "folded"),
    sql.classes("other", "recomputed"),
    """SELECT id, one.ia AS incremental_ia, other.ia AS recomputed_ia,
        CASE WHEN one.flagged THEN 'incremental' ELSE 'recomputed' END AS flagged_by
    FROM one JOIN other USING (id) WHERE one.flagged <> other.flagged""",
)

PIVOT_SCORE_ERROR = sql.build_query(
    tables.HISTORY,
    sql.cell_scores("in_cells", "history"),
    sql.knn_scores("exact", "history", "history", sql.MANHATTAN, "a.id <> b.id"),
    """SELECT pivot_id, count(*) AS n_points,
        count(*) FILTER (abs(in_cells.ia - exact.ia) > 0.000001) AS n_inexact,
        avg(in_cells.ia) AS mean_ia, avg(exact.ia) AS mean_exact
    FROM in_cells JOIN exact USING (id) GROUP BY pivot_id""",
)
