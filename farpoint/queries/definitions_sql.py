"""Brute-force reference implementations of the detectors in DuckDB SQL.

The CTE builders return common table expressions, the last of which has the given ``name``. A
distance is an expression over the ``features`` of two rows aliased ``a`` and ``b``.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one query."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def _abs_diff_terms(width: int) -> list[str]:
    return [f"abs(a.features[{i}] - b.features[{i}])" for i in range(1, width + 1)]


def manhattan(width: int = 12) -> str:
    """Return the Manhattan distance expression for ``width`` features."""
    return "(" + " + ".join(_abs_diff_terms(width)) + ")"


def euclidean(width: int = 12) -> str:
    """Return the Euclidean distance expression for ``width`` features."""
    return (
        "sqrt("
        + " + ".join(f"{diff} * {diff}" for diff in _abs_diff_terms(width))
        + ")"
    )


def round_to_nine_decimals(expr: str) -> str:
    """Round ``expr`` half-up to nine decimals using binary floating-point arithmetic."""
    return f"(floor({expr} * 1e9 + 0.5) / 1e9)"


MANHATTAN = manhattan()
EUCLIDEAN = euclidean()
CHEBYSHEV = f"greatest({', '.join(_abs_diff_terms(12))})"
# Decimal literals keep sums of this distance exact.
BANDED_DISTANCE = """(0.2 * abs(a.features[1] - b.features[1])::INTEGER + CASE
    WHEN abs(a.features[2] - b.features[2]) <= 50 THEN 0
    WHEN abs(a.features[2] - b.features[2]) >= 2000 THEN 0.8 ELSE 0.4 END)"""

CONFUSION_COUNTS = """count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label NOT IN (0, 1) OR (label = 1 AND NOT flagged)) AS fn"""


def id_hash(salt: str, seed: int = 18029682) -> str:
    """Return the seeded 32-bit hash of ``id``."""
    return f"('0x' || md5('{seed}:{salt}:' || id::VARCHAR)[1:8])::BIGINT"


def uniform_hash(salt: str, seed: int = 18029682) -> str:
    """Return ``id_hash`` scaled to [0, 1)."""
    return f"({id_hash(salt, seed)} / 4294967296::DOUBLE)"


def total(distances: str) -> str:
    """Sum a list from left to right and cast the result to a double."""
    return f"coalesce(list_sum({distances})::DOUBLE, 0)"


def split(name: str, source: str, num_batches: int) -> str:
    """Add a hash-based ``batch_no`` to ``source``."""
    batch_no = f"greatest(0, floor(10 * {uniform_hash('split')})::INTEGER + {num_batches} - 10)"
    return f"{name} AS (SELECT *, {batch_no} AS batch_no FROM {source})"


def pivots(
    name: str, source: str, fraction: float = 0.001, seed: int = 18029682
) -> str:
    """Sample random pivots from ``source``, keeping their hash value as ``draw``."""
    return f"""{name} AS (
        SELECT * FROM (SELECT id, {uniform_hash("pivot", seed)} AS draw, features FROM {source})
        QUALIFY draw < {fraction} OR row_number() OVER (ORDER BY draw, id) = 1)"""


def assign_cells(
    name: str, source: str, centres: str, distance: str = MANHATTAN
) -> str:
    """Add the nearest ``pivot_id`` in ``centres`` and its ``pivot_distance`` to ``source``."""
    return f"""{name} AS (
        SELECT a.*, b.id AS pivot_id, {distance} AS pivot_distance FROM {source} a, {centres} b
        QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY pivot_distance, b.id DESC) = 1)"""


def knn_scores(
    name: str, left: str, right: str, distance: str, on: str = "true", k: int = 5
) -> str:
    """Add to ``left`` its k smallest ``distances`` to matching ``right`` rows and their sum ``ia``."""
    return f"""{name}_lists AS (
        SELECT a.id, min({distance}, {k}) AS found FROM {left} a JOIN {right} b ON {on}
        GROUP BY a.id),
    {name} AS (
        SELECT {left}.*, coalesce(found, []) AS distances, {total("found")} AS ia
        FROM {left} LEFT JOIN {name}_lists USING (id))"""


def cell_scores(
    name: str,
    source: str,
    distance: str = MANHATTAN,
    k: int = 5,
    centres: str = "",
    **pivot_kwargs,
) -> str:
    """Compute the pivot detector's scores, using ``centres`` if given or random pivots otherwise."""
    ctes = [] if centres else [pivots(f"{name}_pivots", source, **pivot_kwargs)]
    cells = f"{name}_cells"
    ctes += [
        assign_cells(cells, source, centres or f"{name}_pivots", distance),
        knn_scores(
            name, cells, cells, distance, "a.pivot_id = b.pivot_id AND a.id <> b.id", k
        ),
    ]
    return ",\n".join(ctes)


def online_scores(name: str, source: str) -> str:
    """Compute the online detector's scores after each ``step``, a ``batch_no`` of ``source``."""
    return f"""{name}_present AS (
        SELECT step, p.id, p.features, p.batch_no = step AS arrives,
            step = (SELECT min(batch_no) FROM {source}) AS is_start
        FROM (SELECT DISTINCT batch_no AS step FROM {source}), {source} p WHERE p.batch_no <= step),
    {name}_pivots AS (
        SELECT * FROM (
            SELECT *, {uniform_hash("pivot")} AS draw FROM {name}_present WHERE is_start OR NOT arrives)
        QUALIFY draw < 0.001 OR row_number() OVER (PARTITION BY step ORDER BY draw, id) = 1),
    {name}_cells AS (
        SELECT a.*, b.id AS pivot_id FROM {name}_present a JOIN {name}_pivots b USING (step)
        QUALIFY row_number() OVER (PARTITION BY step, a.id ORDER BY {MANHATTAN}, b.id DESC) = 1),
    {name}_found AS (
        SELECT step, a.id, min({MANHATTAN}, 5) AS found
        FROM {name}_cells a JOIN {name}_cells b USING (step, pivot_id)
        WHERE a.id <> b.id AND (a.is_start OR a.arrives <> b.arrives) GROUP BY step, a.id),
    {name}_lists AS (
        SELECT p.step, p.id, list_sort(flatten(list(coalesce(found, []))))[1:5] AS distances
        FROM {name}_present p LEFT JOIN {name}_found f ON f.id = p.id AND f.step <= p.step
        GROUP BY p.step, p.id),
    {name} AS (
        SELECT step, p.*, distances, {total("distances")} AS ia
        FROM {source} p JOIN {name}_lists USING (id))"""


def final_online_scores(name: str, source: str) -> str:
    """Filter ``online_scores`` to the last step."""
    return f"""{online_scores(f"{name}_steps", source)},
    {name} AS (SELECT * FROM {name}_steps WHERE step = (SELECT max(batch_no) FROM {source}))"""


def block_scores(
    name: str, source: str, distance: str = EUCLIDEAN, block: str = ""
) -> str:
    """Score rows within the ``block`` column, or random blocks by default, including self-matches."""
    random_block = (
        f"{id_hash('block')} % (SELECT ceil(count(*) / 1000)::BIGINT FROM {source})"
    )
    blocks = f"{name}_blocks"
    return f"""{blocks} AS (SELECT *, {block or random_block} AS block FROM {source}),
    {knn_scores(name, blocks, blocks, distance, "a.block IS NOT DISTINCT FROM b.block")}"""


def refined_scores(
    name: str, local_scores: str, distance: str = EUCLIDEAN, percent: int = 10
) -> str:
    """Rescore the top ``percent`` against all rows, giving ``local_ia``, ``refined`` and ``ia``."""
    return f"""{name}_top AS (
        SELECT id, features FROM {local_scores}
        QUALIFY row_number() OVER (ORDER BY ia DESC, id) <= count(*) OVER () * {percent} // 100),
    {knn_scores(f"{name}_exact", f"{name}_top", local_scores, distance)},
    {name} AS (
        SELECT l.* EXCLUDE (ia), l.ia AS local_ia, e.id IS NOT NULL AS refined,
            coalesce(e.ia, l.ia) AS ia
        FROM {local_scores} l LEFT JOIN {name}_exact e ON l.id = e.id)"""


def two_phase_scores(
    name: str, source: str, distance: str = EUCLIDEAN, block: str = ""
) -> str:
    """Apply ``block_scores`` followed by ``refined_scores``."""
    local_ctes = block_scores(f"{name}_local", source, distance, block)
    return f"{local_ctes},\n{refined_scores(name, f'{name}_local', distance)}"


def classes(name: str, scores: str, sigmas: str = "3", per: str = "") -> str:
    """Add ``threshold``, ``flagged`` and ``classification``, optionally partitioned by ``per``."""
    return f"""{name} AS (
        SELECT *, coalesce(ia > threshold, false) AS flagged,
            CASE WHEN flagged THEN 'anomaly' ELSE 'normal' END AS classification
        FROM (
            SELECT *, greatest(avg(ia) OVER everyone, min(ia) OVER everyone)
                + {sigmas} * stddev_samp(ia) OVER everyone AS threshold
            FROM {scores} WINDOW everyone AS ({f"PARTITION BY {per}" if per else ""})))"""


def with_rates(counts_query: str) -> str:
    """Add accuracy, precision, recall, specificity and F1 to a SELECT of ``CONFUSION_COUNTS``."""

    def basis_points(numerator: str, denominator: str) -> str:
        return (
            f"(20000 * ({numerator}) + {denominator}) // nullif(2 * ({denominator}), 0)"
        )

    return f"""SELECT * EXCLUDE (a, p, r, s), a / 100 AS accuracy, p / 100 AS "precision",
        r / 100 AS recall, s / 100 AS specificity,
        coalesce((4 * p * r + p + r) // nullif(2 * (p + r), 0), 0) / 100 AS f1
    FROM (
        SELECT *, {basis_points("tp + tn", "tp + tn + fp + fn")} AS a,
            coalesce({basis_points("tp", "tp + fp")}, 0) AS p, {basis_points("tp", "tp + fn")} AS r,
            {basis_points("tn", "tn + fp")} AS s
        FROM ({counts_query}))"""
