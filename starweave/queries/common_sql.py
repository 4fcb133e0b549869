"""Shared CTEs and SQL fragments for the DuckDB reference queries."""

from starweave.functions.hashing import (
    CLASSIC_MODULUS,
    CLASSIC_MULTIPLIERS,
    CLASSIC_OFFSETS,
)

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_USABLE = f"{HAS_IDS} AND isfinite(stars)"
IS_HEADER = "contains(line, 'user_id, business_id, stars')"

USABLE = f"usable AS (SELECT * FROM ratings WHERE {IS_USABLE})"
RATERS = (
    f"raters AS (SELECT DISTINCT user_id, business_id FROM ratings WHERE {HAS_IDS})"
)
EVENTS = f"rated_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})"

LATEST = f"""
latest AS (
    SELECT * FROM ratings WHERE {IS_USABLE}
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1
)"""

LATEST_EVENTS = f"""
newest AS (
    SELECT * FROM rating_feed WHERE {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC
    ) = 1
)"""

SUPPORT = f"""
supports AS (
    SELECT business_id, count(DISTINCT user_id) AS support FROM ratings WHERE {IS_USABLE} GROUP BY 1
)"""

LATEST_SCORES = f"""
current_scores AS (
    SELECT scorer, user_id, business_id, CASE WHEN isfinite(score) THEN score END AS prediction
    FROM outside_scores WHERE scorer IS NOT NULL AND {HAS_IDS}
    QUALIFY row_number() OVER (PARTITION BY scorer, user_id, business_id ORDER BY score_id DESC) = 1
),
scorers AS (SELECT DISTINCT scorer FROM current_scores),
scored AS (
    SELECT *, abs(prediction - stars) AS error
    FROM probes JOIN current_scores USING (user_id, business_id)
    WHERE isfinite(stars) AND prediction IS NOT NULL
)"""

BAND_COUNTS = ", ".join(
    f"count(error) FILTER (least(floor(error), 4) = {band}) AS band_{band}"
    for band in range(5)
)

# All business pairs that share a rater, in both directions. Requires a raters CTE.
OVERLAPS = """
sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM raters),
overlapping AS (
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2,
           count(*) AS shared_raters, a.size + b.size - count(*) AS all_raters,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
)"""

WIDE_FAMILY = """
family AS (
    SELECT k, 1 + (1103515245 * k * k * k + 12345) % 2147483646 AS a,
           (1664525007 * k * k + 1013904223) % 2147483647 AS b, 2147483647 AS m
    FROM range(1, 31) t(k)
)"""

CLASSIC_FAMILY = f"""
family AS (
    SELECT k, {list(CLASSIC_MULTIPLIERS)}[k] AS a, {list(CLASSIC_OFFSETS)}[k] AS b,
           {CLASSIC_MODULUS} AS m
    FROM range(1, 31) t(k)
)"""


def minhash_values_sql(source: str) -> str:
    """Build CTEs for each business's MinHash ``value`` per hash function ``k``.

    Requires the ``raters`` and ``family`` CTEs.
    """
    return f"""
    numbers AS (
        SELECT user_id, row_number() OVER (ORDER BY min(seq)) - 1 AS x
        FROM {source} WHERE user_id IS NOT NULL GROUP BY 1
    ),
    minimums AS (
        SELECT business_id, k, min((a * x + b) % m) AS value
        FROM raters JOIN numbers USING (user_id), family GROUP BY ALL
    )"""


def split_lines_sql(table: str) -> str:
    """Build a subquery that parses rating lines, with ``stripped``, ``fields`` and ``is_valid``."""
    return rf"""(
        SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS stripped,
               string_split(stripped, ',') AS fields,
               fields[1] AS user_id, fields[2] AS business_id,
               try_cast(trim(fields[3], '''') AS DOUBLE) AS stars,
               coalesce(
                   fields[1] <> '' AND fields[2] <> ''
                   AND regexp_full_match(trim(fields[3], ''''), '[0-9]+(\.[0-9]+)?'), false
               ) AS is_valid
        FROM {table}
    )"""


def published(name: str, table: str, key: str, field: str) -> str:
    """Build CTEs for the latest JSON record per ``key``.

    The numeric ``field`` is extracted as ``<name>_stars``.
    """
    return f"""
    {name}_objects AS MATERIALIZED (SELECT * FROM {table} WHERE json_valid(line)),
    {name} AS (
        SELECT line ->> '$.{key}' AS {key}, line, line_no,
               CASE WHEN json_type(line, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (line ->> '$.{field}')::DOUBLE END AS {name}_stars,
               count(*) OVER (PARTITION BY {key}) AS versions
        FROM {name}_objects WHERE json_type(line, '$.{key}') = 'VARCHAR'
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no DESC) = 1
    )"""


CATALOG = published("catalog", "business_lines", "business_id", "stars")


def pearson_sql(prefix: str, row: str, col: str, probes_table: str) -> str:
    """Build CTEs for Pearson weights between ``row`` values, neighbour votes and predictions.

    Requires a ``latest`` CTE.
    """
    return f"""
    {prefix}_cells AS (
        SELECT {row} AS r, {col} AS c, stars, avg(stars) OVER (PARTITION BY {row}) AS mean,
               stars - mean AS d
        FROM latest
    ),
    {prefix}_targets AS (
        SELECT DISTINCT r, {col} AS c, mean FROM {probes_table} JOIN {prefix}_cells ON r = {row}
        WHERE {col} IN (SELECT c FROM {prefix}_cells)
    ),
    {prefix}_shared AS (
        SELECT p.u, p.v, x.c, x.stars AS stars_1, y.stars AS stars_2, x.d AS d1, y.d AS d2
        FROM (SELECT DISTINCT t.r AS u, n.r AS v
              FROM {prefix}_targets t JOIN {prefix}_cells n USING (c)) p
        JOIN {prefix}_cells x ON x.r = p.u JOIN {prefix}_cells y ON y.r = p.v AND y.c = x.c
    ),
    {prefix}_weights AS (
        SELECT u, v, count(*) AS shared,
               coalesce(sum(d1 * d2) / nullif(sqrt(sum(d1 * d1)) * sqrt(sum(d2 * d2)), 0), 0) AS w
        FROM {prefix}_shared GROUP BY u, v
    ),
    {prefix}_votes AS (
        SELECT t.r, t.c, v, w, n.d
        FROM {prefix}_targets t JOIN {prefix}_cells n USING (c)
        JOIN {prefix}_weights ON u = t.r AND v = n.r
    ),
    {prefix}_predictions AS (
        SELECT r AS {row}, c AS {col}, mean + coalesce(sum(w * d) / sum(abs(w)), 0) AS prediction
        FROM {prefix}_targets
        LEFT JOIN (SELECT * FROM {prefix}_votes WHERE abs(w) >= 1e-9) USING (r, c)
        GROUP BY r, c, mean
    )"""


def bias_sweeps_sql(num_iterations: int = 5) -> str:
    """Build the per-fold ``user_biases`` and ``business_biases`` CTEs.

    Requires a ``training`` CTE.
    """
    ctes = [
        "centred AS (SELECT *, avg(stars) OVER (PARTITION BY fold) AS mean FROM training)",
        "user_0 AS (SELECT DISTINCT fold, user_id, 0.0::DOUBLE AS bias FROM training)",
    ]
    for iteration in range(1, num_iterations + 1):
        for kind, other, other_iter in (
            ("business", "user", iteration - 1),
            ("user", "business", iteration),
        ):
            ctes.append(f"""
            {kind}_{iteration} AS (
                SELECT fold, {kind}_id, count(*) AS rating_count, any_value(mean) AS mean,
                       sum(stars - centred.mean - o.bias) / (1.2 * count(*)) AS bias
                FROM centred JOIN (SELECT fold, {other}_id, bias FROM {other}_{other_iter}) o
                USING (fold, {other}_id) GROUP BY fold, {kind}_id
            )""")
    ctes += [
        f"{kind}_biases AS (FROM {kind}_{num_iterations})"
        for kind in ("user", "business")
    ]
    return ",\n".join(ctes)
