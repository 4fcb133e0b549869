"""DuckDB reference queries for the end-to-end file jobs that produce exact results."""

from starweave.queries.common_sql import (
    CLASSIC_FAMILY,
    IS_HEADER,
    OVERLAPS,
    minhash_values_sql,
    pearson_sql,
    split_lines_sql,
)

_INPUT_CTES = f"""
latest AS (
    SELECT user_id, business_id, stars FROM {split_lines_sql("train_lines")} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no DESC) = 1
),
asked AS (
    SELECT line_no, user_id, business_id, stars FROM {split_lines_sql("probe_lines")} WHERE is_valid
)"""

# Business pairs that share a rater and an LSH bucket, in both directions. Requires a parsed CTE.
_CLASSIC_CANDIDATES = f"""
raters AS (SELECT DISTINCT user_id, business_id FROM parsed),
{OVERLAPS}, {CLASSIC_FAMILY}, {minhash_values_sql("parsed")},
bands AS (
    SELECT business_id, (k - 1) // 2 AS band, list(value ORDER BY k) AS hashes
    FROM minimums GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT business_id_1, business_id_2, similarity
    FROM overlapping
    JOIN bands a ON a.business_id = business_id_1
    JOIN bands b ON b.business_id = business_id_2 AND b.band = a.band AND b.hashes = a.hashes
)"""

CLASSIC_SIMILAR_PAIRS = f"""
WITH parsed AS (
    SELECT line_no AS seq, user_id, business_id FROM {split_lines_sql("train_lines")}
    WHERE NOT {IS_HEADER} AND user_id <> '' AND business_id <> ''
),
{_CLASSIC_CANDIDATES}
FROM candidates WHERE business_id_1 < business_id_2 AND similarity >= 0.5
"""

CLASSIC_LSH_PREDICTIONS = f"""
WITH {_INPUT_CTES},
parsed AS (
    SELECT line_no AS seq, user_id, business_id FROM {split_lines_sql("train_lines")} WHERE is_valid
),
{_CLASSIC_CANDIDATES},
neighbors AS (
    SELECT business_id_1 AS business_id, business_id_2 AS neighbor_id, similarity
    FROM candidates WHERE similarity >= 0.3
    QUALIFY rank() OVER (PARTITION BY business_id_1 ORDER BY business_id_2 < business_id_1) = 1
)
SELECT a.*, count(neighbor_id) AS neighbor_count,
       if(bool_and(h.stars IS NOT NULL AND a.user_id <= neighbor_id),
          sum(similarity * h.stars) / sum(similarity), 3.75) AS prediction
FROM asked a LEFT JOIN neighbors n ON n.business_id = a.business_id
LEFT JOIN latest h ON h.user_id = a.user_id AND h.business_id = neighbor_id
GROUP BY ALL
"""

USER_CF_PREDICTIONS = f"""
WITH {_INPUT_CTES}, {pearson_sql("cf", "user_id", "business_id", "asked")}
SELECT asked.*, round(coalesce(prediction, 3.5), 9) AS prediction
FROM asked LEFT JOIN cf_predictions USING (user_id, business_id)
"""

ITEM_CF_PREDICTIONS = f"""
WITH {_INPUT_CTES},
means AS (SELECT business_id, avg(stars) AS mean FROM latest GROUP BY 1),
weighed AS (
    SELECT line_no, mean, h.stars,
           bool_or(abs(h.stars - mean) >= 1e-12)
               OVER (PARTITION BY line_no ORDER BY h.business_id) AS counts
    FROM asked JOIN means USING (business_id) JOIN latest h USING (user_id)
),
answers AS (
    SELECT line_no, coalesce(avg(stars) FILTER (counts), mean) AS prediction
    FROM weighed GROUP BY line_no, mean
)
SELECT asked.*, coalesce(prediction, 3.5) AS prediction FROM asked LEFT JOIN answers USING (line_no)
"""
