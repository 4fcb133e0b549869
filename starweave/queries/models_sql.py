"""DuckDB reference queries for the bias model, with its iterations unrolled into CTEs."""

from starweave.queries.common_sql import IS_USABLE, LATEST, bias_sweeps_sql

FITTED_BIASES = f"training AS (SELECT *, 0 AS fold FROM ratings WHERE {IS_USABLE}), {bias_sweeps_sql()}"

BIAS_TABLE = f"""
WITH {FITTED_BIASES}
SELECT 'user' AS kind, user_id AS entity_id, rating_count, round(bias, 9) AS bias,
       mean AS global_mean
FROM user_biases
UNION ALL SELECT 'business', business_id, rating_count, round(bias, 9), mean FROM business_biases
"""

CROSS_VALIDATION = f"""
WITH {LATEST},
folds AS (SELECT fold::INT AS fold FROM range(5) t(fold)),
training AS (FROM latest JOIN folds ON (seq % 5 + 5) % 5 <> fold),
{bias_sweeps_sql()},
totals AS (
    SELECT fold, count(stars) AS train_count, avg(stars) AS mean
    FROM folds LEFT JOIN training USING (fold) GROUP BY 1
),
tested AS (
    SELECT fold, train_count, stars, totals.mean,
           totals.mean + coalesce(u.bias, 0) + coalesce(b.bias, 0) AS raw,
           CASE WHEN raw < 1 THEN 1 WHEN raw > 5 THEN 5 ELSE raw END AS prediction
    FROM totals LEFT JOIN (SELECT *, (seq % 5 + 5) % 5 AS fold FROM latest) USING (fold)
    LEFT JOIN user_biases u USING (fold, user_id)
    LEFT JOIN business_biases b USING (fold, business_id)
)
SELECT fold, train_count, count(stars) AS test_count, sqrt(avg(pow(prediction - stars, 2))) AS rmse,
       sqrt(avg(pow(mean - stars, 2))) AS mean_only_rmse
FROM tested GROUP BY ALL
"""
