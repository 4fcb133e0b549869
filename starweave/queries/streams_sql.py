"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from starweave.queries.common_sql import (
    BAND_COUNTS,
    EVENTS,
    IS_HEADER,
    LATEST_EVENTS,
    SUPPORT,
    USABLE,
    split_lines_sql,
)
from starweave.queries.models_sql import FITTED_BIASES

_RATED_DAY = "make_timestamp(epoch_us(rated_at))::DATE AS rated_day"

INGESTED_FILES = f"""
WITH sorted AS (
    SELECT *, NOT is_valid AND (coalesce(stripped, '') = '' OR {IS_HEADER}) AS is_skipped
    FROM {split_lines_sql("train_lines")}
)
SELECT file_name, count(*) FILTER (is_valid) AS loaded_count,
       count(*) FILTER (is_skipped) AS skipped_count,
       count(*) FILTER (NOT is_valid AND NOT is_skipped) AS rejected_count,
       coalesce(sum(stars) FILTER (is_valid), 0) AS stars_total
FROM sorted GROUP BY 1
"""

LATEST_RATINGS = f"""
WITH {EVENTS}, {LATEST_EVENTS}
SELECT user_id, business_id, stars, rated_at, event_id, versions
FROM newest JOIN (SELECT user_id, business_id, count(*) AS versions FROM rated_events GROUP BY ALL)
USING (user_id, business_id)
"""

DAILY_STATS = f"""
WITH {EVENTS}
SELECT business_id, {_RATED_DAY}, count(*) AS rating_count, sum(stars) AS stars_total,
       avg(stars) AS mean_stars,
       count(*) FILTER (received_at > rated_at + INTERVAL 1 HOUR) AS late_count
FROM rated_events WHERE rated_at IS NOT NULL GROUP BY ALL
"""

PROMOTIONS = f"""
WITH {EVENTS}, {USABLE}, {SUPPORT},
newcomers AS (
    SELECT business_id, user_id, min(rated_at) AS since
    FROM rated_events ANTI JOIN usable USING (user_id, business_id)
    WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT business_id, coalesce(support, 0) AS raters_before, raters_before + count(*) AS raters_after,
       list(since ORDER BY since)[4 - raters_before] AS promoted_at
FROM newcomers LEFT JOIN supports USING (business_id)
GROUP BY business_id, support HAVING raters_before <= 3 AND raters_after >= 4
"""

BASELINE_PREDICTIONS = f"""
WITH {FITTED_BIASES},
estimates AS (
    SELECT seq, user_id, business_id,
           (SELECT avg(stars) FROM training) + coalesce(u.bias, 0) + coalesce(b.bias, 0) AS raw
    FROM probes LEFT JOIN user_biases u USING (user_id)
    LEFT JOIN business_biases b USING (business_id)
)
SELECT * EXCLUDE raw, CASE WHEN raw < 1 THEN 1 WHEN raw > 5 THEN 5 ELSE raw END AS prediction
FROM estimates
"""

DAILY_ERRORS_CTE = f"""
WITH {EVENTS},
matches AS (
    SELECT scorer, {_RATED_DAY}, abs(score - stars) AS error
    FROM outside_scores JOIN rated_events USING (user_id, business_id)
    WHERE scorer IS NOT NULL AND isfinite(score)
      AND rated_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOUR
)
SELECT scorer, rated_day, count(*) AS match_count, sqrt(avg(error * error)) AS rmse, {BAND_COUNTS}
FROM matches GROUP BY 1, 2
"""
