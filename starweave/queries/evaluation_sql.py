"""DuckDB reference queries for prediction evaluation."""

from starweave.queries.common_sql import (
    BAND_COUNTS,
    CATALOG,
    LATEST_SCORES,
    EVENTS,
    IS_HEADER,
    IS_USABLE,
    LATEST,
    SUPPORT,
    pearson_sql,
    split_lines_sql,
)

ATTACHED_PREDICTIONS = f"""
WITH {LATEST_SCORES}
SELECT scorer, seq, user_id, business_id, prediction
FROM (FROM probes, scorers) LEFT JOIN current_scores USING (scorer, user_id, business_id)
"""

BOUNDED_SCORES = """
SELECT score_id, CASE WHEN NOT isnan(score) THEN least(5, abs(score)) END AS prediction,
       coalesce(prediction <> score, false) AS was_changed
FROM outside_scores
"""

EVALUATION_REPORT = f"""
WITH {LATEST_SCORES}
SELECT scorer, count(error) AS scored_count,
       (SELECT count(*) FROM probes) - count(error) AS unscored_count,
       sqrt(avg(error * error)) AS rmse, {BAND_COUNTS}
FROM scorers LEFT JOIN scored USING (scorer) GROUP BY 1
"""

ERROR_HISTOGRAM = f"""
WITH {LATEST_SCORES}, {SUPPORT},
classed AS (
    SELECT scorer, error, least(floor(error), 4)::INT AS band,
           CASE WHEN support >= 4 THEN 'enough' WHEN support >= 1 THEN 'low' ELSE 'unseen' END
               AS support_class
    FROM scored LEFT JOIN supports USING (business_id)
),
grid AS (
    SELECT scorer, support_class, band::INT AS band
    FROM scorers, (VALUES ('unseen'), ('low'), ('enough')) c(support_class), range(5) b(band)
)
SELECT scorer, support_class, band, count(error) AS probe_count,
       count(error) / nullif(sum(count(error)) OVER (PARTITION BY scorer, support_class), 0)
           AS class_share
FROM grid LEFT JOIN classed USING (scorer, support_class, band) GROUP BY 1, 2, 3
"""

SUPPORT_SWEEP = f"""
WITH {LATEST_SCORES}, {SUPPORT}, {CATALOG},
swept AS (
    SELECT scorer, max_support::INT AS max_support, stars,
           coalesce(support, 0) <= max_support AND catalog_stars IS NOT NULL AS falls_back,
           if(falls_back, catalog_stars, prediction) - stars AS miss
    FROM (FROM scorers, range(11) t(max_support)) LEFT JOIN scored USING (scorer)
    LEFT JOIN supports USING (business_id) LEFT JOIN catalog USING (business_id)
)
SELECT scorer, max_support, count(stars) AS scored_count,
       count(*) FILTER (falls_back) AS fallback_count, sqrt(avg(miss * miss)) AS rmse
FROM swept GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH {LATEST_SCORES},
truth AS (
    FROM probes WHERE {IS_USABLE} AND stars > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1
),
ranked AS (
    SELECT scorer, user_id, stars,
           row_number() OVER (list ORDER BY prediction DESC, business_id) AS place,
           row_number() OVER (list ORDER BY stars DESC) AS ideal
    FROM truth JOIN current_scores USING (user_id, business_id) WHERE prediction IS NOT NULL
    WINDOW list AS (PARTITION BY scorer, user_id)
),
lists AS (
    SELECT scorer, arg_min(stars, place) = max(stars) AS hit,
           sum(stars / log2(place + 1)) FILTER (place <= 5)
               / sum(stars / log2(ideal + 1)) FILTER (ideal <= 5) AS ndcg
    FROM ranked GROUP BY scorer, user_id HAVING count(*) >= 2
)
SELECT scorer, count(*) AS user_count, avg(ndcg) AS mean_ndcg, avg(hit::INT) AS top_hit_rate
FROM lists GROUP BY 1
"""

PREDICTOR_COMPARISON = f"""
WITH {LATEST}, {pearson_sql("users", "user_id", "business_id", "probes")},
{pearson_sql("businesses", "business_id", "user_id", "probes")},
warm AS (
    SELECT stars, (SELECT avg(stars) FROM latest) AS global_mean, user_mean, business_mean,
           u.prediction AS user_cf, b.prediction AS business_cf
    FROM probes JOIN users_predictions u USING (user_id, business_id)
    JOIN businesses_predictions b USING (user_id, business_id)
    JOIN (SELECT user_id, avg(stars) AS user_mean FROM latest GROUP BY 1) USING (user_id)
    JOIN (SELECT business_id, avg(stars) AS business_mean FROM latest GROUP BY 1)
    USING (business_id)
    WHERE isfinite(stars)
),
predictors(predictor) AS (
    VALUES ('global_mean'), ('user_mean'), ('business_mean'), ('user_cf'), ('business_cf')
)
SELECT predictor, count(guess) AS probe_count, sqrt(avg(pow(guess - stars, 2))) AS rmse,
       avg(abs(guess - stars)) AS mae
FROM predictors
LEFT JOIN (UNPIVOT warm ON COLUMNS(* EXCLUDE stars) INTO NAME predictor VALUE guess)
USING (predictor) GROUP BY 1
"""

PROBE_COVERAGE = f"""
WITH {LATEST}, {SUPPORT},
classed AS (
    SELECT probes.*,
           CASE WHEN user_id IS NULL OR business_id IS NULL THEN 'null_id'
                WHEN history IS NULL AND support IS NULL THEN 'unseen_both'
                WHEN history IS NULL THEN 'unseen_user'
                WHEN support IS NULL THEN 'unseen_business'
                WHEN latest.seq IS NOT NULL THEN 'in_training'
                WHEN support <= 3 THEN 'low_support' ELSE 'warm' END AS status
    FROM probes LEFT JOIN latest USING (user_id, business_id) LEFT JOIN supports USING (business_id)
    LEFT JOIN (SELECT user_id, count(*) AS history FROM latest GROUP BY 1) USING (user_id)
),
statuses(status) AS (
    VALUES ('null_id'), ('unseen_both'), ('unseen_user'), ('unseen_business'), ('in_training'),
           ('low_support'), ('warm')
)
SELECT status, count(seq) AS probe_count, count(*) FILTER (isfinite(stars)) AS with_truth,
       count(DISTINCT user_id) AS user_count, count(DISTINCT business_id) AS business_count
FROM statuses LEFT JOIN classed USING (status) GROUP BY 1
"""

CATALOG_GAP = f"""
WITH {LATEST}, {CATALOG},
stats AS (SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM latest GROUP BY 1)
SELECT business_id,
       CASE WHEN n IS NULL THEN 'catalog_only' WHEN line_no IS NULL THEN 'ratings_only'
            ELSE 'both' END AS status,
       coalesce(n, 0) AS rating_count, mean_stars, catalog_stars,
       round(catalog_stars - mean_stars, 9) AS gap,
       coalesce(n, 0) <= 3 AND catalog_stars IS NULL AS fallback_missing
FROM stats FULL JOIN catalog USING (business_id)
"""

HOLDOUT_SPLIT = f"""
WITH winners AS (
    SELECT line_no, user_id, business_id, stars
    FROM {split_lines_sql("train_lines")} WHERE is_valid AND NOT {IS_HEADER}
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY line_no DESC) = 1
),
sides AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC)
                        <= count(*) OVER (PARTITION BY user_id) // 5
                   THEN 'probe' ELSE 'train' END AS dataset
    FROM winners
)
SELECT *, count(*) FILTER (dataset = 'train') OVER (PARTITION BY business_id) AS support FROM sides
"""

# A rating is valid from its arrival until the first superseding event for its pair arrives.
FEED_BACKTEST = f"""
WITH {LATEST}, {EVENTS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY received_at, event_id) AS arrival,
           row_number() OVER (ORDER BY rated_at NULLS FIRST, event_id) AS age
    FROM rated_events
),
versions AS (
    SELECT user_id, business_id, stars, 0 AS arrival, 0 AS age FROM latest
    UNION ALL SELECT user_id, business_id, stars, arrival, age FROM numbered
),
spans AS (
    SELECT v.*, coalesce(min(n.arrival), 9223372036854775807) AS beaten
    FROM versions v LEFT JOIN numbered n
      ON n.user_id = v.user_id AND n.business_id = v.business_id AND n.age > v.age
    GROUP BY ALL
),
known AS (
    SELECT n.event_id, n.stars,
           count(*) FILTER (s.user_id = n.user_id) AS user_count,
           avg(s.stars) FILTER (s.user_id = n.user_id) AS user_mean,
           count(*) FILTER (s.business_id = n.business_id) AS support,
           avg(s.stars) FILTER (s.business_id = n.business_id) AS business_mean,
           coalesce(avg(s.stars), 3.5) AS global_mean
    FROM numbered n LEFT JOIN spans s ON s.arrival < n.arrival AND n.arrival <= s.beaten
    GROUP BY n.event_id, n.stars
)
SELECT *, least(5, greatest(1,
    coalesce(user_mean, global_mean) + coalesce(business_mean, global_mean) - global_mean
)) AS prediction
FROM known
"""
