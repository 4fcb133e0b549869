"""DuckDB reference queries for the neighbourhood predictors and fallbacks."""

from starweave.queries.common_sql import (
    CATALOG,
    IS_USABLE,
    LATEST,
    OVERLAPS,
    SUPPORT,
    pearson_sql,
    published,
)

_USER_CF = f"{LATEST}, {pearson_sql('cf', 'user_id', 'business_id', 'probes')}"

_RATED_NEIGHBORS = f"""
{LATEST}, raters AS (FROM latest), {OVERLAPS},
rated_neighbors AS (
    SELECT user_id, business_id_1 AS business_id, count(*) AS rated, sum(similarity) AS evidence,
           sum(similarity * stars) / sum(similarity) AS prediction
    FROM overlapping JOIN latest ON business_id = business_id_2
    WHERE 10 * shared_raters >= 3 * all_raters GROUP BY 1, 2
)"""

CO_RATED_BUSINESSES = f"""
WITH {_USER_CF}
SELECT u AS user_id, v AS neighbor_id, c AS business_id,
       stars_1 AS user_stars, stars_2 AS neighbor_stars
FROM cf_shared
"""

USER_WEIGHTS = f"""
WITH {_USER_CF}
SELECT u AS user_id, v AS neighbor_id, shared AS co_rated, round(w, 9) AS weight FROM cf_weights
"""

ITEM_PEARSON_PREDICTIONS = f"""
WITH {LATEST}, {pearson_sql("cf", "business_id", "user_id", "probes")}
SELECT seq, user_id, business_id, round(coalesce(prediction, 3.5), 9) AS prediction
FROM probes LEFT JOIN cf_predictions USING (user_id, business_id)
"""

NEAREST_USER_PREDICTIONS = f"""
WITH {_USER_CF},
nearest AS (
    SELECT r, c, d, round(w, 9) AS weight FROM cf_votes WHERE weight > 0 AND v <> r
    QUALIFY row_number() OVER (PARTITION BY r, c ORDER BY weight DESC, v) <= 20
),
answers AS (
    SELECT r AS user_id, c AS business_id, count(weight) AS found,
           mean + coalesce(sum(weight * d) / sum(weight), 0) AS estimate
    FROM cf_targets LEFT JOIN nearest USING (r, c) GROUP BY r, c, mean
)
SELECT seq, user_id, business_id, coalesce(found, 0)::INT AS neighbor_count,
       least(greatest(coalesce(estimate, 3.5), 1), 5) AS prediction
FROM probes LEFT JOIN answers USING (user_id, business_id)
"""

RELAXED_JACCARD_PREDICTIONS = f"""
WITH {_RATED_NEIGHBORS}
SELECT seq, user_id, business_id, coalesce(rated, 0) AS rated_neighbors,
       coalesce(prediction, 3.75) AS prediction
FROM probes LEFT JOIN rated_neighbors USING (user_id, business_id)
"""

NEIGHBOR_RECOMMENDATIONS = f"""
WITH {_RATED_NEIGHBORS}
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id
           ORDER BY round(prediction, 9) DESC, round(evidence, 9) DESC, business_id
       )::INT AS place,
       business_id, round(prediction, 9) AS prediction, round(evidence, 9) AS evidence
FROM rated_neighbors ANTI JOIN latest USING (user_id, business_id) QUALIFY place <= 10
"""

RECOMMENDATION_HIT_RATES = f"""
WITH by_neighbors AS ({NEIGHBOR_RECOMMENDATIONS}), {LATEST},
liked AS (
    SELECT user_id, business_id FROM probes ANTI JOIN latest USING (user_id, business_id)
    WHERE {IS_USABLE} AND user_id IN (SELECT user_id FROM latest)
    GROUP BY ALL HAVING arg_max(stars, seq) >= 4
),
users AS (SELECT user_id, count(*) AS liked_count FROM liked GROUP BY 1),
by_support AS (
    SELECT user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY support DESC, business_id) AS place
    FROM (FROM users, (SELECT business_id, count(*) AS support FROM latest GROUP BY 1))
    ANTI JOIN latest USING (user_id, business_id) QUALIFY place <= 10
),
listed AS (
    FROM (SELECT 'neighbors' AS name, user_id, business_id, place FROM by_neighbors
          UNION ALL SELECT 'popular', * FROM by_support)
    SEMI JOIN users USING (user_id)
    LEFT JOIN (SELECT *, true AS hit FROM liked) USING (user_id, business_id)
),
recommenders(name) AS (VALUES ('neighbors'), ('popular')),
judged AS (
    SELECT name, user_id, liked_count, count(place) AS length, count(hit) AS hits,
           coalesce(1 / min(place) FILTER (hit), 0) AS reciprocal_rank
    FROM (FROM recommenders, users) LEFT JOIN listed USING (name, user_id) GROUP BY ALL
)
SELECT r.name AS recommender, count(user_id) AS user_count,
       count(*) FILTER (length > 0) AS served_count,
       (SELECT count(DISTINCT business_id) FROM listed WHERE name = r.name) AS business_count,
       coalesce(sum(hits), 0)::BIGINT AS hit_count, avg(hits / 10) AS mean_precision,
       avg(hits / liked_count) AS mean_recall, avg(reciprocal_rank) AS mean_reciprocal_rank
FROM recommenders r LEFT JOIN judged USING (name) GROUP BY r.name
"""

CATALOG_FALLBACK = f"""
WITH {SUPPORT}, {CATALOG}
SELECT score_id, coalesce(supports.support, 0) AS support,
       CASE WHEN coalesce(supports.support, 0) <= 3 AND catalog_stars IS NOT NULL THEN 'catalog'
            WHEN isfinite(score) THEN 'model' ELSE 'none' END AS origin,
       CASE origin WHEN 'catalog' THEN catalog_stars WHEN 'model' THEN score END AS prediction
FROM outside_scores LEFT JOIN supports USING (business_id) LEFT JOIN catalog USING (business_id)
"""

PROFILE_PREDICTIONS = f"""
WITH {LATEST}, {CATALOG}, {published("profile", "user_lines", "user_id", "average_stars")},
u AS (SELECT user_id, count(*) AS n, avg(stars) AS mean FROM latest GROUP BY 1),
b AS (SELECT business_id, count(*) AS n, avg(stars) AS mean FROM latest GROUP BY 1),
levels AS (
    SELECT seq, (SELECT avg(stars) FROM latest) AS g, u.mean AS user_mean, b.mean AS business_mean,
           if(coalesce(u.n, 0) <= 3, profile_stars, NULL) AS user_profile,
           if(coalesce(b.n, 0) <= 3, catalog_stars, NULL) AS business_profile
    FROM probes LEFT JOIN u USING (user_id) LEFT JOIN profile USING (user_id)
    LEFT JOIN b USING (business_id) LEFT JOIN catalog USING (business_id)
)
SELECT seq,
       CASE WHEN user_profile IS NOT NULL THEN 'profile'
            WHEN user_mean IS NOT NULL THEN 'ratings' ELSE 'global' END AS user_origin,
       CASE WHEN business_profile IS NOT NULL THEN 'profile'
            WHEN business_mean IS NOT NULL THEN 'ratings' ELSE 'global' END AS business_origin,
       CASE WHEN g IS NOT NULL THEN least(5, greatest(1,
           coalesce(user_profile, user_mean, g) + coalesce(business_profile, business_mean, g) - g
       )) END AS prediction
FROM levels
"""
