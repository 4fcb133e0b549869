"""DuckDB reference queries for ID indexes, membership sets and rating statistics."""

from starweave.queries.common_sql import HAS_IDS, LATEST, RATERS, USABLE

ID_DICTIONARIES = """
SELECT kind, entity_id, min(seq) AS first_seq,
       row_number() OVER (PARTITION BY kind ORDER BY min(seq)) - 1 AS idx
FROM (SELECT 'user' AS kind, user_id AS entity_id, seq FROM ratings
      UNION ALL SELECT 'business', business_id, seq FROM ratings)
WHERE entity_id IS NOT NULL GROUP BY kind, entity_id
"""

DEDUPED_RATINGS = f"""
WITH {USABLE}
SELECT user_id, business_id, arg_max(stars, seq) AS stars, min(seq) AS first_seq,
       max(seq) AS last_seq, count(*) AS versions
FROM usable GROUP BY ALL
"""

RATER_PAGES = f"""
WITH {RATERS},
paged AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS rater_count,
           (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS page
    FROM raters
)
SELECT business_id, page::INT AS page_no, list(user_id ORDER BY user_id) AS raters, rater_count
FROM paged GROUP BY ALL
"""

USER_BUSINESS_SETS = f"""
WITH {RATERS}
SELECT user_id, list(business_id ORDER BY business_id) AS businesses, count(*) AS business_count
FROM raters GROUP BY 1
"""

USER_BUSINESS_PAGES = f"""
WITH paged AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS business_count,
           (row_number() OVER (PARTITION BY user_id ORDER BY business_id) - 1) // 1000 AS page
    FROM (SELECT DISTINCT user_id, business_id FROM imported_ratings WHERE {HAS_IDS})
)
SELECT user_id, page::INT AS page_no, list(business_id ORDER BY business_id) AS businesses,
       business_count
FROM paged GROUP BY ALL
"""

_STATS_AGGREGATES = (
    "count(*) AS rating_count, sum(stars) AS stars_total, avg(stars) AS mean_stars"
)

USER_STATS = f"WITH {LATEST} SELECT user_id, {_STATS_AGGREGATES} FROM latest GROUP BY 1"

BUSINESS_STATS = f"""
WITH {LATEST} SELECT business_id, {_STATS_AGGREGATES}, count(*) <= 3 AS low_support FROM latest GROUP BY 1
"""

DEGREE_PROFILE = f"""
WITH {RATERS},
degrees AS (
    SELECT 'user' AS kind, count(*) AS degree FROM raters GROUP BY user_id
    UNION ALL SELECT 'business', count(*) FROM raters GROUP BY business_id
)
SELECT kind, pow(2, floor(log2(degree + 0.5)))::BIGINT AS degree_from, count(*) AS entity_count,
       sum(degree)::BIGINT AS pair_count, max(degree) AS max_degree,
       sum(degree) / (SELECT count(*) FROM raters) AS pair_share
FROM degrees GROUP BY 1, 2
"""
