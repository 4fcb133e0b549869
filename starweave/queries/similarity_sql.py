"""DuckDB SQL for the similarity queries. All overlapping pairs are compared without pruning."""

from starweave.queries.common_sql import (
    CLASSIC_FAMILY,
    LATEST,
    OVERLAPS,
    RATERS,
    WIDE_FAMILY,
    minhash_values_sql,
)

CLASSIC_SIGNATURES = f"""
WITH {RATERS}, {CLASSIC_FAMILY}, {minhash_values_sql("ratings")}
SELECT business_id, rater_count, list(value::BIGINT ORDER BY k) AS signature
FROM minimums JOIN (SELECT business_id, count(*) AS rater_count FROM raters GROUP BY 1)
USING (business_id) GROUP BY ALL
"""

BUCKETS = f"""
WITH {RATERS}, {WIDE_FAMILY}, {minhash_values_sql("ratings")}
SELECT *, count(*) OVER (PARTITION BY band, hash_1, hash_2) AS bucket_size
FROM (SELECT business_id, ((k - 1) // 2)::INT AS band,
             arg_min(value, k) AS hash_1, arg_max(value, k) AS hash_2
      FROM minimums GROUP BY ALL)
"""

CANDIDATE_PAIRS = f"""
WITH buckets AS ({BUCKETS})
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*)::INT AS shared_bands
FROM buckets a JOIN buckets b USING (band, hash_1, hash_2)
WHERE a.business_id < b.business_id GROUP BY ALL
"""

BANDING_SWEEP = f"""
WITH {RATERS}, {OVERLAPS}, {WIDE_FAMILY}, {minhash_values_sql("ratings")},
widths(rows_per_band) AS (VALUES (2), (3), (5)),
bands AS (
    SELECT rows_per_band, business_id, (k - 1) // rows_per_band AS band,
           list(value ORDER BY k) AS hashes
    FROM minimums, widths GROUP BY ALL
),
candidates AS (
    SELECT DISTINCT rows_per_band AS width, a.business_id AS business_id_1,
           b.business_id AS business_id_2
    FROM bands a JOIN bands b USING (rows_per_band, band, hashes)
    WHERE a.business_id < b.business_id
),
counts AS (
    SELECT rows_per_band, threshold_pct,
           (SELECT count(*) FROM candidates WHERE width = rows_per_band) AS candidate_pairs,
           (SELECT count(*) // 2 FROM overlapping
            WHERE 100 * shared_raters >= threshold_pct * all_raters) AS true_pairs,
           (SELECT count(*) FROM overlapping JOIN candidates USING (business_id_1, business_id_2)
            WHERE width = rows_per_band AND 100 * shared_raters >= threshold_pct * all_raters
           ) AS found_pairs
    FROM widths, (VALUES (30), (50)) t(threshold_pct)
)
SELECT *, found_pairs / nullif(true_pairs, 0) AS recall,
       found_pairs / nullif(candidate_pairs, 0) AS hit_rate
FROM counts
"""

REQUESTED_JACCARD = f"""
WITH {RATERS},
sets AS (SELECT business_id, list(user_id) AS members FROM raters GROUP BY 1)
SELECT request_id, coalesce(len(a.members), 0) AS raters_1, coalesce(len(b.members), 0) AS raters_2,
       coalesce(len(list_intersect(a.members, b.members)), 0) AS shared_raters,
       shared_raters / nullif(raters_1 + raters_2 - shared_raters, 0) AS similarity
FROM pair_requests
LEFT JOIN sets a ON a.business_id = business_id_1 LEFT JOIN sets b ON b.business_id = business_id_2
"""

REQUESTED_COSINE = """
WITH last_vectors AS (
    SELECT business_id, features::DOUBLE[] AS v FROM business_vectors
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
),
vectors AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN v])) AS norm FROM last_vectors
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND norm > 0
)
SELECT request_id, business_id_1, business_id_2,
       CASE WHEN len(a.v) = len(b.v) THEN round(
           list_sum([a.v[i] * b.v[i] FOR i IN range(1, len(a.v) + 1)]) / (a.norm * b.norm), 9
       ) END AS cosine
FROM pair_requests
LEFT JOIN vectors a ON a.business_id = business_id_1
LEFT JOIN vectors b ON b.business_id = business_id_2
"""

JACCARD_PAIRS = f"""
WITH {RATERS}, {OVERLAPS} FROM overlapping WHERE business_id_1 < business_id_2 AND similarity >= 0.5
"""

COSINE_PAIRS = f"""
WITH {LATEST},
cells AS (SELECT *, sqrt(sum(stars * stars) OVER (PARTITION BY business_id)) AS norm FROM latest)
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS shared_raters,
       round(sum(a.stars * b.stars) / (a.norm * b.norm), 9) AS cosine
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id < b.business_id
WHERE a.norm > 0 AND b.norm > 0 GROUP BY 1, 2, a.norm, b.norm HAVING cosine >= 0.5
"""

SIMILAR_USERS = f"""
WITH {RATERS},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM raters QUALIFY size >= 3)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*) AS shared_businesses,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.size, b.size HAVING shared_businesses >= 3 AND similarity >= 0.5
"""

SIMILARITY_GROUPS = f"""
WITH RECURSIVE {RATERS}, {OVERLAPS},
links AS MATERIALIZED (FROM overlapping WHERE similarity >= 0.5),
reached(business_id, other) AS (
    SELECT business_id_1, business_id_1 FROM links
    UNION SELECT business_id, business_id_2 FROM reached JOIN links ON business_id_1 = other
)
SELECT business_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE business_id_1 = business_id) AS link_count
FROM reached GROUP BY 1
"""

ONE_SIDED_NEIGHBORS = f"""
WITH {RATERS}, {OVERLAPS}
SELECT business_id_1 AS business_id, business_id_2 AS neighbor_id,
       if(business_id_2 > business_id_1, 'forward', 'inverse') AS direction, similarity
FROM overlapping WHERE 10 * shared_raters >= 3 * all_raters
QUALIFY direction = min(direction) OVER (PARTITION BY business_id_1)
"""

TOP_SIMILAR = f"""
WITH {RATERS}, {OVERLAPS}
SELECT business_id_1 AS business_id,
       row_number() OVER (
           PARTITION BY business_id_1 ORDER BY similarity DESC, business_id_2
       )::INT AS place,
       business_id_2 AS neighbor_id, shared_raters, similarity
FROM overlapping QUALIFY place <= 10
"""

BUSINESS_CORRELATIONS = f"""
WITH {LATEST},
cells AS (SELECT *, stars - avg(stars) OVER (PARTITION BY business_id) AS d FROM latest)
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS shared_raters,
       round(coalesce(
           sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d)) * sqrt(sum(b.d * b.d)), 0), 0
       ), 9) AS weight
FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""
