"""DuckDB SQL for the ingestion and maintenance queries, each written as a full recomputation."""

from starweave.queries.common_sql import (
    CATALOG,
    LATEST_SCORES,
    HAS_IDS,
    IS_HEADER,
    LATEST,
    LATEST_EVENTS,
    OVERLAPS,
    RATERS,
    split_lines_sql,
)

LOADED_RATINGS = f"""
SELECT line_no, file_name, user_id, business_id, stars
FROM {split_lines_sql("train_lines")} WHERE is_valid AND NOT {IS_HEADER}
"""

FILE_AUDIT = f"""
WITH delivered AS (
    SELECT 'train' AS dataset, * FROM train_lines UNION ALL SELECT 'probe', * FROM probe_lines
)
SELECT dataset, file_name,
       CASE WHEN coalesce(stripped, '') = '' THEN 'blank'
            WHEN {IS_HEADER} THEN 'header'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN user_id = '' OR business_id = '' THEN 'empty_id'
            WHEN NOT is_valid THEN 'bad_stars'
            ELSE 'valid' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM {split_lines_sql("delivered")} GROUP BY ALL
"""

LOADED_CATALOG = f"""
WITH {CATALOG}
SELECT business_id, catalog_stars AS stars,
       CASE WHEN json_type(line, '$.review_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(line ->> '$.review_count' AS BIGINT) END AS review_count,
       line_no, versions
FROM catalog
"""

EXPORTED_PREDICTIONS = f"""
WITH {LATEST_SCORES}
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY seq) AS line_position,
       user_id, business_id, prediction
FROM (FROM probes, scorers WHERE {HAS_IDS})
LEFT JOIN current_scores USING (scorer, user_id, business_id)
"""

MERGED_RATINGS = f"""
WITH {LATEST}, {LATEST_EVENTS}
SELECT user_id, business_id, coalesce(newest.stars, latest.stars) AS stars,
       latest.stars AS previous_stars,
       CASE WHEN newest.stars IS NULL THEN 'kept'
            WHEN latest.stars IS NULL THEN 'inserted'
            WHEN latest.stars <> newest.stars THEN 'updated'
            ELSE 'confirmed' END AS outcome
FROM latest FULL JOIN newest USING (user_id, business_id)
"""

BUSINESS_STATS_CHANGES = f"""
SELECT business_id, count(previous_stars) AS count_before, avg(previous_stars) AS mean_before,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) AS count_after, avg(stars) AS mean_after
FROM ({MERGED_RATINGS}) GROUP BY 1 HAVING bool_or(outcome <> 'kept')
"""

_SIMILAR_PAIRS = (
    "FROM overlapping WHERE business_id_1 < business_id_2 AND similarity >= 0.5"
)

SIMILAR_PAIR_CHANGES = f"""
WITH earlier AS (WITH {RATERS}, {OVERLAPS} {_SIMILAR_PAIRS}),
later AS (
    WITH raters AS (
        SELECT user_id, business_id FROM ratings WHERE {HAS_IDS}
        UNION SELECT user_id, business_id FROM rating_feed WHERE {HAS_IDS}
    ), {OVERLAPS} {_SIMILAR_PAIRS}
)
SELECT business_id_1, business_id_2,
       CASE WHEN earlier.similarity IS NULL THEN 'added'
            WHEN later.similarity IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
       earlier.similarity AS similarity_before, later.similarity AS similarity_after
FROM earlier FULL JOIN later USING (business_id_1, business_id_2)
WHERE earlier.similarity IS DISTINCT FROM later.similarity
"""

EXTENDED_DICTIONARY = """
WITH seen AS (
    SELECT business_id, false AS is_new, seq FROM ratings
    UNION ALL SELECT business_id, true, seq FROM probes
),
debuts AS (
    FROM seen WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY is_new, seq) = 1
)
SELECT business_id, row_number() OVER (ORDER BY is_new, seq) - 1 AS idx, is_new FROM debuts
"""

ENCODED_ROWS = f"""
WITH businesses AS ({EXTENDED_DICTIONARY}),
users AS (
    SELECT user_id, row_number() OVER (ORDER BY min(seq)) - 1 AS idx
    FROM ratings WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT dataset, seq, users.idx AS user_idx, businesses.idx AS business_idx,
       users.user_id AS decoded_user_id, businesses.business_id AS decoded_business_id
FROM (SELECT 'train' AS dataset, * FROM ratings UNION ALL SELECT 'probe', * FROM probes) r
LEFT JOIN users ON users.user_id = r.user_id
LEFT JOIN businesses ON businesses.business_id = r.business_id
"""
