"""Brute-force DuckDB reference SQL for the corpus queries, limited to columns with exact results.

These statements compare words and vectors directly, whereas the operators use hashes and bounds.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_cte(text_expr: str, pattern: str) -> str:
    """Build the ``words`` CTE: each ``word``, its zero-based ``place`` and the document's ``n_words``."""
    return f"""
    words AS (
        SELECT doc_id, len(found) AS n_words, unnest(found) AS word,
            generate_subscripts(found, 1) - 1 AS place
        FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS found FROM documents)
    )"""


def _ngram_sql(size: int) -> str:
    """Build a window expression for the n-gram of up to ``size`` words starting at the current word."""
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )"""


EMBEDDING_NEIGHBORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT asking.vec_id AS query_id, other.vec_id,
            coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asking.vector, other.vector)]), 0)
                ::BIGINT AS score
        FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
        WHERE asking.vec_id % 50 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
        vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_words_cte(_LOWER_TEXT, _NON_WHITESPACE_PATTERN)},
    shingles AS (
        SELECT DISTINCT doc_id, {_ngram_sql(5)} AS shingle
        FROM words
        QUALIFY place = 0 OR place + 5 <= n_words
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT one.doc_id, other.doc_id AS other_id
        FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
        HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (doc_id) WHERE origin < other_id
    )
    SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATS = f"""
    WITH {_words_cte(_TEXT, _NON_WHITESPACE_PATTERN)},
    windows AS (SELECT *, {_ngram_sql(35)} AS passage FROM words),
    judged AS (
        SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
        FROM windows
    ),
    marked AS (
        SELECT doc_id, place, word,
            bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

BASE_LICENSE_MENTIONS = f"""
    WITH {_words_cte(_LOWER_TEXT, _ALPHANUMERIC_PATTERN)},
    mentions AS (
        SELECT doc_id, place,
            CASE
                WHEN {_ngram_sql(4)} = 'under the mit license' THEN 'mit'
                WHEN {_ngram_sql(4)} = 'apache license version 2' THEN 'apache-2'
                WHEN {_ngram_sql(3)} = 'cc by nc' THEN 'cc-by-nc'
            END AS label
        FROM words
    )
    SELECT doc_id, count(mentions.place) AS n_words, count(mentions.label) AS n_base,
        min(mentions.place) FILTER (mentions.label IS NOT NULL) AS first_word,
        max(mentions.place) FILTER (mentions.label IS NOT NULL) AS last_word,
        coalesce(string_agg(DISTINCT mentions.label, ',' ORDER BY mentions.label), '')
            AS base_labels
    FROM documents LEFT JOIN mentions USING (doc_id)
    GROUP BY doc_id
"""

BENCHMARK_RANKING = f"""
    WITH {_words_cte(_LOWER_TEXT, _ALPHANUMERIC_PATTERN)},
    counts AS (SELECT doc_id, n_words, word, count(*) AS tf FROM words GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT doc_id) AS docs, count(*) AS terms FROM words),
    weights AS (
        SELECT word, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM counts, corpus GROUP BY word, docs
    ),
    asked AS (
        SELECT DISTINCT item_id,
            unnest(regexp_extract_all({_LOWER_TEXT}, '{_ALPHANUMERIC_PATTERN}')) AS word
        FROM benchmark
    ),
    scored AS (
        SELECT item_id, doc_id, sum(
            weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n_words * docs // terms)))
        )::BIGINT AS score
        FROM asked JOIN counts USING (word) JOIN weights USING (word), corpus
        GROUP BY ALL HAVING score > 0
    )
    SELECT item_id,
        row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
        doc_id, score
    FROM scored QUALIFY rank <= 10
"""
