"""Test automaton-based BM25 against a brute-force reference, using synthetic texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starweave.llm.lexical_search import (
    BM25Config,
    _split_into_blocks,
    _extract_item_terms,
    rank_documents,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_words,
    text,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def extract_terms(content):
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", content or "")
    return [term.encode().lower() for term in terms]


def brute_force_bm25(docs, items, k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(content))) for doc_id, content in docs
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    n_docs = sum(bool(counts) for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, content in items:
        query_terms[item_id].update(extract_terms(content))

    def score_term(term, counts):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 100 - b + b * counts.total() * n_docs // total_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))

    ranked = []
    for item_id, terms in query_terms.items():
        hits = [
            (doc_id, sum(score_term(t, c) for t in terms & c.keys()))
            for doc_id, c in doc_term_counts
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        ]
    return sort_rows(ranked)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    docs = [
        (n, text(generate_random_words(n % 150, rng.choice([1, 30, 200]), "ka lo mi")))
        for n in range(400)
    ]
    rng.shuffle(docs)
    return docs, [
        (n, text(generate_random_words(-n, rng.randint(1, 12), "ka lo mi nu")))
        for n in range(30)
    ]


@pytest.mark.parametrize(("k", "k1", "b"), [(10, 8, 90), (1, 12, 75), (500, 0, 0)])
def test_rankings_match_brute_force(spark, corpus, k, k1, b):
    docs, items = corpus
    tables = create_documents_df(spark, docs).repartition(5), create_documents_df(
        spark, items, ITEMS_SCHEMA
    )
    assert collect_sorted_tuples(
        rank_documents(*tables, k, BM25Config(k1, b))
    ) == brute_force_bm25(docs, items, k, k1, b)


def test_item_blocks_respect_size_limit_and_preserve_rankings(spark, corpus):
    docs, items = corpus
    items = [*items, (99, text(generate_random_words(99, 300)))]
    tables = create_documents_df(spark, docs), create_documents_df(
        spark, items, ITEMS_SCHEMA
    )
    assert collect_sorted_tuples(
        rank_documents(*tables, block_bytes=1500)
    ) == brute_force_bm25(docs, items)
    blocks = [
        block.collect()
        for block in _split_into_blocks(_extract_item_terms(tables[1]), 1500)
    ]
    assert len(blocks) > 2
    for block in blocks:
        has_single_item = len({row.item_id for row in block}) == 1
        assert has_single_item or sum(len(row.term) for row in block) <= 1500


def test_matches_only_whole_terms_and_ranks_edge_case_rows(spark):
    docs = [
        (1, "cat"),
        (2, "concatenate cats"),
        (3, "CAT,cat;cat_cat"),
        (4, "ca"),
        (5, "t"),
    ]
    docs += [(6, None), (7, ""), (8, " .! "), (None, "cat"), (1, "cat"), (9, "Été cat")]
    docs += [
        (10, "été 42"),
        (11, "dog " * 300_000 + "cat"),
        (-(2**63), "cat"),
        (12, "a\x00cat"),
    ]
    items = [
        (1, "Cat cat"),
        (2, None),
        (3, "..."),
        (4, "ÉTÉ"),
        (4, "été"),
        (None, "42 dog"),
    ]
    items += [(5, "unheard"), (1, "Cat cat")]
    ranked = rank_documents(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
    )
    assert collect_sorted_tuples(ranked) == brute_force_bm25(docs, items)
    ranked_doc_ids = [
        row.doc_id for row in ranked.filter("item_id = 1").orderBy("rank").collect()
    ]
    assert ranked_doc_ids == [3, -(2**63), 1, 1, 12, None, 11]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "cat")]), ([(1, "cat")], []), ([(1, None)], [(1, "cat")])],
)
def test_inputs_without_terms_return_no_rows(spark, docs, items):
    ranked = rank_documents(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
    )
    assert ranked.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert ranked.isEmpty()


def test_large_score_ties_are_broken_by_doc_id(spark):
    docs = spark.range(60_000).selectExpr(
        "-id AS doc_id", "IF(id % 3 = 0, 'cat', 'dog') AS text"
    )
    ranked = rank_documents(
        docs,
        create_documents_df(spark, [(n, "cat") for n in range(50)], ITEMS_SCHEMA),
        k=2,
    )
    assert Counter(collect_sorted_tuples(ranked, "rank", "doc_id")) == {
        (1, -59_997): 50,
        (2, -59_994): 50,
    }
