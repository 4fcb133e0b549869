"""Tests for top-k vector search, using brute-force scoring as a reference."""

import math

import numpy as np
import pytest

from starweave.llm import queries
from starweave.llm.vector_search import VectorApproximationFile, top_inner_products
from tests.llm.corpus import create_documents_df, sort_rows, collect_sorted_tuples
from tests.support import create_df, parametrize_query, read_table_records


def brute_force_top_k(query_vectors, vectors, k):
    neighbors = []
    for query_id, query in query_vectors:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return sort_rows(neighbors)


def compute_fixed_point_neighbors(rows):
    vectors = [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    return brute_force_top_k([row for row in vectors if row[0] % 50 == 0], vectors, 5)


@pytest.mark.parametrize(
    ("bits", "page_size", "block_size"), [(6, 8192, 8192), (1, 40, 7), (8, 3, 99)]
)
def test_results_match_brute_force_across_index_layouts(
    spark, bits, page_size, block_size
):
    values = np.random.default_rng(7).integers(-3, 4, (120, 5)).tolist()
    vectors = list(
        enumerate([*values, *[values[0]] * 60, [], [9], [0] * 5, [1] * 5000])
    )
    edge_cases = [vectors[1], (None, [9] * 5), (900, None), (901, [9, None])]
    embeddings_df = create_documents_df(
        spark, vectors + edge_cases, "vec_id BIGINT, embedding ARRAY<INT>"
    )
    queries_df = embeddings_df.filter("vec_id % 5 < 2")
    neighbors_df = top_inner_products(
        queries_df,
        embeddings_df,
        4,
        bits=bits,
        page_size=page_size,
        block_size=block_size,
    )
    assert collect_sorted_tuples(neighbors_df) == brute_force_top_k(
        [row for row in vectors if row[0] % 5 < 2], vectors, 4
    )


def test_quantized_index_is_compact_and_prunes_most_vectors(spark):
    vectors = np.random.default_rng(8).normal(size=(5000, 32))
    vectors[0] = 0
    vectors_df = create_df(
        spark, "id BIGINT, vector ARRAY<DOUBLE>", list(enumerate(vectors))
    )
    index = VectorApproximationFile.build(vectors_df, bits=6, page_size=1000)
    assert sum(len(page.cells) for page in index.pages.collect()) == vectors.size
    candidates = index.search(
        vectors_df.filter("id < 50"), 5, skip_own_id=False
    ).collect()
    for query_id in range(50):
        top_k = sorted(
            (-row.score, row.vec_id) for row in candidates if row.query_id == query_id
        )[:5]
        scores, ids = zip(*top_k)
        assert (
            list(ids)
            == np.argsort(-vectors @ vectors[query_id], kind="stable")[:5].tolist()
        )
        assert scores == pytest.approx(-vectors[list(ids)] @ vectors[query_id])
    assert len(candidates) < 0.02 * 50 * 5000


def test_raises_when_score_overflows_64_bits(spark, as_tables):
    rows = [(0, [2e7]), (1, [1e7]), (2, [-1e7])]
    embeddings_df = create_documents_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    with pytest.raises(Exception, match="overflows 64 bits"):
        queries.embedding_neighbors(spark, as_tables(embeddings=embeddings_df))


def test_skips_invalid_embeddings_and_allows_fewer_than_k_neighbors(spark, as_tables):
    rows = [(0, [0.5, -0.25]), (1, [-0.001, 1.0]), (2, [0.0, 0.0])]
    rows += [(50, None), (100, [math.nan, 1.0])]
    rows += [(3, [math.inf, 1.0]), (4, [None, 1.0]), (-50, [2.0, 2.0])]
    embeddings_df = create_documents_df(
        spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>"
    )
    neighbors_df = queries.embedding_neighbors(
        spark, as_tables(embeddings=embeddings_df)
    )
    assert collect_sorted_tuples(neighbors_df) == compute_fixed_point_neighbors(rows)


@parametrize_query(queries.embedding_neighbors, "medium_dir")
def test_embedding_neighbors_query_matches_brute_force(data_dir, rows):
    embeddings = [
        (row["vec_id"], row["embedding"])
        for row in read_table_records(data_dir, "embeddings")
    ]
    assert sort_rows(map(tuple, rows)) == compute_fixed_point_neighbors(embeddings)
