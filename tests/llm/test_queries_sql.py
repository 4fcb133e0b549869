"""Tests that the exact corpus queries match their reference SQL. Edge-case texts are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starweave.llm import queries, queries_sql
from tests.llm.corpus import generate_random_words, text
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.embedding_neighbors: queries_sql.EMBEDDING_NEIGHBORS,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.TEXTS_WITHOUT_REPEATS,
    queries.license_scan: queries_sql.BASE_LICENSE_MENTIONS,
    queries.benchmark_search: queries_sql.BENCHMARK_RANKING,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    base_words = generate_random_words(1, 200)
    passage = generate_random_words(2, 35)
    # Each text is a near-duplicate of the next, but not of the one after that.
    chain = [text(base_words[start : start + 100]) for start in range(0, 100, 10)]
    texts = [None, "", " \t\r\n", "One two", "one\x0bTWO ", "Été", "été", "a b", *chain]
    texts += [
        text(passage, ["x"]),
        text(["y"], passage),
        text(passage[1:]),
        "la " * 36,
        "lo " * 35,
    ]
    texts += [
        "CC-BY-NC; under the MIT\nLicense",
        "Apache License, Version 2.0",
        "cc by ncé",
    ]
    vectors = {
        0: [0.5, -0.25],
        1: [1.0, 1.0],
        2: [1.0, 1.0],
        3: [],
        4: [0.3],
        -50: [-0.001, 2.0],
    }
    vectors |= {50: None, 100: [math.nan, 1.0], 5: [math.inf, 1.0], 6: [None, 1.0]}
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    items = [
        None,
        "?!",
        "ONE, two",
        "été la",
        "license",
        text(base_words[40:60]),
        text(passage),
    ]
    tables = {
        "benchmark": pa.table({"item_id": [1, 2, 3, 3, None, 4, 5], "text": items}),
        "documents": pa.table({"doc_id": range(len(texts), 0, -1), "text": texts}),
        "embeddings": pa.table({"vec_id": list(vectors), "embedding": embeddings}),
    }
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, data_dir, result):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert expected.num_rows
    assert_same_rows(
        result.select(expected.column_names).to_pylist(), expected.to_pylist()
    )
