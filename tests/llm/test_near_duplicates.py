"""Tests for near-duplicate grouping, using all-pairs Jaccard similarity as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starweave.llm import near_duplicates, queries
from starweave.llm.near_duplicates import connected_components
from starweave.llm.shingles import MinHashConfig
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_words,
    text,
    collect_sorted_tuples,
)
from tests.support import create_df, parametrize_query, read_table_records

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def extract_shingles(content):
    words = (content or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_duplicates(rows):
    shingles = {doc_id: extract_shingles(content) for doc_id, content in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


@pytest.fixture(scope="module")
def hard_rows():
    """Return edge cases: near-threshold groups, a long chain, shared boilerplate and short texts."""
    rng = random.Random(4)
    texts = [
        text(apply_random_edits(generate_random_words(1, 120), rng.randint(1, 3), rng))
        for _ in range(80)
    ]
    texts += [
        text(generate_random_words(2, 800)[start : start + 100])
        for start in range(0, 700, 12)
    ]
    texts += [
        text(generate_random_words(3, 60), generate_random_words(n, rng.randint(6, 25)))
        for n in range(10, 70)
    ]
    texts += [
        text(generate_random_words(4, 34)),
        text(generate_random_words(4, 44)),
        text(generate_random_words(5, 33)),
        text(generate_random_words(5, 44)),
    ]
    texts += [
        text(generate_random_words(6, 30_000)),
        text(apply_random_edits(generate_random_words(6, 30_000), 100, rng)),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "x " * 50,
        "x " * 9,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_size", [512, 8])
def test_groups_match_brute_force_for_any_block_size(spark, hard_rows, block_size):
    docs = create_documents_df(spark, hard_rows)
    groups_df = near_duplicates.find_near_duplicate_groups(docs, block_size=block_size)
    assert collect_sorted_tuples(groups_df, *COLUMNS) == brute_force_near_duplicates(
        hard_rows
    )


@parametrize_query(queries.near_duplicate_documents, "small_dir")
def test_corpus_groups_match_brute_force(data_dir, rows):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(data_dir, "documents")
    ]
    assert sort_rows(map(tuple, rows)) == brute_force_near_duplicates(docs)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    duplicate_text = text(generate_random_words(1, 30))
    unique_text = text(generate_random_words(2, 30))
    rows = [
        (2, duplicate_text),
        (2, duplicate_text),
        (5, duplicate_text),
        (3, "short"),
        (3, unique_text),
        (None, "no id"),
        (4, None),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(
        create_documents_df(spark, rows)
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        create_documents_df(spark, [(2, duplicate_text), (3, unique_text), (4, None)])
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHashConfig()
    texts = [
        text(generate_random_words(seed, n_words))
        for seed in range(300)
        for n_words in (154, 204)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    matches = signatures[0::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.mean(axis=1).std() == pytest.approx(
        np.sqrt(0.75 * 0.25 / 128), rel=0.2
    )


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(-5000, 5000), 400)
    path, star = nodes[:150], nodes[150:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        (None, 1),
        path[:2],
    ]
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    ]
    components_df = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    assert collect_sorted_tuples(components_df) == sort_rows(expected)
