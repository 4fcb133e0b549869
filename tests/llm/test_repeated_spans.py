"""Tests for substring deduplication, using brute-force n-gram counts as the reference."""

import hashlib
import random
from collections import Counter

import pytest

from starweave.llm import queries, repeated_spans
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_words,
    text,
    collect_sorted_tuples,
)
from tests.support import parametrize_query, read_table_records


def brute_force_remove_repeated_spans(rows, window):
    """Yield (doc_id, original word count, remaining words) for each row."""
    tokenized_docs = [tuple((content or "").encode().split()) for _, content in rows]
    ngram_counts = Counter(
        words[i : i + window]
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[words[i : i + window]] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize("window", [1, 6, 35])
def test_span_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared_words = generate_random_words(1, 200)
    texts = [text(rng.choices("abc", k=rng.randrange(40))) for _ in range(25)]
    texts += [
        text(
            generate_random_words(n, 9),
            shared_words[n * 7 :][: 30 + n],
            generate_random_words(-n, 5),
        )
        for n in range(2, 20)
    ]
    texts += [
        text(generate_random_words(30, 30_000), generate_random_words(31, 35)),
        text(generate_random_words(31, 35)),
        text(generate_random_words(32, 34)),
    ]
    texts += [
        text(generate_random_words(32, 34)),
        "z " * window,
        "y " * (window + 1),
        "p q r " * 30,
    ]
    texts += [None, "", " \n"]
    texts += [
        text(generate_random_words(33, 40), ["between"], generate_random_words(33, 40))
    ]
    rows = [
        *enumerate(texts),
        (None, text(generate_random_words(40, 50))),
        *[(3, text(generate_random_words(41, 50)))] * 2,
    ]
    cleaned_rows = repeated_spans.remove_repeated_spans(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.text.encode().split()) for row in cleaned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_remove_repeated_spans(rows, window)
    )
    assert all(
        row.n_removed == row.n_words - len(row.text.split()) for row in cleaned_rows
    )


def test_spans_split_only_at_graph_branches(spark):
    passage = generate_random_words(1, 500)
    rows = [
        (1, text(["one"], passage)),
        (2, text(passage, ["two"])),
        (3, text(passage[:100])),
    ]
    spans_df = repeated_spans.find_repeated_spans(
        create_documents_df(spark, rows), window=10
    )
    assert collect_sorted_tuples(spans_df, "key.doc_id", "spans") == [
        (1, [(1, 101), (92, 501)]),
        (2, [(0, 100), (91, 500)]),
        (3, [(0, 100)]),
    ]


def test_preserves_whitespace_between_remaining_words(spark):
    rows = [(1, " é\n\nA b c\tend \n"), (2, "A  b\nc"), (3, "a b c")]
    cleaned_df = repeated_spans.remove_repeated_spans(
        create_documents_df(spark, rows), window=3
    )
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, " é\n\nend \n"),
        (2, ""),
        (3, "a b c"),
    ]


@parametrize_query(queries.repeated_passages, "medium_dir")
def test_corpus_report_matches_brute_force(data_dir, rows):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(b" ".join(remaining_words)).hexdigest(),
        )
        for doc_id, n_words, remaining_words in brute_force_remove_repeated_spans(
            docs, 35
        )
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)
