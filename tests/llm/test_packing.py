"""Tests that tokenization matches the reference tokenizer and sequence packing is lossless."""

import json
import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starweave.llm import packing, queries, tokenizing
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_words,
    text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import create_df, parametrize_query, read_table_records

TEXT_FRAGMENTS = [
    *" \n\t\xa0 \x85.,:;?'1!×éß日я😀",
    "word",
    "Zo",
    "'s",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*'"#%(*-=@|ÿ', " and"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.CachingEncoder(
        Path(tokenizing.default_tokenizer_path()).read_text(), True
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=20
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(ids_of, texts)
    ]


@pytest.mark.parametrize("merges_the_gap", [False, True])
def test_batch_of_uncached_words_matches_reference_tokenizer(merges_the_gap):
    config = json.loads(Path(tokenizing.default_tokenizer_path()).read_text())
    if merges_the_gap:
        model = config["model"]
        model["vocab"]["aÿ"] = 60_000
        model["merges"].insert(
            0, "a ÿ" if isinstance(model["merges"][0], str) else ["a", "ÿ"]
        )
    sample = text(
        generate_random_words(1, 500),
        ["12", "größer?!", "l'eau"],
        generate_random_words(2, 500, "é ка ÿ ñ o"),
    )
    ids, _ = tokenizing.CachingEncoder(json.dumps(config), True).encode(
        pa.array([sample])
    )
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    assert (
        ids.tolist() == reference_tokenizer.encode(sample, add_special_tokens=False).ids
    )


def test_tokenizer_with_normalizer_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sample = "Two  WORDS, é."
    piece = tokenizing.tokenize_pieces(
        create_documents_df(spark, [(1, sample)]), 64, path, 9
    ).first()
    expected = Tokenizer.from_file(path).encode(sample, add_special_tokens=False).ids
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 9]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
@settings(deadline=None)
def test_patterns_match_worst_fit_decreasing_packing(histogram):
    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        bins.sort()
        bins.append(bins.pop(0) + length if bins and bins[0] + length <= 24 else length)
    patterns = packing.plan_patterns(histogram, 24)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(bins)
    assert (
        Counter(n for pattern in patterns for n in pattern.lengths * pattern.sequences)
        == histogram
    )


def test_packed_sequences_preserve_all_document_tokens(spark, ids_of):
    rows = [(n, text(generate_random_words(n, n))) for n in range(40)]
    rows += [
        (50, None),
        (51, text(generate_random_words(1, 20_000))),
        (None, "no id"),
        rows[3],
        (4, "other text"),
    ]
    pieces_df = with_clashing_columns(
        tokenizing.tokenize_pieces(create_documents_df(spark, rows), 64)
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    actual = []
    for sequence in packing.build_sequences(packed_df, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        actual += [
            (s.doc_id, s.start, ids[s.offset :][: s.length]) for s in sequence.segments
        ]
    encoded = [(doc_id, [*ids_of(content), 0]) for doc_id, content in rows]
    expected = [
        (doc_id, start, ids[start:][:64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    rows = [(1, 0, 8), (2, 0, 9), (3, 0, None), (4, 0, 0)]
    packed_df = packing.pack_pieces(
        create_df(spark, "doc_id BIGINT, start BIGINT, length INT", rows), 8
    )
    assert collect_sorted_tuples(packed_df, "doc_id", "sequence_id") == [
        (1, 0),
        (2, None),
        (3, None),
        (4, None),
    ]


@parametrize_query(queries.packed_pieces, "medium_dir")
def test_corpus_packing_is_lossless_with_low_padding(data_dir, rows, ids_of):
    docs = read_table_records(data_dir, "documents")
    encoded = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 0], "<u4") for doc in docs
    }
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    for row in sorted(rows, key=lambda row: row.start):
        ids = encoded[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(ids))
        assert row.ids_crc32 == zlib.crc32(ids[row.start :][: row.length])
        doc_offsets[row.doc_id] += row.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)
