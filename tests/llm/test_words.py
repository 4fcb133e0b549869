"""Tests for the Arrow text array helpers, using plain Python as a reference."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starweave.llm.batches import get_bytes_and_offsets, slice_text_batches
from starweave.llm.words import LOWER_ALPHANUMERIC_TABLE, split_words, word_offsets

TEXTS_STRATEGY = st.lists(
    st.text("aZ9é日 \t\n\x0b\r\x1c\x00\xa0-_", max_size=12), min_size=1, max_size=6
)


def to_word_lists(words):
    values = words.values.to_pylist()
    return [values[start:end] for start, end in pairwise(words.bounds)]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    column = pa.array(["sliced away", *texts])[1:]
    words = split_words(column)
    assert to_word_lists(words) == [text.encode().split() for text in texts]
    data, offsets = get_bytes_and_offsets(column)
    for start, word in zip(
        word_offsets(data, offsets), words.values.to_pylist(), strict=True
    ):
        assert data[start:].tobytes().startswith(word)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_alphanumeric_split_preserves_non_ascii_characters(texts):
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert (
        to_word_lists(split_words(pa.array(texts), LOWER_ALPHANUMERIC_TABLE))
        == expected
    )


def test_batch_slicing_preserves_all_rows_without_splitting_texts():
    texts = ["", "a" * 25, "bb", "", "c" * 9, "d"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_text_batches([batch[:0], batch], slice_bytes=10)
    ]
    assert sum(chunks, []) == texts and len(chunks) == 3
