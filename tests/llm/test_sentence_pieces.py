"""Tests that the BPE encoder matches the sentencepiece library. Edge-case texts are synthetic."""

import hashlib
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starweave.llm import queries
from starweave.llm.merge_agenda import BPEMergeEncoder
from starweave.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    default_model_path,
    encode_documents,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_words,
    text,
    collect_sorted_tuples,
)
from tests.support import get_executed_plan, read_table_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a",
    "a  b ",
    "▁a",
    "\x00a\n\t",
    "<s></s><unk><0x41>",
    "�",
]
EDGE_CASE_TEXTS += [
    "😀\U0010ffff 漢字かな",
    " " * 1001,
    "a" * 100_001,
    "ab" * 5000,
    "x = [1,2]; // 3.14",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module", params=[0, 10**6], ids=["heap", "side by side"])
def agenda(request, library):
    return BPEMergeEncoder(library, short_chunk=request.param)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("aeinrst é=-.\n", max_size=200) | st.text("a ", max_size=70)
    )
)
def test_both_merge_strategies_match_sentencepiece(library, agenda, texts):
    ids, offsets = agenda.encode(pa.array(map(library.normalize, texts), pa.string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
    ] == library.encode(texts)


def test_encoding_matches_sentencepiece_for_entire_vocabulary(library, agenda):
    texts = [
        library.id_to_piece(token_id).replace("▁", " ") * 2
        for token_id in range(len(library))
    ]
    ids, _ = agenda.encode(pa.array(map(library.normalize, texts), pa.string()))
    assert ids.tolist() == [
        token_id for token_ids in library.encode(texts) for token_id in token_ids
    ]


@pytest.mark.parametrize("with_markers", [True, False])
def test_edge_cases_match_sentencepiece_with_verification_disabled(
    spark, library, with_markers
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (None, "No id."),
        (99, text(generate_random_words(1, 400_000))),
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), with_markers=with_markers, verify=False
    )
    encode_options = {"add_bos": with_markers, "add_eos": with_markers}
    expected = [
        (doc_id, library.encode(content or "", **encode_options))
        for doc_id, content in rows
    ]
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )


def test_encode_decode_round_trips_without_shuffle(spark):
    rows = [
        (n, content)
        for n, content in enumerate(EDGE_CASE_TEXTS[1:])
        if "▁" not in content
    ]
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, rows), with_decoded=True)
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == collect_sorted_tuples(
        decoded_df, "doc_id", "decoded"
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == sort_rows(rows)
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_handles_null_token_ids_invalid_utf8_and_empty_tables(spark):
    encoded_df = create_documents_df(
        spark, [(1, None), (2, b"")], "doc_id BIGINT, ids BINARY"
    )
    assert collect_sorted_tuples(decode_documents(encoded_df), "doc_id", "text") == [
        (1, None),
        (2, ""),
    ]
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert encode_documents(invalid_utf8_df, with_decoded=True).first().decoded == "a�b"
    assert decode_documents(encode_documents(create_documents_df(spark, []))).isEmpty()


def test_verification_detects_mismatch_from_user_defined_symbol():
    model_bytes = Path(default_model_path()).read_bytes()
    # Append "cat!" to the model's pieces as a user-defined symbol, which is not merged by score.
    codec = SentencePieceCodec(model_bytes + b"\x0a\x08\x0a\x04cat!\x18\x04")
    codec.encode(pa.array(["a dog!"]), verify=True)
    with pytest.raises(ValueError, match="differ"):
        codec.encode(pa.array(["a dog!", "a cat!"]), verify=True)


def test_query_digests_match_sentencepiece(spark, library, small_dir):
    def build_expected_row(row):
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        payloads = pack_token_ids(ids), library.decode(ids).encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sort_rows(
        map(build_expected_row, read_table_records(small_dir, "documents"))
    )
    assert (
        collect_sorted_tuples(queries.sentence_piece_round_trip(spark, small_dir))
        == expected
    )
