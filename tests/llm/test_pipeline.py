"""Tests for each pipeline stage on a synthetic corpus, and for all queries on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starweave.llm.__main__ import get_corpus_queries, main
from starweave.llm.tables import store
from tests.llm.corpus import create_documents_df, generate_random_words, text

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_each_stage_drops_only_expected_documents(spark, as_tables):
    benchmark_words = generate_random_words(99, 20)
    texts = {doc_id: text(generate_random_words(doc_id, 100)) for doc_id in range(30)}
    texts |= {
        30: text(generate_random_words(30, 20_000)),
        40: None,
        41: "",
        42: "1 2 3",
    }
    texts |= {
        50: texts[1],
        51: f"{texts[2]} more",
        60: text(generate_random_words(60, 50), benchmark_words),
    }
    # Fake password, used only in tests.
    texts |= {70: f"{text(generate_random_words(70, 50))} password = k8Vx2mQ9zt"}
    rows = [
        (doc_id, content, "aa", "s", len(content or ""))
        for doc_id, content in texts.items()
    ]
    rows += [rows[0], (None, texts[3], "aa", None, None)]
    rows += [(31, text(generate_random_words(31, 9)), None, None, None)]
    rows += [(43, text(generate_random_words(43, 80, "θε λω γυ ξι")), None, "s", 0)]
    docs = create_documents_df(spark, rows, SCHEMA)
    corpus_dir = as_tables(
        benchmark=create_documents_df(
            spark, [(1, text(benchmark_words))], "item_id BIGINT, text STRING"
        )
    )

    remaining_ids = {row[0] for row in rows}
    dropped_by_stage = {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids - rows_by_id.keys(), set(
            rows_by_id
        )
    assert dropped_by_stage == {
        "language_id": {40, 41, 42, 43},
        "near_dedup": {50, 51, None},
        "decontamination": {60},
        "secret_scan": set(),
    }
    assert docs.count() == len(rows_by_id) and all(
        rows_by_id[doc_id].text == texts[doc_id] for doc_id in range(31)
    )
    assert rows_by_id[70].text.endswith("password = <SECRET>") and rows_by_id[
        70
    ].n_chars == len(rows_by_id[70].text)
    assert {
        row.doc_id for row in pack_stage(spark, docs, corpus_dir).collect()
    } == remaining_ids


def test_redacts_secrets_with_only_id_and_text_columns(spark):
    # Fake password, used only in tests.
    docs = create_documents_df(spark, [(1, "password = k8Vx2mQ9zt")])
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, "")
    assert (
        redacted_df.dtypes == docs.dtypes
        and redacted_df.first().text == "password = <SECRET>"
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "benchmark", "conversations"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["empty_corpus_dir"])
@pytest.mark.parametrize("query", [corpus_pipeline.run, *get_corpus_queries().values()])
def test_queries_return_no_rows_for_empty_tables(query, result):
    assert result.num_rows == 0


@pytest.fixture(scope="module")
def broken_corpus_dir(small_dir, tmp_path_factory):
    """Write the first three rows of each text table, injecting invalid UTF-8 into the text column."""
    corpus_dir = tmp_path_factory.mktemp("broken_corpus")
    texts = pa.array(
        [b"cut \xe2\x82 short and long enough", b"\xff\xfe token=12345678", b"fine"]
    )
    for name in ("documents", "benchmark", "conversations"):
        table = pq.read_table(f"{small_dir}/{name}.parquet")[:3].drop_columns("text")
        malformed_table = table.append_column("text", texts.view(pa.string()))
        pq.write_table(malformed_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["broken_corpus_dir"])
@pytest.mark.parametrize(
    "query",
    [
        query
        for name, query in get_corpus_queries().items()
        if name != "embedding_neighbors"
    ],
)
def test_queries_tolerate_invalid_utf8(query, result):
    assert result.num_rows > 0


def test_cli_publishes_query_result(spark, small_dir, tmp_path, capsys):
    main(["document_shards", small_dir, str(tmp_path)], spark)
    published = pq.read_table(capsys.readouterr().out.strip())
    assert len(published) == len(pq.read_table(f"{small_dir}/documents.parquet"))


def test_pipeline_publishes_each_stage_once(spark, small_dir, tmp_path, capsys):
    run_outputs = []
    for _ in range(2):
        corpus_pipeline.main([small_dir, str(tmp_path)], spark)
        run_outputs.append(capsys.readouterr().out.splitlines())
    assert run_outputs[0] == run_outputs[1] and len(run_outputs[0]) == len(
        corpus_pipeline.STAGES
    )
    *_, filtered_ids, packed_ids = (
        pq.read_table(line.split()[-1])["doc_id"] for line in run_outputs[0]
    )
    assert set(packed_ids.to_pylist()) == set(filtered_ids.to_pylist()) != set()


def test_pipeline_handles_hundreds_of_languages(spark, as_tables):
    rows = [
        (n, text(generate_random_words(n, 40)), f"label{n}", "s", 0) for n in range(400)
    ]
    benchmark_df = create_documents_df(
        spark, [(1, rows[7][1])], "item_id BIGINT, text STRING"
    )
    corpus_dir = as_tables(
        documents=create_documents_df(spark, rows, SCHEMA), benchmark=benchmark_df
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(range(400)) - {7}
