"""Test language identification by held-out accuracy, using synthetic languages."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import language, queries
from tests.llm.corpus import (
    create_documents_df,
    generate_random_words,
    text,
    collect_sorted_tuples,
)
from tests.support import parametrize_query, read_table_records

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# The first language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi nu pe ra"),
    ("aa", "ка ло ми ну пе ра"),
    ("bb", "sch ung ei ber tz ach"),
    ("cc", "eau oi é que ment aux"),
]


def sample(doc_ids, word_count_fn=lambda n: 2 + n % 60):
    doc_languages = ((n, *LANGUAGE_SYLLABLES[n % 4]) for n in doc_ids)
    return [
        (n, text(generate_random_words(n, word_count_fn(n), syllables)), lang)
        for n, lang, syllables in doc_languages
    ]


def predict_languages(spark, model, texts):
    docs = create_documents_df(spark, list(enumerate(texts)))
    return [row.guess for row in model.identify(docs).orderBy("row.doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "dd"),
        (2, "no label", None),
        *sample([2]) * 200,
    ]
    return language.fit_language_model(
        create_documents_df(spark, sample(range(400)) + edge_cases, SCHEMA)
    )


def test_unseen_texts_of_any_length_are_identified_and_accepted(spark, model):
    rows = sample(range(1000, 1100)) + sample(range(2000, 2004), lambda n: 50_000)
    predictions = predict_languages(spark, model, [content for _, content, _ in rows])
    assert [prediction.lang for prediction in predictions] == [
        lang for *_, lang in rows
    ]
    assert all(
        0 < prediction.score <= 1 and not prediction.rejected
        for prediction in predictions
    )


def test_each_script_of_a_language_gets_a_centroid(spark, model):
    long_texts = [content for _, content, _ in sample([3000, 3001], lambda n: 500)]
    docs = create_documents_df(spark, sample(range(400)), SCHEMA)
    single_centroid_model = language.fit_language_model(docs, centroids_per_language=1)
    # A single centroid lies between two unrelated scripts, lowering scores by a factor of ~sqrt(2).
    pairs = zip(
        predict_languages(spark, model, long_texts),
        predict_languages(spark, single_centroid_model, long_texts),
    )
    assert all(per_script.score > 1.25 * shared.score for per_script, shared in pairs)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, model):
    unknown_texts = [
        text(generate_random_words(1, 80, "θε λω γυ ξι")),
        text(generate_random_words(2, 80, "xq zw jy vf qq")),
    ]
    *unknown_predictions, null, empty, digits = predict_languages(
        spark, model, [*unknown_texts, None, "", "12 + 3 → 15"]
    )
    assert all(
        prediction.rejected and prediction.lang in ("aa", "bb", "cc")
        for prediction in unknown_predictions
    )
    assert null == empty == digits == ("und", 0.0, True)


def test_filtering_returns_rows_unchanged(spark, model):
    valid_rows = [
        (None, text(generate_random_words(7, 30, LANGUAGE_SYLLABLES[2][1])))
    ] * 2
    filtered_docs = language.filter_identified_languages(
        create_documents_df(spark, [*valid_rows, (2, None), (3, "!!!")]), model
    )
    assert collect_sorted_tuples(filtered_docs) == collect_sorted_tuples(
        create_documents_df(spark, valid_rows)
    )


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    empty_model = language.fit_language_model(
        create_documents_df(spark, [(1, "words", None)], SCHEMA)
    )
    assert predict_languages(spark, empty_model, ["words", "1"]) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    texts = [None, "θε λω", *(content for _, content, _ in sample(range(5000, 5020)))]
    for saved in (
        model,
        language.fit_language_model(create_documents_df(spark, [], SCHEMA)),
    ):
        saved.save(spark, str(tmp_path))
        loaded = language.LanguageModel.load(spark, str(tmp_path))
        assert predict_languages(spark, loaded, texts) == predict_languages(
            spark, saved, texts
        )


def compute_dense_counts(content):
    encoded = f" {content} ".encode()
    counts = np.zeros(language.NUM_FEATURES)
    for ngram_size in (2, 3, 4):
        for start in range(len(encoded) - ngram_size + 1):
            counts[
                int.from_bytes(encoded[start : start + ngram_size]) * 2654435761 % 2**32
                >> 16
            ] += 1
    return counts


@pytest.mark.parametrize("centroids_per_block", [256, 4])
def test_scores_match_dense_cosine_similarity_with_alphabetical_tie_break(
    spark, centroids_per_block
):
    # Each language has too few texts for a second centroid, and two have identical texts.
    rows = sample(range(40))
    rows += [(doc_id, content, "ba") for doc_id, content, lang in rows if lang == "bb"]
    count_matrix = np.array([compute_dense_counts(content) for _, content, _ in rows])
    idf = 1 + np.log((1 + len(rows)) / (1 + (count_matrix > 0).sum(axis=0)))

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    def compute_tfidf(counts):
        return normalize((1 + np.log(counts.clip(1))) * idf * (counts > 0))

    languages = ["aa", "ba", "bb", "cc"]
    labels = np.array([lang for *_, lang in rows])
    centroids = [
        normalize(sum(map(compute_tfidf, count_matrix[labels == lang])))
        for lang in languages
    ]
    docs = create_documents_df(spark, rows, SCHEMA)
    texts = [row[1] for row in sample(range(100, 140))]
    model = language.fit_language_model(docs, centroids_per_block=centroids_per_block)
    for content, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        similarities = [
            compute_tfidf(compute_dense_counts(content)) @ centroid
            for centroid in centroids
        ]
        assert prediction[:2] == (
            languages[np.argmax(similarities)],
            pytest.approx(max(similarities), abs=1e-5),
        )


def test_model_supports_hundreds_of_labels(spark):
    rows = [(n, text(generate_random_words(n, 40)), f"label{n}") for n in range(400)]
    model = language.fit_language_model(
        create_documents_df(spark, rows, SCHEMA), centroids_per_language=1
    )
    predictions = predict_languages(spark, model, [content for _, content, _ in rows])
    assert model.blocks == 2 and [prediction.lang for prediction in predictions] == [
        lang for *_, lang in rows
    ]


def test_held_out_labels_do_not_leak_into_training(spark, as_tables):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = create_documents_df(spark, sample(range(100)), SCHEMA)
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    original_result, relabelled_result = (
        collect_sorted_tuples(
            queries.document_languages(spark, as_tables(documents=df))
        )
        for df in (docs, relabelled.repartition(3))
    )
    assert original_result == relabelled_result


@parametrize_query(queries.document_languages, "medium_dir")
def test_held_out_accuracy_on_the_corpus(data_dir, rows):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_records(data_dir, "documents")
    }
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] and not row.rejected
        for row in held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
