"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query reports on every row. Texts and token ids returned by an operator are replaced with a
digest, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (
    conversation_repair,
    decontamination,
    language,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    quotations,
    repeated_spans,
    secrets,
    sentence_pieces,
    sharding,
    tokenizing,
    vector_search,
)
from starweave.llm.tables import read_corpus_table, text_or_empty
from starweave.plans.skew import ensure_parallelism

SEQUENCE_LENGTH = 1024
NUM_SHARDS = 16


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = decontamination.find_benchmark_passages(
        _documents(spark, data_dir), benchmark
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.build_contamination_report(docs, matches).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        F.array_join("item_ids", ",").alias("items"),
        "min_edits",
        "n_embedded",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, using 8-bit fixed-point precision."""
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .filter(F.forall("embedding", lambda value: F.abs(value) < math.inf))
        .select("vec_id", F.col("embedding").cast("array<double>"))
        .withColumn(
            "embedding", F.transform("embedding", lambda value: F.floor(256 * value))
        )
    )
    return vector_search.top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts by kind and verdict.

    A base span covers the full pattern match, so for an assignment it starts at the variable name.
    Spans are sorted by start position, with ties broken by detector order.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = F.array(*(F.lit(detector.kind) for detector in secrets.DETECTORS))

    def count_spans(field: str, value: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span[field] == value)
        return F.size(matching_spans).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            start = F.when(span["base"], span["match_start"]).otherwise(span["start"])
            label = F.concat_ws(":", span["kind"], start, span["end"]).alias("label")
            return F.struct(start, F.array_position(kinds, span["kind"]), label)

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
        )

    return secrets.attach_secret_spans(docs, secrets.find_secrets(docs)).select(
        "row.doc_id",
        *(
            count_spans("kind", detector.kind)
            for detector in secrets.DETECTORS
            if detector.base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as chat text, in reply order and with quoted text removed."""
    messages = read_corpus_table(spark, data_dir, "conversations")
    return quotations.rebuild_conversations(messages)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    pieces = tokenizing.tokenize_pieces(_documents(spark, data_dir), SEQUENCE_LENGTH)
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(digests, SEQUENCE_LENGTH)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it mentions the three base licenses."""
    scanned = licenses.scan_licenses(_documents(spark, data_dir))

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates.find_near_duplicate_groups(_documents(spark, data_dir)).drop(
        "key"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word spans that also occur elsewhere and summarize each document's remaining text."""
    cleaned = repeated_spans.remove_repeated_spans(
        _documents(spark, data_dir), window=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 20% of the documents held out."""
    docs = _documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(docs.filter(~is_held_out))
    classified = model.identify(
        docs.select("doc_id", is_held_out.alias("held_out"), "text")
    )
    predictions = classified.select("row.doc_id", "row.held_out", "guess.*")
    return predictions.withColumnRenamed("lang", "lang_pred")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    text = text_or_empty("text")
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(manifest, NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return lexical_search.rank_documents(_documents(spark, data_dir), benchmark, k=10)


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make its roles alternate."""
    messages = read_corpus_table(spark, data_dir, "conversations")
    return conversation_repair.compute_repair_report(messages)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids (with BOS and EOS) and decoded text."""
    encoded = sentence_pieces.encode_documents(
        _documents(spark, data_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
