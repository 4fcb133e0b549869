"""Exact substring deduplication on a compacted De Bruijn graph of words.

Each window of k words is an edge of the graph, and each document is a walk through it.

1. Minimizers filter out most windows before the shuffle. If a window occurs twice, so does its
   minimum-hash n-gram, so only windows that contain a repeated minimizer become edges.
2. Edges are counted. A repeated edge is merged with its successor if that successor always follows
   it and has the same count, that is, if the graph does not branch there. A single self-join yields
   the first and last edge of each maximal nonbranching path.
3. A walk that enters such a path follows it to its end. Joining the two endpoints back to their
   source positions therefore gives one span per occurrence of a path, regardless of its length.
4. The words at those positions are verified with SHA-256, once per span rather than per window, so
   an edge hash collision cannot remove text.

Words are split on ASCII whitespace and compared without normalization. In all functions, null text
has no words and long text is never truncated. Every row is a separate document, even if its id is
null or not unique, so duplicate rows count as repeats of each other. Other columns are ignored, and
empty input produces empty output.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import (
    range_coverage_mask,
    build_binary_array,
    build_list_array,
    map_text_batches,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from starweave.llm.tables import TEXT_KEY_TYPE, select_id_and_text, store, text_key
from starweave.llm.words import ngram_hashes, split_words, word_offsets
from starweave.plans.skew import lookup

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def find_repeated_spans(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the ``key`` and repeated ``spans`` of each text that contains repeats.

    Spans are zero-based, end-exclusive word ranges and may overlap. Together they cover exactly the
    windows of ``window`` words that also occur elsewhere, in the same document or in another.
    """
    if window < 1:
        raise ValueError("window must be positive")
    walks_df = store(
        _build_edge_walks(_select_keyed_texts(docs, id_col, text_col), window)
    )
    edge_pairs = F.arrays_zip(
        F.col("edges").alias("edge"), F.slice("edges", 2, F.size("edges")).alias("next")
    )
    occurrences_df = (
        walks_df.select("walk", F.posexplode(edge_pairs).alias("position", "step"))
        .select("walk", "position", "step.*")
        .filter(F.col("edge").isNotNull())
    )
    spans_df = _find_path_spans(
        occurrences_df, store(_find_path_endpoints(occurrences_df)), window
    )
    hashed_spans_df = store(
        _hash_spans(walks_df.select("walk", "key", "text").join(spans_df, "walk"))
    )
    repeated_digests_df = (
        hashed_spans_df.groupBy("digest").count().filter(F.col("count") > 1)
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    return (
        lookup(hashed_spans_df, repeated_digests_df, "digest")
        .groupBy("key")
        .agg(sorted_spans)
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove repeated spans from each document.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``spans`` for each
    row. All occurrences are removed, including the first. Each word is removed with its trailing
    whitespace; all other whitespace is preserved. Null text is returned as an empty string.
    """

    def remove_spans(batch: pa.RecordBatch) -> tuple:
        data, offsets = get_bytes_and_offsets(batch["text"])
        word_starts = word_offsets(data, offsets)
        bounds = np.searchsorted(word_starts, offsets)
        row_indices, span_starts, span_ends = _flatten_spans(batch["spans"])
        is_removed = range_coverage_mask(
            bounds[row_indices] + span_starts,
            bounds[row_indices] + span_ends,
            len(word_starts),
        )
        n_removed = np.diff(lengths_to_offsets(is_removed)[bounds])

        next_starts = np.append(word_starts[1:], len(data))
        word_ends = np.minimum(next_starts, np.repeat(offsets[1:], np.diff(bounds)))
        offset_shifts = lengths_to_offsets((word_ends - word_starts) * is_removed)[
            bounds
        ]
        remaining_bytes = data[
            ~range_coverage_mask(
                word_starts[is_removed], word_ends[is_removed], len(data)
            )
        ]
        text = build_binary_array(remaining_bytes, offsets - offset_shifts).view(
            pa.large_string()
        )
        return batch["doc_id"], text, np.diff(bounds), n_removed, batch["spans"]

    spans_df = store(find_repeated_spans(docs, window, id_col, text_col))
    annotated_df = lookup(
        _select_keyed_texts(docs, id_col, text_col), spans_df, "key", "left"
    ).select("key.doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))
    schema = f"doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, spans {_SPANS_TYPE}"
    return map_text_batches(annotated_df, remove_spans, schema)


def _select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_id_and_text(docs, id_col, text_col).select(
        text_key().alias("key"), "text"
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span as flat arrays."""
    starts, ends = spans.flatten().flatten()
    row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    return row_indices, starts.to_numpy(), ends.to_numpy()


def _sliding_extremum(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of up to ``width`` values starting at each position."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = op(values[:-step], values[step:])
        current_width += step
    return values


def _build_edge_walks(texts_df: DataFrame, window: int) -> DataFrame:
    """Return texts that may contain a repeat, with each word's edge (null if it cannot repeat)."""
    gram_size = window // 2 + 1
    grams_per_window = window - gram_size + 1

    def compute_minimizers(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"])
        grams = ngram_hashes(words.hashes(), gram_size)
        window_mins = _sliding_extremum(np.minimum, grams, grams_per_window) * (
            words.remaining() >= window
        )
        # An n-gram is a minimizer if it equals the largest minimum of the windows that contain it.
        indices = np.flatnonzero(
            _sliding_extremum(np.maximum, window_mins[::-1], grams_per_window)[::-1]
            == grams
        )
        bounds = np.searchsorted(indices, words.bounds)
        positions = (indices - words.bounds[words.text_of(indices)]).astype(np.int32)
        return (
            batch["key"],
            build_list_array(grams[indices].view(np.int64), bounds),
            build_list_array(positions, bounds),
        )

    def compute_edges(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"])
        counts = batch["anchors"].value_lengths().to_numpy()
        indices = batch["anchors"].flatten().to_numpy() + np.repeat(
            words.bounds[:-1], counts
        )
        has_anchor = range_coverage_mask(
            np.maximum(indices - grams_per_window + 1, 0),
            indices + 1,
            len(words.values),
        )
        hashes = ngram_hashes(words.hashes(), window).view(np.int64)
        values = pa.array(hashes, mask=~has_anchor | (words.remaining() < window))
        return batch["key"], batch["text"], build_list_array(values, words.bounds)

    minimizers_df = map_text_batches(
        texts_df,
        compute_minimizers,
        f"key {TEXT_KEY_TYPE}, gram ARRAY<BIGINT>, at ARRAY<INT>",
    )
    sketches_df = store(
        minimizers_df.withColumn("row", F.monotonically_increasing_id())
    )
    exploded_df = sketches_df.select("row", F.inline(F.arrays_zip("gram", "at")))
    repeated_grams_df = exploded_df.groupBy("gram").count().filter(F.col("count") > 1)
    anchor_positions = F.collect_list("at").alias("anchors")
    anchors_df = (
        lookup(exploded_df, repeated_grams_df, "gram")
        .groupBy("row")
        .agg(anchor_positions)
    )
    # Rows with the same key have the same text, and therefore the same anchors.
    anchors_by_key_df = (
        sketches_df.select("row", "key")
        .join(anchors_df, "row")
        .drop("row")
        .dropDuplicates(["key"])
    )
    candidates_df = lookup(texts_df, store(anchors_by_key_df), "key")
    walks_df = map_text_batches(
        candidates_df,
        compute_edges,
        f"key {TEXT_KEY_TYPE}, text STRING, edges ARRAY<BIGINT>",
    )
    return walks_df.withColumn("walk", F.monotonically_increasing_id())


def _find_path_endpoints(occurrences_df: DataFrame) -> DataFrame:
    """Find repeated edges that start (``opens``) or end (``closes``) a maximal nonbranching path."""
    count = F.count("*")
    has_unique_successor = (F.count("next") == count) & (F.min("next") == F.max("next"))
    repeated_edges_df = store(
        occurrences_df.groupBy("edge")
        .agg(
            count.alias("count"),
            F.when(has_unique_successor, F.min("next")).alias("next"),
        )
        .filter(F.col("count") > 1)
    )
    # An edge with no unique successor uses itself as the join key, with a count that never matches.
    outgoing_df = repeated_edges_df.select(
        F.col("edge").alias("before"),
        F.coalesce("next", "edge").alias("edge"),
        F.when(F.col("next").isNotNull(), F.col("count")).otherwise(0).alias("count"),
    )
    incoming_df = repeated_edges_df.select(
        "edge", "count", F.col("edge").alias("after")
    )
    unmatched_df = outgoing_df.join(incoming_df, ["edge", "count"], "full").filter(
        F.col("before").isNull() | F.col("after").isNull()
    )
    return unmatched_df.groupBy(F.coalesce("before", "after").alias("edge")).agg(
        F.bool_or(F.col("before").isNull()).alias("opens"),
        F.bool_or(F.col("after").isNull()).alias("closes"),
    )


def _find_path_spans(
    occurrences_df: DataFrame, endpoints_df: DataFrame, window: int
) -> DataFrame:
    """Return, for each walk, the span of every path it traverses."""
    window_spec = Window.partitionBy("walk").orderBy("position")
    path_start = F.max(F.when(F.col("opens"), F.col("position"))).over(window_spec)
    span = F.struct("start", (F.col("position") + window).alias("end"))
    return (
        lookup(occurrences_df.drop("next"), endpoints_df, "edge")
        .withColumn("start", path_start)
        .filter("closes")
        .groupBy("walk")
        .agg(F.collect_list(span).alias("spans"))
    )


def _hash_spans(walks_df: DataFrame) -> DataFrame:
    """Return one row per span, with the SHA-256 digest of its words."""

    def compute_digests(batch: pa.RecordBatch) -> tuple:
        tokenized_texts = [
            text.split() for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        row_indices, starts, ends = _flatten_spans(batch["spans"])
        digests = [
            hashlib.sha256(b" ".join(tokenized_texts[row_idx][start:end])).digest()
            for row_idx, start, end in zip(
                row_indices.tolist(), starts.tolist(), ends.tolist()
            )
        ]
        return batch["key"].take(row_indices), starts, ends, digests

    return map_text_batches(
        walks_df,
        compute_digests,
        f"key {TEXT_KEY_TYPE}, start INT, end INT, digest BINARY",
    )
