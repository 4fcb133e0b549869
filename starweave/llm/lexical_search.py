"""BM25 ranking of all documents against a set of query items, without a document index.

The items' terms are compiled into one Aho-Corasick automaton (Aho and Corasick, 1975), which is
broadcast and run over each partition of the texts. Separators are normalized to spaces and each
pattern is padded with a space at both ends, so only whole terms match. The first scan computes
corpus statistics and the second scores documents. No text is shuffled, and each task emits at most
``k`` rows per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import (
    map_text_batches,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_text_batches,
)
from starweave.llm.tables import select_id_and_text, store
from starweave.llm.words import LOWER_ALPHANUMERIC_TABLE, split_words
from starweave.plans.ranking import top_k
from starweave.sources.tables import empty_table

BLOCK_BYTES = 4 << 20

_HITS_SCHEMA = "item_id BIGINT, doc_id BIGINT, score BIGINT"
_TOP_K_SCHEMA = pa.schema(dict.fromkeys(("item", "doc_id", "score"), pa.int64()))
_BOUNDARY_BYTE = ord(" ")
_SCORES_PER_BATCH = 1 << 20
# Indices of the corpus totals, which follow the document frequencies in the statistics array.
_DOCUMENTS, _LENGTH = -1, -2


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters. Scores are integers, so ranks and ties do not depend on summation order.

    A term's IDF weight is ``floor(1000 * ln((N + 1) / (df + 0.5)))``, and its saturated frequency
    ``tf / (tf + k1 * (1 - b + b * length / mean length))`` is expressed in millionths.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("need k1_tenths >= 0 and b_percent from 0 to 100")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    config: BM25Config = BM25Config(),
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score: ``item_id, rank, doc_id, score``.

    ``items`` must have ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased; each term counts once per item. Ties are
    broken by ascending ID, nulls last. Every row of ``docs`` counts as a document, including
    duplicates, and is never truncated. Rows of ``items`` with the same ID form one item, as do all
    rows with a null ID. Null and empty texts have no terms: such documents are excluded from the
    statistics and such items produce no rows. An empty input produces no rows, and other columns
    are ignored.

    To bound the broadcast size, each automaton holds items with at most ``block_bytes`` of terms in
    total, or a single larger item. Each additional block costs two more scans but does not affect
    the result.
    """
    if min(k, block_bytes) < 1:
        raise ValueError("k and block_bytes must be positive")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_col, text_col)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = empty_table(spark, f"{_HITS_SCHEMA}, rank INT")
    for block in _split_into_blocks(_extract_item_terms(items), block_bytes):
        matcher_bc = spark.sparkContext.broadcast(TermMatcher(block.toArrow()))
        scorer = _BM25Scorer(config, _compute_corpus_stats(texts, matcher_bc))
        hits = _top_k_per_partition(texts, matcher_bc, scorer, k)
        ranked = ranked.union(store(top_k(hits, ["item_id"], order, k)))
        matcher_bc.destroy()
    return ranked.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class TermCounts:
    """Each text's length in terms, and ``(text, term, tf)`` for matched terms, sorted by text."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    tf: np.ndarray


class TermMatcher:
    """An Aho-Corasick automaton that emits term IDs, with an inverted index from terms to items."""

    def __init__(self, item_terms: pa.Table) -> None:
        terms = item_terms["term"].combine_chunks().dictionary_encode()
        items = (
            item_terms["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        term_ids = terms.indices.to_numpy()
        self.item_ids = items.dictionary
        self.item_counts = np.bincount(term_ids)
        self._items = items.indices.to_numpy()[np.argsort(term_ids, kind="stable")]
        self._first_item = lengths_to_offsets(self.item_counts)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms.dictionary.to_pylist()):
            self._automaton.add_word(f" {term.decode('latin-1')} ", term_id)
        self._automaton.make_automaton()

    @property
    def term_count(self) -> int:
        return len(self.item_counts)

    def count(self, texts: pa.Array) -> TermCounts:
        """Count terms in a single pass over all texts, with a separator before and after each."""
        data, offsets = get_bytes_and_offsets(texts)
        delimited = (
            np.insert(data, offsets, _BOUNDARY_BYTE)
            .tobytes()
            .translate(LOWER_ALPHANUMERIC_TABLE)
        )
        text_boundaries = offsets + np.arange(len(offsets))
        is_separator = np.frombuffer(delimited, np.uint8) == _BOUNDARY_BYTE
        term_boundaries = np.flatnonzero(is_separator[:-1] & ~is_separator[1:])
        matches = chain.from_iterable(self._automaton.iter(delimited.decode("latin-1")))
        match_ends, term_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T
        text_idx = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(match_ends, text_boundaries, "right")),
        )
        encoded_pairs, tf = np.unique(
            text_idx * self.term_count + term_ids, return_counts=True
        )
        lengths = np.diff(np.searchsorted(term_boundaries, text_boundaries))
        return TermCounts(lengths, *np.divmod(encoded_pairs, self.term_count), tf)

    def sum_by_item(
        self, counts: TermCounts, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Add each match's value to every item containing its term, in bounded batches of texts.

        Yields the index of the batch's first text and a texts-by-items matrix of sums.
        """
        num_items = len(self.item_ids)
        num_texts = len(counts.lengths)
        fanouts = self.item_counts[counts.term]
        batch_ids = (
            np.cumsum(np.bincount(counts.text, fanouts, num_texts) + num_items)
            // _SCORES_PER_BATCH
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), num_texts]
        ):
            match_slice = slice(*np.searchsorted(counts.text, [start, end]))
            batch_fanouts = fanouts[match_slice]
            posting_offsets = np.repeat(
                self._first_item[counts.term[match_slice]]
                - lengths_to_offsets(batch_fanouts)[:-1],
                batch_fanouts,
            )
            item_idx = self._items[posting_offsets + np.arange(len(posting_offsets))]
            flat_idx = (
                np.repeat((counts.text[match_slice] - start) * num_items, batch_fanouts)
                + item_idx
            )
            sums = np.zeros((end - start) * num_items, np.int64)
            np.add.at(sums, flat_idx, np.repeat(values[match_slice], batch_fanouts))
            yield start, sums.reshape(-1, num_items)


class _BM25Scorer:
    def __init__(self, config: BM25Config, corpus_stats: np.ndarray) -> None:
        self._scoring = config
        self._documents, self._length = (
            int(corpus_stats[idx]) for idx in (_DOCUMENTS, _LENGTH)
        )
        idf_ratios = (2 * self._documents + 2) / (2 * corpus_stats[:_LENGTH] + 1)
        self._weights = np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
        )

    def values(self, counts: TermCounts) -> np.ndarray:
        """Return each match's contribution to the score of an item containing its term."""
        k1 = self._scoring.k1_tenths
        b = self._scoring.b_percent
        total_length = max(self._length, 1)
        # Use Python integers because length times document count may overflow 64 bits.
        length_norms = [
            100 - b + b * n * self._documents // total_length
            for n in counts.lengths.tolist()
        ]
        denominators = (
            1000 * counts.tf + k1 * np.array(length_norms, np.int64)[counts.text]
        )
        return self._weights[counts.term] * (10**9 * counts.tf // denominators)


class _TopKAccumulator:
    """Tracks the top ``k`` documents per item. ``bars`` holds each item's minimum qualifying score."""

    def __init__(self, num_items: int, k: int) -> None:
        self.bars = np.ones(num_items, np.int64)
        self._k = k
        self._entries = [_TOP_K_SCHEMA.empty_table()]
        self._unsorted = 0

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        doc_idx, item_idx = np.nonzero(scores >= self.bars)
        if len(doc_idx):
            columns = [item_idx, doc_ids.take(doc_idx), scores[doc_idx, item_idx]]
            self._entries.append(pa.table(columns, schema=_TOP_K_SCHEMA))
            self._unsorted += len(doc_idx)
        if self._unsorted > self._k * len(self.bars):
            self.settle()

    def settle(self) -> pa.Table:
        order = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        entries = pa.concat_tables(self._entries).sort_by(order)
        item_idx = entries["item"].to_numpy()
        scores = entries["score"].to_numpy()
        ranks = np.arange(1, len(item_idx) + 1) - np.searchsorted(item_idx, item_idx)
        self.bars[item_idx[ranks == self._k]] = scores[ranks == self._k]
        self._entries, self._unsorted = [entries.filter(ranks <= self._k)], 0
        return self._entries[0]


def _extract_item_terms(items: DataFrame) -> DataFrame:
    """Return the distinct ``(item_id, term)`` pairs."""

    def tokenize(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        return (
            batch["doc_id"].take(np.repeat(np.arange(batch.num_rows), words.counts)),
            words.values,
        )

    terms = map_text_batches(
        select_id_and_text(items, "item_id", "text"),
        tokenize,
        "item_id BIGINT, term BINARY",
    )
    return store(terms.distinct())


def _split_into_blocks(
    item_terms: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Hash-partition terms into blocks by item ID, recursively splitting oversized blocks."""
    item_sizes = item_terms.groupBy("item_id").agg(
        F.sum(F.length("term") + 2).alias("bytes")
    )
    num_items, total_bytes = item_sizes.agg(F.count("*"), F.sum("bytes")).first()
    if num_items > 1 and total_bytes > block_bytes:
        # Leave 10% headroom so that skew rarely forces another split.
        num_blocks = min(num_items, math.ceil(1.1 * total_bytes / block_bytes))
        block_col = F.pmod(F.xxhash64(F.lit(depth), "item_id"), F.lit(num_blocks))
        for block_id in range(num_blocks):
            yield from _split_into_blocks(
                item_terms.filter(block_col == block_id), block_bytes, depth + 1
            )
    elif num_items:
        yield item_terms


def _compute_corpus_stats(
    texts: DataFrame, matcher_bc: Broadcast[TermMatcher]
) -> np.ndarray:
    """Return each term's document frequency, then the corpus length and non-empty document count."""
    num_stats = matcher_bc.value.term_count + 2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_stats, np.int64)
        for batch in slice_text_batches(batches):
            counts = matcher_bc.value.count(batch["text"])
            np.add.at(totals, counts.term, 1)
            totals[_LENGTH] += counts.lengths.sum()
            totals[_DOCUMENTS] += np.count_nonzero(counts.lengths)
        yield pa.record_batch(
            {"row": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    partial_stats = texts.select("text").mapInArrow(
        aggregate_partition, "row BIGINT, total BIGINT"
    )
    indices, totals = partial_stats.groupBy("row").sum("total").toArrow().columns
    corpus_stats = np.zeros(num_stats, np.int64)
    corpus_stats[indices.to_numpy()] = totals.to_numpy()
    return corpus_stats


def _top_k_per_partition(
    texts: DataFrame, matcher_bc: Broadcast[TermMatcher], scorer: _BM25Scorer, k: int
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = matcher_bc.value
        accumulator = _TopKAccumulator(len(matcher.item_ids), k)
        for batch in slice_text_batches(batches):
            counts = matcher.count(batch["text"])
            for start, scores in matcher.sum_by_item(counts, scorer.values(counts)):
                accumulator.offer(batch["doc_id"][start:], scores)
        top_hits = accumulator.settle()
        yield from top_hits.set_column(
            0, "item_id", pc.take(matcher.item_ids, top_hits["item"])
        ).to_batches()

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)
