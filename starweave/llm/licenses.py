"""License detection using a positional inverted index of rare words.

A first pass computes the document frequency of each word in the license templates. Each key phrase
is then indexed by its words with the highest inverse document frequency (IDF), along with their
offsets. The scan looks up only those words in a document, keeps the candidate positions where their
relative offsets match, and verifies the key phrases there word by word. Every match must contain
the indexed words, so the index introduces no false negatives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import map_text_batches
from starweave.llm.license_templates import TEMPLATES, LicenseTemplate
from starweave.llm.tables import select_id_and_text
from starweave.llm.words import LOWER_ALPHANUMERIC_TABLE, TokenizedTexts, split_words

INDEXED_WORDS_PER_PHRASE = 2

_SCAN_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, "
    "matches ARRAY<STRUCT<start: BIGINT, label: STRING, base: BOOLEAN, score: DOUBLE>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by position, for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match's
    ``start`` is the zero-based word position of the template's first key phrase. Its ``score`` is
    the IDF-weighted fraction of template words found within ``max_drift`` words of their expected
    position. Null or empty texts have no words, and long texts are not truncated. Every input row
    produces an output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = split_words(template_texts, LOWER_ALPHANUMERIC_TABLE).values.unique()
    index = LicenseIndex(
        templates, vocabulary, _compute_idf(texts, vocabulary), max_drift
    )

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        matches = [[] for _ in range(batch.num_rows)]
        for template, row, start, score in index.search(words):
            if score >= min_score:
                matches[row].append((start, template.label, template.base, score))
        return (
            batch["doc_id"],
            words.counts,
            [sorted(row_matches) for row_matches in matches],
        )

    return map_text_batches(texts, scan_batch, _SCAN_SCHEMA)


def _lookup_word_ids(words: TokenizedTexts, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or ``len(vocabulary)`` for out-of-vocabulary words."""
    return pc.index_in(words.values, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"], LOWER_ALPHANUMERIC_TABLE)
        ids = _lookup_word_ids(words, vocabulary)
        in_vocab = np.flatnonzero(ids < vocab_size)
        distinct_ids_per_doc = np.unique(
            words.text_of(in_vocab) * vocab_size + ids[in_vocab]
        ) % max(vocab_size, 1)
        counts = np.bincount(distinct_ids_per_doc, minlength=vocab_size)
        return np.arange(vocab_size + 1), np.append(counts, batch.num_rows)

    batch_counts = map_text_batches(
        texts, count_doc_freqs, "word BIGINT, documents BIGINT"
    )
    totals = (
        batch_counts.groupBy("word")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(vocab_size + 1)
    doc_freqs[totals["word"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log((1 + doc_freqs[vocab_size]) / (1 + doc_freqs[:vocab_size]))


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids, with the offsets of its key phrases and their indexed words."""

    template: LicenseTemplate
    ids: np.ndarray
    phrases: list[np.ndarray]
    indexed: list[np.ndarray]


class LicenseIndex:
    """Inverted index of templates by rarest required word. Its size is independent of the corpus."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        max_drift: int,
    ) -> None:
        self._vocabulary = vocabulary
        self._idf = idf
        self._max_drift = max_drift
        self._is_indexed = np.zeros(len(vocabulary) + 1, bool)
        self._postings: dict[int, list[_EncodedTemplate]] = defaultdict(list)
        for entry in map(self._entry, templates):
            indexed_ids = entry.ids[np.concatenate(entry.indexed)]
            self._is_indexed[indexed_ids] = True
            self._postings[indexed_ids[idf[indexed_ids].argmax()]].append(entry)

    def _entry(self, template: LicenseTemplate) -> _EncodedTemplate:
        segments = split_words(
            pa.array(re.split("[{}]", template.text)), LOWER_ALPHANUMERIC_TABLE
        )
        ids = _lookup_word_ids(segments, self._vocabulary)
        phrases = [
            np.arange(*span)
            for span in zip(segments.bounds[1::2], segments.bounds[2::2])
        ]
        if not phrases or not all(map(len, phrases)):
            raise ValueError(
                f"the template for {template.label} needs key phrases in braces"
            )
        by_idf = (phrase[np.argsort(-self._idf[ids[phrase]])] for phrase in phrases)
        return _EncodedTemplate(
            template,
            ids,
            phrases,
            [offsets[:INDEXED_WORDS_PER_PHRASE] for offsets in by_idf],
        )

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[LicenseTemplate, int, int, float]]:
        """Yield ``(template, row, start, score)`` wherever all of a template's key phrases match."""
        ids = _lookup_word_ids(words, self._vocabulary)
        hits = np.flatnonzero(self._is_indexed[ids])
        word_positions = defaultdict(lambda: hits[:0])
        word_positions.update(
            {word_id: hits[ids[hits] == word_id] for word_id in np.unique(ids[hits])}
        )
        for entry in [
            entry
            for word_id in word_positions
            for entry in self._postings.get(word_id, ())
        ]:
            origins, rows = self._align(entry, word_positions, ids, words)
            starts = origins + entry.phrases[0][0] - words.bounds[rows]
            scores = self._coverage(entry, origins, rows, ids, words)
            for row, start, score in zip(
                rows.tolist(), starts.tolist(), scores.tolist()
            ):
                yield entry.template, row, start, score

    def _align(
        self,
        entry: _EncodedTemplate,
        word_positions: dict,
        ids: np.ndarray,
        words: TokenizedTexts,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the implied template start (origin) and row wherever all key phrases match."""
        phrase_matches = []
        for phrase, indexed_offsets in zip(entry.phrases, entry.indexed):
            origins = reduce(
                np.intersect1d,
                (
                    word_positions[entry.ids[offset]] - offset
                    for offset in indexed_offsets
                ),
            )
            rows = words.text_of(origins + indexed_offsets[0])
            is_match = (
                _gather_word_ids(origins, phrase, rows, ids, words) == entry.ids[phrase]
            ).all(axis=1)
            phrase_matches.append((origins[is_match], rows[is_match]))
        (origins, rows), *other_matches = phrase_matches
        drifts = np.arange(-self._max_drift, self._max_drift + 1)
        stride = len(words.bounds)
        for other_origins, other_rows in other_matches:
            candidate_keys = (origins[:, None] + drifts) * stride + rows[:, None]
            within_drift = np.isin(
                candidate_keys, other_origins * stride + other_rows
            ).any(axis=1)
            origins = origins[within_drift]
            rows = rows[within_drift]
        return origins, rows

    def _coverage(
        self,
        entry: _EncodedTemplate,
        origins: np.ndarray,
        rows: np.ndarray,
        ids: np.ndarray,
        words: TokenizedTexts,
    ) -> np.ndarray:
        length = len(entry.ids)
        max_drift = self._max_drift
        window_ids = _gather_word_ids(
            origins, np.arange(-max_drift, length + max_drift), rows, ids, words
        )
        match_masks = (
            window_ids[:, shift : shift + length] == entry.ids
            for shift in range(2 * max_drift + 1)
        )
        weights = self._idf[entry.ids]
        return 1 - ~reduce(np.logical_or, match_masks) @ weights / weights.sum()


def _gather_word_ids(
    origins: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    ids: np.ndarray,
    words: TokenizedTexts,
) -> np.ndarray:
    """Return the word id at each offset from each origin, or -1 if it falls outside that row's text."""
    positions = origins[:, None] + offsets
    in_bounds = (positions >= words.bounds[rows, None]) & (
        positions < words.bounds[rows + 1, None]
    )
    return np.where(in_bounds, ids.take(positions, mode="clip"), -1)
