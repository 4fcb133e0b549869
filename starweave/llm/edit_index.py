"""An index for finding short passages in long texts by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string: each
step emits the current symbol, and a hash of the step and symbol decides whether to advance. Walks
over two strings diverge at an edit and later realign, so a small edit distance maps to a small
Hamming distance. Each hash table samples a few coordinates of one walk's output. Walks are added
until the target recall is reached on passages with the maximum allowed number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from starweave.llm.batches import concat_ranges, lengths_to_offsets
from starweave.llm.words import ngram_hashes, mix_hash64, span_hashes

# Each window size is represented by one bit of a 64-bit mask.
MAX_PASSAGE_WORDS = 64
TABLES_PER_WALK = 8
COORDINATES_PER_TABLE = 3
RECALL_TRIALS = 1000

_INITIAL_WALKS = 8
_KEYS_PER_BATCH = 1 << 17


class CGKHasher:
    """Hashes windows using ``num_walks`` CGK embeddings, with several LSH tables per embedding."""

    def __init__(self, num_walks: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.tables = num_walks * TABLES_PER_WALK
        # A walk takes two steps per word on average.
        max_steps = 2 * MAX_PASSAGE_WORDS
        self._coins = (
            rng.integers(2**32, size=(max_steps, num_walks), dtype=np.uint32) | 1
        )
        fractions = rng.random((COORDINATES_PER_TABLE, 1, self.tables))
        self._sampled = (
            2 * np.arange(MAX_PASSAGE_WORDS + 1)[:, None] * fractions
        ).astype(np.intp)

    def keys(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one key per window and table. Windows are zero-padded rows of word hashes."""
        num_batches = max(1, len(windows) * self.tables // _KEYS_PER_BATCH)
        batches = zip(
            np.array_split(windows, num_batches), np.array_split(sizes, num_batches)
        )
        return np.concatenate([self._sample(*batch) for batch in batches])

    def embed(self, windows: np.ndarray, num_steps: int) -> np.ndarray:
        """Return the symbol emitted for each step, window and walk. Walks stop at the padding."""
        symbols = windows.astype(np.uint32).ravel()
        embeddings = np.empty(
            (num_steps, len(windows), self._coins.shape[1]), np.uint32
        )
        positions = np.zeros(embeddings.shape[1:], np.intp)
        positions += np.arange(len(windows))[:, None] * windows.shape[1]
        for step in range(num_steps):
            embeddings[step] = symbols.take(positions)
            positions += embeddings[step] * self._coins[step] >> 31
        return embeddings

    def _sample(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        embeddings = self.embed(windows, 2 * sizes.max(initial=0))
        table_idx = np.arange(self.tables)
        window_idx = np.arange(len(windows))[:, None]
        keys = (sizes[:, None] * self.tables + table_idx).astype(np.uint64)
        walk_idx = window_idx * embeddings.shape[2] + table_idx // TABLES_PER_WALK
        for offsets_by_size in self._sampled * (len(windows) * embeddings.shape[2]):
            keys = mix_hash64(keys) + embeddings.take(offsets_by_size[sizes] + walk_idx)
        return keys


def allowed_edits(sizes: np.ndarray, max_edit_ratio: float) -> np.ndarray:
    return (sizes * max_edit_ratio + 1e-9).astype(np.int64)


def calibrate_hasher(
    passages: Sequence[np.ndarray], max_edit_ratio: float, target_recall: float
) -> CGKHasher:
    """Return a hasher that reaches ``target_recall`` on samples with the maximum random edits."""
    num_walks = _INITIAL_WALKS
    rng = np.random.default_rng(0)
    if not passages:
        return CGKHasher(1, seed=1)
    trials = [passages[i] for i in rng.integers(len(passages), size=RECALL_TRIALS)]
    sizes = np.array([len(passage) for passage in trials])
    max_edits = allowed_edits(sizes, max_edit_ratio)
    originals = _pad_passages(trials)
    edited = _pad_passages(
        [_apply_random_edits(*trial, rng) for trial in zip(trials, max_edits)]
    )
    while True:
        hasher = CGKHasher(num_walks, seed=num_walks)
        found = (hasher.keys(originals, sizes) == hasher.keys(edited, sizes)).any(
            axis=1
        )
        if found.mean() >= target_recall:
            return hasher
        num_walks += num_walks // 2


class EditDistanceIndex:
    """A searchable index of passages, each an array of 1 to ``MAX_PASSAGE_WORDS`` word hashes.

    An exact copy matches on every key and is always found. So is a copy truncated at either end by
    up to the allowed number of edits, because the passage's core (the middle section that survives
    any such truncation) is also indexed under an exact-match key.
    """

    def __init__(
        self, passages: Sequence[np.ndarray], max_edit_ratio: float, hasher: CGKHasher
    ) -> None:
        self._max_edit_share = max_edit_ratio
        self._hasher = hasher
        self._passages = _pad_passages(passages)
        self._sizes = np.array([len(passage) for passage in passages])
        self._tables = hasher.tables + 1
        cores = _pad_passages(
            [
                words[max_edits:]
                for words, max_edits in zip(passages, self._allowed(self._sizes))
            ]
        )
        keys = self._all_keys(self._passages, cores, self._sizes)
        order = np.argsort(keys)
        self._keys, self._owners = keys[order], (order // self._tables).astype(np.int32)
        self._has_key = np.zeros(1 << len(keys).bit_length() + 3, bool)
        self._has_key[self._key_slots(keys)] = True
        self._sizes_with_pair = np.zeros(
            1 << int(self._sizes.sum()).bit_length() + 3, np.uint64
        )
        for passage in passages:
            self._sizes_with_pair[self._pair_slots(passage)[:-1]] |= _size_bitmask(
                len(passage)
            )

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text, passage, start word, end word, edit distance)`` for each verified match.

        The word hashes of text ``i`` start at ``offsets[i]``. ``candidates`` has three rows: text
        index, start and size. Windows of that size are embedded if they begin within the allowed
        number of edits of that start.
        """
        candidates = candidates[
            :,
            self._have_enough_pairs(
                hashes, offsets[candidates[0]] + candidates[1], candidates[2]
            ),
        ]
        starts, passage_ids = self._collisions(
            hashes, offsets, *self._windows(offsets, *candidates)
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        max_edits = self._allowed(self._sizes[passage_ids])
        span_starts = np.maximum(starts - max_edits, offsets[rows])
        span_ends = np.minimum(
            starts + self._sizes[passage_ids] + max_edits, offsets[rows + 1]
        )
        # With edits allowed, nearby windows hit the same match, so merge them and verify it once.
        is_group_start = (max_edits == 0) | (np.diff(passage_ids, prepend=-1) != 0)
        is_group_start[1:] |= (np.diff(rows) != 0) | (span_starts[1:] > span_ends[:-1])
        for first, last in zip(
            np.flatnonzero(is_group_start), np.flatnonzero(np.roll(is_group_start, -1))
        ):
            passage_id = passage_ids[first]
            row = rows[first]
            span_start = span_starts[first]
            pattern = self._passages[passage_id, : self._sizes[passage_id]].tolist()
            span = hashes[span_start : span_ends[last]].tolist()
            if best_match := find_closest_substring(
                pattern, span, limit=max_edits[first]
            ):
                distance, start, end = best_match
                span_offset = span_start - offsets[row]
                yield row, passage_id, span_offset + start, span_offset + end, distance

    def _allowed(self, sizes: np.ndarray) -> np.ndarray:
        return allowed_edits(sizes, self._max_edit_share)

    def _all_keys(
        self, windows: np.ndarray, cores: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a flat array of each window's exact-match core key followed by its LSH keys."""
        positions = np.arange(MAX_PASSAGE_WORDS + 1)
        in_core = positions < (sizes - 2 * self._allowed(sizes))[:, None]
        core_keys = (mix_hash64(cores + positions.astype(np.uint64)) * in_core).sum(
            axis=1
        )
        return np.column_stack([core_keys, self._hasher.keys(windows, sizes)]).ravel()

    def _key_slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & len(self._has_key) - 1

    def _pair_slots(self, hashes: np.ndarray) -> np.ndarray:
        return ngram_hashes(hashes, 2).view(np.int64) & len(self._sizes_with_pair) - 1

    def _have_enough_pairs(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that pass the bigram count filter.

        An edit breaks at most two of a passage's word bigrams. If a span shares too few bigrams
        with the indexed passages of a given size, no window of that size in it can match.
        """
        size_masks = self._sizes_with_pair.take(self._pair_slots(hashes))
        max_edits = self._allowed(sizes)
        span_starts, span_ends = np.clip(
            [starts - max_edits, starts + sizes + max_edits], 0, len(hashes)
        )
        bigram_counts = np.zeros(len(starts), np.int64)
        for size in np.unique(sizes).tolist():
            prefix_sums = lengths_to_offsets(size_masks & _size_bitmask(size) != 0)
            has_size = sizes == size
            bigram_counts[has_size] = (
                prefix_sums[span_ends[has_size]] - prefix_sums[span_starts[has_size]]
            )
        return bigram_counts >= sizes - 1 - 2 * max_edits

    def _windows(
        self,
        offsets: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand candidates into distinct windows and return their global starts and sizes."""
        dedup_keys = (starts * len(offsets) + rows) * (MAX_PASSAGE_WORDS + 1) + sizes
        _, unique_idx = np.unique(dedup_keys, return_index=True)
        rows = rows[unique_idx]
        starts = starts[unique_idx]
        sizes = sizes[unique_idx]
        max_edits = self._allowed(sizes)
        max_shift = max_edits.max(initial=0)
        shifts = np.arange(-max_shift, max_shift + 1)[:, None].clip(
            -max_edits, max_edits
        )
        shifted_starts = (offsets[rows] + starts + shifts).clip(
            offsets[rows], offsets[rows + 1] - 1
        )
        sizes, starts = np.divmod(
            np.unique(sizes * offsets[-1] + shifted_starts), offsets[-1]
        )
        return starts, sizes

    def _collisions(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts and passage IDs that share a key, sorted by passage and start."""
        rows = np.searchsorted(offsets, starts, side="right") - 1
        clipped_sizes = np.minimum(sizes, offsets[rows + 1] - starts)
        core_match_starts = np.maximum(starts - self._allowed(sizes), offsets[rows])
        content_order = np.lexsort(
            (span_hashes(hashes, starts, starts + clipped_sizes), sizes)
        )
        positions = np.arange(MAX_PASSAGE_WORDS + 1)
        batch_size = max(1, _KEYS_PER_BATCH // self._hasher.tables)
        stride = len(hashes) + 1
        encoded_pairs = [np.empty(0, np.int64)]
        for batch_start in range(0, len(starts), batch_size):
            batch_idx = content_order[batch_start : batch_start + batch_size]
            windows = hashes.take(starts[batch_idx, None] + positions, mode="clip")
            windows *= positions < clipped_sizes[batch_idx, None]
            for window_idx, matched_ids, is_core_match in self._matches(
                windows, sizes[batch_idx]
            ):
                match_starts = np.where(
                    is_core_match,
                    core_match_starts[batch_idx[window_idx]],
                    starts[batch_idx[window_idx]],
                )
                encoded_pairs.append(matched_ids * stride + match_starts)
        passage_ids, starts = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), stride
        )
        return starts, passage_ids

    def _matches(
        self, windows: np.ndarray, sizes: np.ndarray
    ) -> Iterator[Sequence[np.ndarray]]:
        """Yield window indices, passage IDs that share a key, and whether it is the core key.

        Duplicated and repetitive texts produce many identical windows, so consecutive duplicates
        are embedded only once.
        """
        differs_from_prev = (windows[1:] != windows[:-1]).any(axis=1) | (
            np.diff(sizes) != 0
        )
        run_starts = np.flatnonzero(np.append(True, differs_from_prev))
        run_lengths = np.diff(run_starts, append=len(windows))
        deduped_windows = windows[run_starts]
        shape = len(run_starts), len(self._sizes), 2
        for hits, passage_ids in self._look_up(
            self._all_keys(deduped_windows, deduped_windows, sizes[run_starts])
        ):
            window_idx, table_idx = np.divmod(hits, self._tables)
            unique_matches = np.unique(
                np.ravel_multi_index((window_idx, passage_ids, table_idx == 0), shape)
            )
            window_idx, passage_ids, is_core_match = np.unravel_index(
                unique_matches, shape
            )
            repeats = run_lengths[window_idx]
            yield concat_ranges(run_starts[window_idx], repeats), passage_ids.repeat(
                repeats
            ), is_core_match.repeat(repeats)

    def _look_up(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``keys`` and the matching passage IDs, in batches of bounded size."""
        hits = np.flatnonzero(self._has_key.take(self._key_slots(keys)))
        bucket_starts = np.searchsorted(self._keys, keys[hits])
        bucket_sizes = (
            np.searchsorted(self._keys, keys[hits], side="right") - bucket_starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes) // _KEYS_PER_BATCH)) + 1
        )
        for batch_hits, starts, counts in np.split(
            np.array([hits, bucket_starts, bucket_sizes]), split_points, axis=1
        ):
            passage_ids = self._owners[concat_ranges(starts, counts)]
            yield np.repeat(batch_hits, counts), passage_ids.astype(np.int64)


def _size_bitmask(size: int) -> np.uint64:
    return np.uint64(1 << size - 1)


def _pad_passages(passages: Sequence[np.ndarray]) -> np.ndarray:
    padded = np.zeros((len(passages), MAX_PASSAGE_WORDS + 1), np.uint64)
    for row, passage in zip(padded, passages):
        row[: len(passage)] = passage
    return padded


def _apply_random_edits(
    passage: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly edit a passage, then truncate or pad it with random words to its original size."""
    random_words = iter(
        rng.integers(2**63, size=2 * num_edits, dtype=np.uint64).tolist()
    )
    words = passage.tolist()
    for pos in sorted(rng.choice(len(words), num_edits, replace=False), reverse=True):
        new_word = next(random_words)
        words[pos : pos + 1] = ([], [new_word], [new_word, words[pos]])[rng.integers(3)]
    return np.array([*words, *random_words][: len(passage)], np.uint64)


def find_closest_substring(
    pattern: Sequence, text: Sequence, limit: float = np.inf
) -> tuple[int, int, int] | None:
    """Return the edit distance, start and end of the substring of ``text`` closest to ``pattern``.

    Returns None if the distance exceeds ``limit``.
    """
    distance, end = _find_best_match_end(pattern, text)
    if distance > limit:
        return None
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum distance and its earliest end, by Myers' bit-parallel algorithm (1999)."""
    symbol_masks: dict = {}
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
