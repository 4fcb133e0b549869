"""Shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned on the histogram of piece lengths, whose size depends on the sequence length
rather than the corpus size. The plan is a list of patterns, each giving the lengths that share a
sequence and the number of sequences packed that way. Each piece is then ranked among pieces of the
same length and assigned a slot by joining against the plan.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import store
from starweave.llm.tokenizing import ID_TYPE
from starweave.plans.ranking import number_rows
from starweave.plans.skew import lookup
from starweave.sources.tables import create_small_dataframe

_SLOTS_SCHEMA = (
    "length BIGINT, first_rank BIGINT, end_rank BIGINT, "
    "first_sequence BIGINT, sequences BIGINT, first_offset BIGINT"
)


class PackingPattern(NamedTuple):
    """Piece ``lengths`` totaling ``used`` tokens, and the number of ``sequences`` packed that way."""

    used: int
    lengths: tuple[int, ...]
    sequences: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the least-full sequences with enough capacity left."""
    patterns: list[PackingPattern] = []

    def push_pattern(lengths: tuple[int, ...], n_sequences: int) -> None:
        if lengths and n_sequences:
            heapq.heappush(patterns, PackingPattern(sum(lengths), lengths, n_sequences))

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_remaining, shortest.sequences)
            push_pattern((*shortest.lengths, length), n_assigned)
            push_pattern(shortest.lengths, shortest.sequences - n_assigned)
            n_remaining -= n_assigned
        # A new sequence is started only when no other has room, so each is filled before the next.
        n_full, remainder = divmod(n_remaining, capacity // length)
        push_pattern((length,) * (capacity // length), n_full)
        push_pattern((length,) * remainder, 1)
    return sorted(patterns, reverse=True)


def _iter_pattern_slots(patterns: Sequence[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each distinct length in each pattern.

    A length repeated within a pattern yields one row, so very short pieces do not inflate the join.
    """
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + repeats * pattern.sequences,
                "first_sequence": first_sequence,
                "sequences": pattern.sequences,
                "first_offset": offset,
            }
            next_rank[length] += repeats * pattern.sequences
            offset += repeats * length
        first_sequence += pattern.sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``, as produced by ``tokenize_pieces``.
    Pieces of equal length are ranked by document and start, and duplicate rows each get their own
    slot. Pieces whose length is null or outside 1 to ``capacity`` are kept, with both output columns
    null. Existing ``sequence_id`` and ``offset`` columns are overwritten, and all other columns pass
    through. Empty input returns an empty DataFrame.
    """
    indexed_pieces = store(
        pieces.select(
            F.monotonically_increasing_id().alias("piece"),
            "doc_id",
            "start",
            F.col("length").cast("long").alias("length"),
            F.struct("*").alias("row"),
        )
    )
    valid_pieces = indexed_pieces.drop("row").filter(
        F.col("length").between(1, capacity)
    )
    counts = valid_pieces.groupBy("length").count().toArrow().to_pydict()
    patterns = plan_patterns(dict(zip(counts["length"], counts["count"])), capacity)
    slots = create_small_dataframe(
        pieces.sparkSession, list(_iter_pattern_slots(patterns)), _SLOTS_SCHEMA
    )

    ranked = number_rows(valid_pieces, ["doc_id", "start", "piece"], ["length"], "rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) % sequences")
    offset = F.expr("first_offset + ((rank - first_rank) DIV sequences) * length")
    assignments = (
        lookup(ranked, slots, "length")
        .filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .select("piece", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    joined = indexed_pieces.select("piece", "row").join(assignments, "piece", "left")
    return joined.select(row.withField("offset", F.col("offset")).alias("row")).select(
        "row.*"
    )


def build_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and the unpadded ``n_tokens``.

    ``segments`` records the position of each piece, for building attention masks.
    """
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padding = F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )
