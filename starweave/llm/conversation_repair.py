"""Minimum-cost repair of conversations into alternating user and assistant messages.

A well-formed conversation is either empty or an optional system message followed by user/assistant
pairs. Roles are identified by their first letter. The edit operations are Keep, Rerole, Delete and
Insert (of an empty message). The search is Viterbi decoding over the four states of this grammar,
and edits are emitted as soon as all survivor paths agree on them (see ``survivors``).

Long conversations are split into parts. Each part computes its minimum-cost path between every pair
of states, the same decoder chains these summaries to choose the boundary states, and the parts are
then repaired independently. The edits are identical to a single pass over the whole conversation.
"""

from __future__ import annotations

import functools
import hashlib
import io
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import ddl_to_arrow_schema
from starweave.llm.survivors import Transition, SurvivorPaths
from starweave.llm.tables import store, text_or_empty
from starweave.plans.ranking import number_rows
from starweave.plans.skew import lookup

MESSAGES_PER_PART = 10_000
FAULT_TYPES = ("blank", "duplicate", "truncated")

_START = ""
_SYSTEM = "s"
_USER = "u"
_ASSISTANT = "a"
_END = "$"
# The role expected next in each state. A state is the first letter of the previous role.
_EXPECTED_NEXT_ROLE = {
    _START: "user",
    _SYSTEM: "user",
    _USER: "assistant",
    _ASSISTANT: "user",
}
_CLOSING_INSERTS = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_PART_KEYS = ["conversation", "part"]
_SORT_COLUMNS = ["turn", "role", "text"]
_ROWS_PER_BATCH = 1024
_EDITS_SCHEMA = (
    "conv_id BIGINT, part BIGINT, step BIGINT, edit STRING, cost BIGINT, fault STRING, "
    "turn BIGINT, old_role STRING, role STRING, text STRING"
)
_REPORT_SCHEMA = (
    "conv_id BIGINT, gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, "
    "illegal BIGINT, cost BIGINT, audit STRING, repaired_sha256 STRING"
)


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keep is free; ``truncated`` is a penalty for retaining a truncated message."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"all costs must be positive: {self}")

    @property
    def margin(self) -> int:
        """Maximum cost advantage of one state over another: two inserts and a system message delete."""
        return 2 * self.insert + self.delete

    def of(self, edit: str, fault: str | None) -> int:
        base_cost = {"D": self.delete, "I": self.insert, "K": 0, "R": self.rerole}[edit]
        return base_cost + (
            self.truncated if fault == "truncated" and edit in "KR" else 0
        )


def compute_repair_edits(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return one row per edit, sequenced by ``part, step`` within each ``conv_id``.

    ``messages`` must have ``conv_id, turn, role, text``; other columns are ignored. Each output row
    has the operation's first letter as ``edit``, its ``cost``, the message's ``fault``, ``turn``,
    ``old_role`` and ``text``, and the repaired ``role`` (null for a deletion). Ties between
    equal-cost repairs go to the lexicographically smallest sequence of edit codes.

    A message's fault is the first that applies of ``blank`` (only ASCII whitespace), ``duplicate``
    (the same role and text occur earlier) and ``truncated`` (does not end in one of ``.!?``). Blank
    and duplicate messages are always deleted. Messages are ordered by turn (nulls first), then role
    and text, so a repeated row is a duplicate. A null role or text is treated as empty, invalid
    UTF-8 is replaced with U+FFFD, and long texts are preserved in full. Rows with a null id form one
    conversation, and empty input returns no rows. ``messages_per_part`` limits how much of a
    conversation one task processes and affects only the ``part`` and ``step`` numbering.
    """
    single_parts, split_parts = _split_by_length(messages, costs, messages_per_part)
    edits = _decode_parts(single_parts, costs)
    return (
        edits if split_parts is None else edits.union(_decode_parts(split_parts, costs))
    )


def apply_repair_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, turn, role, text``, with zero-based turns."""
    retained = edits.filter(F.col("edit") != "D").withColumn(
        "conversation", F.struct("conv_id")
    )
    numbered = number_rows(retained, ["part", "step"], within=["conversation"])
    return numbered.select("conv_id", F.col("position").alias("turn"), "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Return one row per conversation with fault counts, total ``cost``, audit trail and checksum.

    ``gaps`` counts missing turns between the first and last turn, and ``illegal`` counts invalid
    role transitions between adjacent messages. ``audit`` concatenates all edit codes, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. The digest must be
    computed sequentially, so each conversation streams through one task that buffers only the audit.
    """
    by_conversation = edits.repartition("conv_id")
    return _map_sorted_groups(
        by_conversation, ["conv_id"], ["part", "step"], _summarize_edits, _REPORT_SCHEMA
    )


def compute_repair_report(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Fuse :func:`compute_repair_edits` and :func:`build_repair_report`, with identical results.

    A single-part conversation is summarized incrementally in the task that decodes it, so its texts
    are shuffled only once. Only the edits of multi-part conversations need another shuffle.
    """

    def repair_and_summarize(conversation: Iterator[dict]) -> Iterator[tuple]:
        return _summarize_edits(
            dict(zip(edit_columns, edit)) for edit in _repair_part(conversation, costs)
        )

    edit_columns = ddl_to_arrow_schema(_EDITS_SCHEMA).names
    single_parts, split_parts = _split_by_length(messages, costs, messages_per_part)
    report = _map_sorted_groups(
        single_parts,
        _PART_KEYS,
        [*_SORT_COLUMNS, "copy"],
        repair_and_summarize,
        _REPORT_SCHEMA,
    )
    return (
        report
        if split_parts is None
        else report.union(build_repair_report(_decode_parts(split_parts, costs)))
    )


def _split_by_length(
    messages: DataFrame, costs: EditCosts, messages_per_part: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return single-part conversations and the parts of longer ones (or None), ready to decode."""
    if messages_per_part < 1:
        raise ValueError("messages_per_part must be positive")
    normalized = messages.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.col("turn").cast("long"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    long_conversations = store(
        normalized.groupBy("conversation")
        .count()
        .filter(F.col("count") > messages_per_part)
    )
    if long_conversations.isEmpty():
        return _as_single_parts(normalized), None
    single_parts = _as_single_parts(
        lookup(normalized, long_conversations, "conversation", "left_anti")
    )
    split_parts = _split_into_parts(
        lookup(normalized, long_conversations, "conversation", "left_semi"),
        messages_per_part,
    )
    return single_parts, split_parts.join(
        _find_boundary_states(split_parts, costs), _PART_KEYS
    ).repartition(*_PART_KEYS)


def _summarize_edits(edits: Iterator[dict]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    audit = io.StringIO()
    totals = Counter()
    separator = ""
    prev_turn = prev_initial = None
    for row in edits:
        audit.write(row["edit"])
        totals["cost"] += row["cost"]
        if row["edit"] != "D":
            digest.update(f"{separator}{row['role']}:{row['text']}".encode())
            separator = "\n"
        if row["edit"] != "I":
            turn, initial = row["turn"], row["old_role"][:1]
            totals[row["fault"]] += 1
            if prev_turn is not None:
                totals["gaps"] += max(turn - prev_turn - 1, 0)
            if prev_initial is not None:
                totals["illegal"] += (
                    prev_initial,
                    initial,
                ) not in _VALID_ROLE_TRANSITIONS
            prev_turn, prev_initial = turn, initial
    counts = (
        min(totals[name], 2**63 - 1)
        for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
    )
    yield row["conv_id"], *counts, audit.getvalue(), digest.hexdigest()


@functools.cache
def _message_transitions(
    initial: str, fault: str | None, costs: EditCosts
) -> dict[str, list[Transition]]:
    """Return each state's transitions for one message: an optional insert, then the message's edit."""
    must_delete = fault in ("blank", "duplicate")

    def candidate_edits(state: str) -> Iterator[tuple[str, str]]:
        expected_initial = _EXPECTED_NEXT_ROLE[state][0]
        yield "D", state
        if not must_delete:
            if initial == expected_initial or (state, initial) == (_START, _SYSTEM):
                yield "K", initial
            yield "R", expected_initial

    def transitions_from(state: str) -> Iterator[Transition]:
        # One insert is enough: a second would return to a state that expects the same role.
        for prefix, intermediate_state in (
            ("", state),
            ("I", _EXPECTED_NEXT_ROLE[state][0]),
        ):
            for edit, target in candidate_edits(intermediate_state):
                label = prefix + edit
                yield Transition(
                    label, target, sum(costs.of(op, fault) for op in label)
                )

    return {state: sorted(transitions_from(state)) for state in _EXPECTED_NEXT_ROLE}


@functools.cache
def _final_transitions(costs: EditCosts) -> dict[str, list[Transition]]:
    return {
        state: [Transition("I" * num_inserts, _END, num_inserts * costs.insert)]
        for state, num_inserts in _CLOSING_INSERTS.items()
    }


def _as_single_parts(messages: DataFrame) -> DataFrame:
    flagged = _flag_faults(
        messages.withColumn("seen_before", F.lit(False)), ["conversation"]
    )
    return flagged.withColumns(
        {"part": F.lit(0), "entry": F.lit(_START), "exit": F.lit(_END)}
    )


def _split_into_parts(messages: DataFrame, messages_per_part: int) -> DataFrame:
    """Split long conversations into parts, using a join to detect duplicates across parts."""
    # Add a unique tie-breaker so that identical rows can fall into different range partitions.
    with_row_id = store(messages.withColumn("copy", F.monotonically_increasing_id()))
    parts = number_rows(
        with_row_id, [*_SORT_COLUMNS, "copy"], within=["conversation"]
    ).select(
        *messages.columns,
        F.expr(f"position DIV {messages_per_part}").alias("part"),
        F.struct("role", F.unhex(F.sha2("text", 256)).alias("digest")).alias("content"),
    )
    first_parts = parts.groupBy("conversation", "content").agg(
        F.min("part").alias("first_part")
    )
    seen_before = (F.col("first_part") < F.col("part")).alias("seen_before")
    joined = lookup(parts, first_parts, ["conversation", "content"])
    return store(
        _flag_faults(joined.select(*messages.columns, "part", seen_before), _PART_KEYS)
    )


def _flag_faults(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and add each message's ``fault`` and role ``initial``."""
    occurrence = F.row_number().over(
        Window.partitionBy(*keys, "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("seen_before") | (F.col("copy") > 1), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
    )
    return (
        parts.repartition(*keys)
        .withColumns(
            {
                "copy": occurrence,
                "ending": last_char,
                "initial": F.substring("role", 1, 1),
            }
        )
        .withColumn("fault", fault)
        .drop("seen_before", "ending")
    )


def _find_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states on the minimum-cost repair path."""

    def summarize_part(messages: Iterator[dict]) -> Iterator[tuple]:
        decoders = {
            entry_state: SurvivorPaths(entry_state, costs.margin)
            for entry_state in _EXPECTED_NEXT_ROLE
        }
        for row in messages:
            for decoder in decoders.values():
                decoder.advance(
                    _message_transitions(row["initial"], row["fault"], costs)
                )
        for entry_state, decoder in decoders.items():
            for rank, (exit_state, cost) in enumerate(decoder.costs.items()):
                yield row["conversation"], row[
                    "part"
                ], entry_state, rank, exit_state, cost

    def chain_parts(summaries: Iterator[dict]) -> Iterator[tuple]:
        first_row = next(summaries)
        decoder = SurvivorPaths(_START, costs.margin)

        def decode_path() -> Iterator[Transition]:
            for _, rows in groupby(chain([first_row], summaries), itemgetter("part")):
                transitions = defaultdict(list)
                for row in rows:
                    transitions[row["entry"]].append(
                        Transition(row["place"], row["exit"], row["cost"])
                    )
                yield from decoder.advance(transitions)
            yield from decoder.advance(_final_transitions(costs))

        states = (transition.target for transition in decode_path())
        entry_state, exit_state = _START, next(states)
        for part, next_state in enumerate(states):
            # The last part also emits the closing inserts.
            yield first_row["conversation"], part, entry_state, (
                _END if next_state == _END else exit_state
            )
            entry_state, exit_state = exit_state, next_state

    key_fields = "conversation STRUCT<id: BIGINT>, part BIGINT"
    summary_schema = f"{key_fields}, entry STRING, place INT, exit STRING, cost BIGINT"
    by_part = parts.repartition(*_PART_KEYS)
    summaries = _map_sorted_groups(
        by_part, _PART_KEYS, [*_SORT_COLUMNS, "copy"], summarize_part, summary_schema
    )
    boundary_schema = f"{key_fields}, entry STRING, exit STRING"
    by_conversation = summaries.repartition("conversation")
    return store(
        _map_sorted_groups(
            by_conversation,
            ["conversation"],
            ["part", "place"],
            chain_parts,
            boundary_schema,
        )
    )


def _decode_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    repair = functools.partial(_repair_part, costs=costs)
    return _map_sorted_groups(
        parts, _PART_KEYS, [*_SORT_COLUMNS, "copy"], repair, _EDITS_SCHEMA
    )


def _repair_part(messages: Iterator[dict], costs: EditCosts) -> Iterator[tuple]:
    first_row = next(messages)
    decoder = SurvivorPaths(first_row["entry"], costs.margin)
    pending_rows = deque()

    def decode_path() -> Iterator[Transition]:
        for row in chain([first_row], messages):
            pending_rows.append(row)
            yield from decoder.advance(
                _message_transitions(row["initial"], row["fault"], costs)
            )
        if first_row["exit"] == _END:
            yield from decoder.advance(_final_transitions(costs))
        yield from decoder.finish(first_row["exit"])

    state = first_row["entry"]
    key = (first_row["conversation"]["id"], first_row["part"])
    placeholder_row = {"fault": None, "turn": None, "role": None, "text": ""}
    for step, edit in enumerate(
        edit for transition in decode_path() for edit in transition.label
    ):
        row = placeholder_row if edit == "I" else pending_rows.popleft()
        role = {"D": None, "K": row["role"]}.get(edit, _EXPECTED_NEXT_ROLE[state])
        state = role[0] if role else state
        edit_fields = edit, costs.of(edit, row["fault"]), row["fault"]
        yield *key, step, *edit_fields, row["turn"], row["role"], role, row["text"]


def _map_sorted_groups(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``func``. Groups must not span partitions."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        groups = groupby(rows, itemgetter(*keys))
        results = chain.from_iterable(func(group) for _, group in groups)
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return partitioned_df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        map_partition, schema
    )
