"""Test conversation repair against a search over all edit scripts, using synthetic messages."""

import math
import random
from dataclasses import asdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from starweave.llm import queries
from starweave.llm.conversation_repair import (
    EditCosts,
    _message_transitions,
    compute_repair_report,
    compute_repair_edits,
    build_repair_report,
    apply_repair_edits,
)
from starweave.llm.survivors import Transition, SurvivorPaths
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    get_shuffle_column_types,
    collect_sorted_tuples,
)
from tests.llm.repair_by_search import build_expected_report
from tests.support import read_table_records

MESSAGES_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def generate_random_conversations(seed, count, longest):
    rng = random.Random(seed)
    roles = (
        ["user"] * 5
        + ["assistant"] * 5
        + ["system", "system", "agent", "tool", "", None]
    )

    def generate_message(conv_id, turn):
        number = rng.randrange(3 * longest)
        texts = [
            f"Fine {number}.",
            f"Why {number}? \n",
            f"Cut {number}",
            f"Oh {number}!",
        ] * 3
        turn = rng.choice([turn] * 9 + [turn + 1, 3 * turn, None])
        return conv_id, turn, rng.choice(roles), rng.choice([*texts, " \t", None, " "])

    return [
        generate_message(n, turn)
        for n in range(count)
        for turn in range(rng.randint(1, longest))
    ]


def test_survivor_paths_find_min_cost_path_with_lexicographic_tie_break():
    rng = random.Random(1)

    def generate_transitions():
        return [
            Transition(label, rng.randrange(3), rng.randrange(2)) for label in "abc"
        ]

    for _ in range(200):
        steps = [
            {state: generate_transitions() for state in range(3)} for _ in range(5)
        ]
        steps.append({state: [Transition("", "end", 0)] for state in range(3)})
        paths = [[Transition("", 0, 0)]]
        for step in steps:
            paths = [
                [*path, transition]
                for path in paths
                for transition in step[path[-1].target]
            ]
        best_path = min(
            paths, key=lambda path: (sum(transition.cost for transition in path), path)
        )
        search = SurvivorPaths(0, math.inf)
        assert [
            transition for step in steps for transition in search.advance(step)
        ] == best_path[1:]
        assert search.node_count == 1


def test_edits_are_emitted_incrementally_for_long_conversations():
    rng = random.Random(2)
    search = SurvivorPaths("", EditCosts().margin)
    num_emitted = 0
    for num_read in range(1, 20_000):
        role_initial = "u" if rng.random() < 0.1 else "au"[num_read % 2]
        fault = rng.choice([None] * 18 + ["blank", "truncated"])
        num_emitted += len(
            search.advance(_message_transitions(role_initial, fault, EditCosts()))
        )
        assert num_read - num_emitted < 20 and search.node_count < 50


def test_ties_are_broken_by_earliest_edits(spark):
    rows = [(1, turn, "user", f"Hello {turn}?") for turn in range(3001)]
    for size in (10_000, 250):
        report = build_repair_report(
            compute_repair_edits(
                create_documents_df(spark, rows, MESSAGES_SCHEMA), EditCosts(), size
            )
        )
        assert collect_sorted_tuples(report, "cost", "audit") == [
            (3002, "KI" + "KR" * 1500)
        ]


def test_all_short_conversations_get_min_cost_repair(spark):
    message_templates = [
        *product(("system", "user", "assistant", "tool"), ("{}.", "{}")),
        ("user", ""),
    ]
    conversations = [
        conversation
        for length in range(1, 5)
        for conversation in product(message_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conversation in enumerate(conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    report = build_repair_report(
        compute_repair_edits(create_documents_df(spark, rows, MESSAGES_SCHEMA))
    )
    assert collect_sorted_tuples(report) == sort_rows(build_expected_report(rows))


@pytest.mark.parametrize(
    ("size", "costs"),
    [
        (1000, EditCosts()),
        (1, EditCosts()),
        (7, EditCosts()),
        (4, EditCosts(5, 1, 1, 3)),
    ],
)
def test_edits_are_independent_of_part_size(spark, size, costs):
    rows = generate_random_conversations(3, count=150, longest=30)
    rows += [(None, *row[1:]) for row in rows[:40]] + rows[:60]
    edits = compute_repair_edits(
        create_documents_df(spark, rows, MESSAGES_SCHEMA), costs, size
    )
    assert collect_sorted_tuples(build_repair_report(edits)) == sort_rows(
        build_expected_report(rows, **asdict(costs))
    )


@pytest.mark.parametrize(
    ("size", "costs"), [(1000, EditCosts()), (12, EditCosts(5, 1, 1, 3))]
)
def test_compute_repair_report_finds_min_cost_repairs(spark, size, costs):
    rows = generate_random_conversations(4, count=150, longest=30)
    rows += [(None, *row[1:]) for row in rows[:40]] + rows[:60]
    clashing_columns = dict.fromkeys(["part", "cost", "fault"], F.lit(7))
    report = compute_repair_report(
        create_documents_df(spark, rows, MESSAGES_SCHEMA).withColumns(clashing_columns),
        costs,
        size,
    )
    assert collect_sorted_tuples(report) == sort_rows(
        build_expected_report(rows, **asdict(costs))
    )


def test_compute_repair_report_uses_one_shuffle_for_short_conversations(spark):
    messages = create_documents_df(
        spark, generate_random_conversations(5, count=10, longest=5), MESSAGES_SCHEMA
    )
    assert len(get_shuffle_column_types(compute_repair_report(messages))) == 1
    assert compute_repair_report(
        create_documents_df(spark, [], MESSAGES_SCHEMA)
    ).isEmpty()


def test_repaired_messages_are_renumbered(spark):
    long_text = "word " * 300_000 + "end."
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 4, "assistant", long_text),
        (1, 5, "user", "Thanks"),
    ]
    rows += [(1, 5, "user", "Thanks"), (1, 6, "user", "Welcome!"), (2, 0, None, None)]
    rows += [(None, None, "user", "Anyone?")]
    repaired = apply_repair_edits(
        compute_repair_edits(create_documents_df(spark, rows, MESSAGES_SCHEMA))
    )
    assert collect_sorted_tuples(repaired) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", ""),
        (1, 2, "assistant", long_text),
        (1, 3, "user", "Thanks"),
        (1, 4, "assistant", "Welcome!"),
        (None, 0, "user", "Anyone?"),
        (None, 1, "assistant", ""),
    ]


def test_heavily_duplicated_message_is_split_across_parts(spark):
    messages = spark.range(30_000).selectExpr(
        "7 conv_id", "0 turn", "'user' role", "'Hi.' text"
    )
    edits = compute_repair_edits(messages, messages_per_part=1000)
    assert edits.groupBy("part").count().agg(F.max("count")).first()[0] == 1001
    assert build_repair_report(edits).first().audit == "K" + "D" * 29_999 + "I"


def test_empty_input_returns_no_rows(spark):
    edits = compute_repair_edits(create_documents_df(spark, [], MESSAGES_SCHEMA))
    assert build_repair_report(edits).isEmpty() and apply_repair_edits(edits).isEmpty()


def test_query_reports_every_conversation(spark, medium_dir):
    rows = [
        tuple(row.values()) for row in read_table_records(medium_dir, "conversations")
    ]
    assert collect_sorted_tuples(
        queries.conversation_repairs(spark, medium_dir)
    ) == sort_rows(build_expected_report(rows))
