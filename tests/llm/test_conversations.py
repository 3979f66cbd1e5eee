"""Tests that conversation repairs match a brute-force search over edit sequences. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakewright.llm.conversations import repair_conversations
from lakewright.llm.grammars import build_re_pair_grammar
from lakewright.llm.transfers import EditCosts
from tests.llm.brute_force import repair_conversation
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows, settings

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "user", "assistant", "system", "agent", "tool", "", None]
TEXTS = [None, "", " \t\n", "Yes.", "No!\n", "Why? ", "Cut of", "é😀", "Done. "]


def generate_turns(n_conversations: int) -> list[tuple]:
    rng = random.Random(1)
    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 12)]),
            rng.choice(ROLES),
            rng.choice([*TEXTS, *[f"Line {n}."] * 9]),
        )
        for conv_id in [None, *range(n_conversations)]
        for n in range(rng.randint(1, 9))
    ]


def assert_repaired(spark, turns: list[tuple], **options) -> None:
    conversations = defaultdict(list)
    for conv_id, *turn in turns:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: repair_conversation(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }
    repairs = repair_conversations(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns)), **options
    )
    assert_rows(
        repairs.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, repaired) in expected.items()
        for i, turn in enumerate(repaired)
    ]
    assert_rows(repairs.turns(), expected_turns)


@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=40), max_size=6))
def test_grammar_expands_to_input_and_has_no_repeated_pairs(sequences):
    grammar = build_re_pair_grammar(sequences, 3)
    assert (
        grammar.evaluate([[0], [1], [2]], lambda left, right: left + right) == sequences
    )
    assert set(
        Counter(
            pair for sequence in grammar.sequences for pair in pairwise(sequence)
        ).values()
    ) <= {1}


def test_grammar_compresses_shared_subsequences():
    grammar = build_re_pair_grammar([[0, 1] * 512, [2, *[0, 1] * 512]], 3)
    assert len(grammar.rules) + sum(map(len, grammar.sequences)) < 15


@pytest.mark.parametrize("turns_per_segment", [4096, 2])
def test_repairs_have_minimum_cost_regardless_of_segment_size(spark, turns_per_segment):
    turns = generate_turns(600)
    long_turns = [
        (-1, 0, "user", "Long " * 100_000 + "?"),
        (-1, 2**62, "assistant", "Long " * 100_000 + "."),
    ]
    assert_repaired(
        spark, turns + turns[:50] + long_turns, turns_per_segment=turns_per_segment
    )


def test_long_conversation_is_distributed_across_tasks(spark):
    valid_df = spark.range(30_000).selectExpr(
        "1", "id", "if(id % 2 = 0, 'user', 'assistant')", "id || '.'"
    )
    duplicates_df = spark.range(30_000).selectExpr("1", "0", "'user'", "'0.'")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repairs = repair_conversations(
            valid_df.union(duplicates_df).toDF("conv_id", "turn", "role", "text")
        )
    assert collect_rows(repairs.report(), "duplicate", "cost", "audit") == [
        (30_000, 60_000, "K" + "D" * 30_000 + "K" * 29_999)
    ]
    assert (
        max(
            count
            for _, count in collect_rows(
                repairs.marked.groupBy("_metadata.file_name").count()
            )
        )
        < 25_000
    )


def test_high_delete_cost_favors_insertion(spark):
    question_df = make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "Anyone there?")])
    repaired_df = repair_conversations(question_df, EditCosts(delete=9)).turns()
    assert_rows(
        repaired_df,
        [(1, 0, 0, "K", "user", "Anyone there?"), (1, 1, None, "I", "assistant", "")],
    )


def test_empty_input(spark):
    assert_repaired(spark, [])
