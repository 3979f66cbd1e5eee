"""Tests that packing plans are near-optimal and that packed sequences contain every token ID exactly once."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewright.llm.configurations import (
    KnapsackSolver,
    coarsen_histogram,
    plan_sequences,
    solve_lp_relaxation,
)
from lakewright.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lakewright.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows

HISTOGRAMS = st.dictionaries(
    st.integers(1, 20), st.integers(1, 3), min_size=1, max_size=4
)


def count_slots(plan: dict) -> Counter:
    slots = Counter()
    for configuration, copies in plan.items():
        for length in configuration:
            slots[length] += copies
    return slots


@given(HISTOGRAMS, st.lists(st.integers(0, 30), min_size=4, max_size=4))
def test_knapsack_finds_optimal_configuration(histogram, prices):
    lengths, counts, prices = (
        np.array(list(histogram)),
        list(histogram.values()),
        np.array(prices[: len(histogram)]),
    )
    feasible = [
        quantities
        for quantities in product(*(range(count + 1) for count in counts))
        if lengths @ quantities <= 20
    ]
    best = KnapsackSolver(lengths, np.array(counts), 20).best(prices)
    assert tuple(best) in feasible and prices @ best == max(
        prices @ quantities for quantities in feasible
    )


@settings(deadline=None, max_examples=60)
@given(HISTOGRAMS)
def test_small_plan_is_within_one_sequence_of_optimal(histogram):
    plan = plan_sequences(histogram, 20)
    assert count_slots(plan) == histogram and max(map(sum, plan)) <= 20
    assert (
        sum(plan.values())
        <= brute_force.count_optimal_bins(list(Counter(histogram).elements()), 20) + 1
    )


def test_lp_relaxation_finds_perfect_packing_missed_by_greedy_best_fit():
    histogram = {2058: 6, 1044: 6, 1034: 6, 1004: 12}
    assert (
        brute_force.count_best_fit_bins(list(Counter(histogram).elements()), 4096) == 11
    )
    lp_solution = solve_lp_relaxation(histogram, 4096)
    assert sum(lp_solution.values()) == pytest.approx(9, rel=0.02)
    assert all(
        count_slots(lp_solution)[length] >= count - 1e-9
        for length, count in histogram.items()
    )
    scaled_histogram = {length: count * 10**10 for length, count in histogram.items()}
    assert (
        count_slots(plan := plan_sequences(scaled_histogram, 4096)) == scaled_histogram
        and sum(plan.values()) <= 9.1 * 10**10
    )


@pytest.mark.parametrize(
    "shortest, longest, share", [(1, 512, 1.003), (110, 250, 0.96)]
)
def test_plan_for_many_lengths_is_competitive_with_greedy_best_fit(
    shortest, longest, share
):
    lengths = random.Random(1).choices(range(shortest, longest + 1), k=3_000)
    plan = plan_sequences(Counter(lengths), 512)
    assert count_slots(plan) == Counter(lengths) and max(map(sum, plan)) <= 512
    assert sum(plan.values()) <= share * brute_force.count_best_fit_bins(lengths, 512)


def test_coarsen_histogram_only_rounds_lengths_up():
    assert coarsen_histogram({1: 5, 2: 1, 10: 1, 11: 9, 30: 1}, 3) == {
        2: 6,
        11: 10,
        30: 1,
    }


@pytest.mark.parametrize(
    "documents",
    [EDGE_CASE_ROWS + [(n, generate_text(n, n)) for n in range(12, 99)], []],
    ids=["odd", "empty"],
)
def test_sequences_contain_each_piece_once_at_its_offset(spark, documents):
    pieces_df = tokenize_into_pieces(
        make_corpus_df(spark, documents), tokenizer_file("word_bpe_49k.json"), 1, 128
    )
    packed_df = pack_pieces(pieces_df, 128)
    assert_rows(
        packed_df.select(*pieces_df.columns), brute_force.pieces(documents, 128)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= brute_force.count_best_fit_bins([row.length for row in packed_rows], 128) + 1
    )
    assert all(
        len(row.ids) == 4 * row.n_tokens <= 4 * 128 for row in sequences.values()
    )
    for piece in packed_rows:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = with_conflicting_columns(
        spark.range(60_000).selectExpr("id", "if(id % 3 = 0, id % 50 + 1, 7) AS length")
    )
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(num_partitions), 64)
        for num_partitions in (1, 7)
    )
    assert first_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    placements = sorted(collect_rows(first_df, "sequence_id", "offset", "length", "id"))
    assert placements == sorted(
        collect_rows(second_df, "sequence_id", "offset", "length", "id")
    )
    total_tokens = sum(placement[2] for placement in placements)
    assert len(placements) == 60_000 and brute_force.count_contiguous_sequences(
        placements, 64
    ) <= 1.01 * math.ceil(total_tokens / 64)


@pytest.mark.parametrize("length", [None, 65])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(make_df(spark, "length int", [(3,), (length,)]), 64)
