"""Tests for the iterative graph algorithms."""

import random
from functools import cache

import pytest

from lakewright.operators import graphs
from lakewright.operators.graphs import connected_components, longest_paths
from tests.support import assert_rows, make_df

WEIGHTED_EDGES_SCHEMA = "node int, target int, weight int"


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = [(7 * step % 200, 7 * (step + 1) % 200) for step in range(199)]
    star = [(999, leaf) for leaf in range(300, 340)]
    edges = make_df(
        spark, "a int, b int", [*chain, *star, *star, (500, 500), (501, None)]
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 340), 999)
    ]
    assert_rows(connected_components(edges), expected)


def test_longest_paths_selects_maximum_total_weight(spark):
    edges = [(node, node - 1, 1) for node in range(1, 200)] + [
        (300, 0, 5),
        (300, 10, 1),
        (301, 0, 50),
        (301, 10, 1),
    ]
    expected = [(node, node) for node in range(1, 200)] + [(300, 11), (301, 50)]
    assert_rows(longest_paths(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)), expected)


def test_layered_dag_converges_in_logarithmic_iterations(spark, monkeypatch):
    iterations = []
    original_extend_paths = graphs._extend_paths
    monkeypatch.setattr(
        graphs,
        "_extend_paths",
        lambda *args: iterations.append(1) or original_extend_paths(*args),
    )
    edges = [
        (node, node // 2 * 2 - step, 1) for node in range(2, 80) for step in (1, 2)
    ]
    assert_rows(
        longest_paths(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)),
        [(node, node // 2) for node in range(2, 80)],
    )
    assert len(iterations) <= 7


@pytest.mark.parametrize("max_branches", [1, 6, 256])
def test_path_lengths_are_independent_of_max_branches(spark, monkeypatch, max_branches):
    rng = random.Random(1)
    edges = [
        (node, rng.randrange(node), rng.randint(0, 3))
        for node in range(1, 40)
        for _ in range(1 + node % 3)
    ]
    expected_length = cache(
        lambda start: max(
            (
                weight + expected_length(dst)
                for src, dst, weight in edges
                if src == start
            ),
            default=0,
        )
    )
    monkeypatch.setattr(graphs, "MAX_BRANCHES", max_branches)
    assert_rows(
        longest_paths(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)),
        [(node, expected_length(node)) for node in range(1, 40)],
    )


def test_nodes_that_reach_a_cycle_have_null_path_length(spark):
    edges = [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (4, 1, 1),
        (4, 6, 1),
        (3, 6, 1),
        (6, 7, 1),
        (8, 8, 1),
    ]
    expected = [(1, None), (2, None), (3, None), (4, None), (6, 1), (8, None)]
    assert_rows(longest_paths(make_df(spark, WEIGHTED_EDGES_SCHEMA, edges)), expected)


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(make_df(spark, "a int, b int", [])).isEmpty()
    assert longest_paths(make_df(spark, WEIGHTED_EDGES_SCHEMA, [])).isEmpty()
