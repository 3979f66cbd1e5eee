"""Tests for the general-purpose operators, using small tables with nulls, duplicates and ties."""

import random
import statistics
from datetime import date

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakewright.operators.aggregates import (
    group_stats,
    group_totals,
    pandas_group_mean,
    pivot_mean,
    top_groups,
)
from lakewright.operators.expectations import (
    CheckFailed,
    count_violations,
    enforce_report,
    expect_or_drop,
    expect_or_fail,
)
from lakewright.operators.joins import (
    annotate_counts,
    count_by_dimension,
    build_date_spine,
    period_lookup,
)
from lakewright.operators.profiles import distinct_counts, null_counts, value_range
from lakewright.operators.selection import filter_any_present, filter_project, preview
from tests.support import assert_rows, make_df, collect_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("a", 2), ("a", 3), ("a", None), ("b", 1), ("b", 1), ("c", None), (None, 9)],
    )


def test_group_totals(pairs):
    assert_rows(
        group_totals(pairs, ["key"], "value"), [("a", 5), ("b", 2), ("c", 0), (None, 9)]
    )


def test_group_stats_of_small_groups(pairs):
    assert_rows(
        group_stats(pairs, ["key"], "value"),
        [("a", 2, 2.5, 2.5), ("b", 2, 1.0, 1.0), ("c", 0, None, None)],
    )


def test_medians_of_large_groups_are_exact(spark, no_broadcast):
    rng = random.Random(1)
    groups = {
        "even": [rng.randrange(10**9) for _ in range(40_000)],
        "odd": [rng.randrange(10**9) for _ in range(10_001)],
        "gap in the middle": [*range(15_000), *range(10**6, 10**6 + 15_000)],
        "few values": [0, 1] * 8_000,
    }
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(key, value) for key, values in groups.items() for value in values],
    ).repartition(5)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert sorted(
        collect_rows(group_stats(df, ["key"], "value"), "key", "median")
    ) == sorted(expected)


def test_pandas_group_mean(pairs):
    assert_rows(
        pandas_group_mean(pairs, ["key"], "value"),
        [("a", 2.5), ("b", 1.0), ("c", None)],
    )


def test_pivot_returns_null_for_missing_combinations(spark):
    df = make_df(
        spark,
        "year int, line string, n int",
        [(1, "A", 1), (1, "A", 2), (2, "a", 5), (3, None, 7)],
    )
    assert_rows(
        pivot_mean(df, "year", "line", "n", {"A": "first", "B": "second"}),
        [(1, 1.5, None), (2, None, None)],
    )


def test_top_groups_break_ties_by_key(spark):
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [("b", 5), ("a", 5), ("c", 7), ("d", 1), ("e", None), (None, 9)],
    )
    assert collect_rows(top_groups(df, ["key"], "value", 3)) == [
        (1, "c", 7.0),
        (2, "a", 5.0),
        (3, "b", 5.0),
    ]
    assert top_groups(df.limit(0), ["key"], "value").isEmpty()


def test_profiles(pairs):
    assert_rows(
        null_counts(pairs), [("key", 7, 1, 6, 1 / 7), ("value", 7, 2, 5, 2 / 7)]
    )
    assert_rows(null_counts(pairs.limit(0), ["key"]), [("key", 0, 0, 0, None)])
    assert_rows(distinct_counts(pairs, pairs.columns), [("key", 3, 7), ("value", 4, 7)])
    assert collect_rows(pairs.agg(*value_range("value"))) == [(1, 9)]


def test_selection(spark, pairs):
    assert_rows(filter_project(pairs, F.col("key") == "b", ["value"]), [(1,), (1,)])
    assert collect_rows(preview(pairs, 2, [F.desc("value")]), "value") == [(9,), (3,)]
    assert preview(pairs, 3).count() == 3

    causes_df = make_df(
        spark,
        "a string, b string",
        [("NA", None), ("NA", "NA"), (None, "0"), ("na", "NA")],
    )
    assert_rows(filter_any_present(causes_df, ["a", "b"]), [(None, "0"), ("na", "NA")])


def test_lookup_joins_fan_out_on_duplicate_keys_and_never_match_null_keys(spark, pairs):
    labels_df = make_df(
        spark,
        "key string, label string",
        [("a", "x"), ("a", "x"), ("b", None), (None, "y"), ("z", "z")],
    )
    assert_rows(
        count_by_dimension(pairs, labels_df, "key", "label"), [("x", 6), (None, 2)]
    )
    expected = [
        ("a", 3, "x"),
        ("a", 3, "x"),
        ("b", 2, None),
        ("c", 1, None),
        (None, 1, None),
    ]
    assert_rows(annotate_counts(pairs, labels_df, "key"), expected)


def test_period_lookup_assigns_boundary_date_to_later_period(spark):
    first_start = date(2020, 1, 10)
    second_start = date(2020, 1, 20)
    days_df = make_df(
        spark,
        "day date",
        [(date(2020, 1, day),) for day in (9, 10, 19, 20, 31)] + [(None,)],
    )
    result_df = period_lookup(
        days_df, "day", {second_start: 0.2, first_start: 0.1}, before=1.0
    )
    expected = [
        (None, 1.0),
        (first_start, 0.1),
        (first_start, 0.1),
        (second_start, 0.2),
        (second_start, 0.2),
        (None, None),
    ]
    assert collect_rows(result_df, "period_start", "factor") == expected


def test_date_spine_includes_start_and_end_dates(spark):
    entities_df = make_df(
        spark,
        "id int, start date",
        [(1, date(2024, 2, 28)), (2, date(2024, 3, 2)), (3, None)],
    )
    spine_df = build_date_spine(
        entities_df, "id", F.col("start"), date(2024, 3, 1), "day"
    ).drop("start")
    assert_rows(
        spine_df,
        [(1, date(2024, 2, 28)), (1, date(2024, 2, 29)), (1, date(2024, 3, 1))],
    )


def test_null_condition_violates_expectation(pairs):
    rules = {
        "large": F.col("value") > 1,
        "keyed": F.isnotnull("key"),
        "any": F.lit(True),
    }
    observation = Observation()
    assert_rows(expect_or_drop(pairs, rules, observation), [("a", 2), ("a", 3)])
    assert observation.get == {"large": 4, "keyed": 1, "any": 0}
    assert collect_rows(count_violations(pairs, rules)) == [
        ("large", 4, False),
        ("keyed", 1, False),
        ("any", 0, True),
    ]
    with pytest.raises(CheckFailed, match="keyed, large"):
        expect_or_fail(pairs, rules)
    assert expect_or_fail(pairs, {"any": rules["any"]}) is pairs


def test_enforce_report_truncates_failure_list_and_writes_full_report(spark):
    with pytest.raises(CheckFailed, match="Bad: 0, 1, .* 19 and 980 more") as exc_info:
        enforce_report(
            spark.range(1000).withColumn("passed", F.lit(False)), "id", "Bad"
        )
    assert exc_info.value.failures == list(range(20))
    assert exc_info.value.report in str(exc_info.value)
    assert_rows(
        spark.read.json(exc_info.value.report), [(n, False) for n in range(1000)]
    )
