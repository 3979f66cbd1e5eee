"""Unit tests for column expressions."""

import json
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import (
    coerce_arithmetic,
    exact_sum,
    rounded_ratio,
    safe_divide,
)
from lakewright.functions.casts import legacy_parse, try_parse, cast_with_wraparound
from lakewright.functions.collections import (
    deduplicate_by_key,
    lookup_value,
    safe_element_at,
)
from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import first_match
from lakewright.functions.storage import (
    ancestors,
    is_under_path,
    get_option_value,
    parse_storage_fields,
)
from lakewright.functions.text import render_template, strip, unicode_regex
from lakewright.functions.versions import parse_version, version_number
from tests.support import make_df, collect_rows, settings

SMALLEST, LARGEST = -(2**63), 2**63 - 1


@pytest.fixture
def check(spark) -> Callable:
    """Assert that an expression over the columns of ``schema`` maps each key of ``cases`` to its value."""

    def check_cases(
        expression: Callable[..., Column], cases: dict, schema: str = "text string"
    ) -> None:
        input_df = make_df(
            spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
        )
        actual = [
            value
            for (value,) in collect_rows(
                input_df.select(expression(*map(F.col, input_df.columns)))
            )
        ]
        assert dict(zip(cases, actual)) == cases

    return check_cases


def test_integer_parsing_accepts_only_sign_and_ascii_digits(check):
    rejected = [
        "N/A",
        "",
        "2.0",
        "1e1",
        "٣",
        "2147483648",
        "+",
        "1 2",
        "\xa07",
        "\x017",
        None,
    ]
    check(
        lambda text: try_parse(text, "int"),
        {"12": 12, " +007\t": 7, "-0": 0} | dict.fromkeys(rejected),
    )


def test_decimal_parsing_rounds_half_up_and_rejects_overflow(check):
    accepted = {
        "2.345": "2.35",
        "-2.345": "-2.35",
        ".5": "0.5",
        "5.": "5",
        "1E2": "100",
        "1e-999999999": "0",
    }
    rejected = ["99999999.995", "1e999999999", "NaN", "1,5", ".", "1d"]
    cases = {text: Decimal(value) for text, value in accepted.items()} | dict.fromkeys(
        rejected
    )
    check(lambda text: try_parse(text, "decimal(10,2)"), cases)


def test_legacy_casts_truncate_fractions_and_wrap_on_overflow(check):
    cases = {
        "2.7": 2,
        "-3.9": -3,
        ".25": 0,
        "5.": 5,
        " 7 ": 7,
        "70000": None,
        "1e1": None,
        ".": None,
    }
    check(lambda text: legacy_parse(text, "smallint"), cases)
    check(
        lambda n: cast_with_wraparound(n, "smallint"),
        {70000: 4464, -32769: 32767, LARGEST: -1, None: None},
        "n bigint",
    )


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.tuples(
            strategies.from_regex(
                r" ?[+-]?[0-9]{1,20}[.e]?[0-9]{0,2}[ x]?", fullmatch=True
            ),
            strategies.integers(SMALLEST, LARGEST),
        ),
        min_size=20,
        max_size=40,
    ),
    strategies.sampled_from(["smallint", "int", "bigint"]),
)
def test_legacy_casts_match_spark_with_ansi_disabled(spark, rows, target_type):
    df = make_df(spark, "text string, number bigint", rows)
    actual = collect_rows(
        df.select(
            legacy_parse(df.text, target_type),
            cast_with_wraparound(df.number, target_type),
        )
    )
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert actual == collect_rows(
            df.select(df.text.cast(target_type), df.number.cast(target_type))
        )


@pytest.mark.parametrize(
    ("kind", "results"),
    [("quotient", [-3, None]), ("remainder", [-1, 0]), ("ratio", [-3.5, float(2**63)])],
)
def test_safe_divide_handles_zero_null_and_overflow(check, kind, results):
    cases = dict(zip([(-7, 2), (SMALLEST, -1)], results)) | dict.fromkeys(
        [(7, 0), (None, 1), (1, None)]
    )
    check(lambda a, b: safe_divide(a, b, kind), cases, "a bigint, b bigint")


def test_coerce_arithmetic_parses_string_factors(check):
    cases = {
        (10.0, "1.05"): 10.5,
        (2.0, " 1e1 "): 20.0,
        (1.0, "NaN"): None,
        (1.0, "1f"): None,
        (None, "1"): None,
    }
    check(coerce_arithmetic, cases, "number double, factor string")


def test_ratios_round_half_up_from_exact_value(check):
    cases = {(1, 160): 0.0063, (5, 6): 0.8333, (0, 3): 0.0, (3, 3): 1.0, (1, 0): None}
    check(
        lambda numerator, denominator: rounded_ratio(numerator, denominator, 4),
        cases,
        "part int, whole int",
    )


def test_exact_sum_does_not_overflow(spark):
    assert (
        make_df(spark, "n bigint", [(LARGEST,)] * 3).agg(exact_sum("n")).first()[0]
        == 3 * LARGEST
    )


def test_safe_element_at_returns_null_for_out_of_range_index(check):
    cases = {1: "a", -1: "b", -2: "a"} | dict.fromkeys([0, 3, -3, -(2**31), None])
    check(
        lambda index: safe_element_at(F.lit(["a", "b"]), index), cases, "position int"
    )


def test_deduplicate_by_key_keeps_last_entry(spark):
    entries = [("b", "1"), ("a", "2"), (None, "3"), None, ("b", None), ("B", "4")]
    df = make_df(
        spark,
        "entries array<struct<k: string, v: string>>",
        [(entries,), ([None],), (None,)],
    )
    assert collect_rows(df.select(deduplicate_by_key(df.entries, "k"))) == [
        ([("B", "4"), ("a", "2"), ("b", None)],),
        ([],),
        (None,),
    ]


def test_lookup_value_and_first_match_return_default_for_null(check):
    check(lambda key: lookup_value(key, {"a": 1}, default=0), {"a": 1, "A": 0, None: 0})
    check(
        lambda text: first_match([(text == "a", 1), (text < "c", 2)], 3),
        {"a": 1, "b": 2, "c": 3, None: 3},
    )


def test_strict_json_parsing_rejects_partial_results(check):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"n": 1',
        '{"n": 1} more',
        '{"n": 1},{"n": 2}',
        "{'n': 1}",
        '[{"n": 1}]',
        '{"n": "1"}',
        '{"n": NaN}',
    ]
    cases = {' {"n": 1.5}\n': (1.5,), "{}": (None,)} | dict.fromkeys(
        [*malformed, "", "null", "7", None]
    )
    check(lambda text: parse_json_strictly(text, "struct<n: double>"), cases)


def test_strict_json_parsing_rejects_injection_into_wrapper_object(check):
    # The malformed documents are synthetic test data.
    suffixes = [
        '],"notes":["cut"',
        '],"x":[{}',
        '],"documents":[{}',
        '],"sealed":true}',
        "]}}",
        ']},"x":{"y":[',
    ]
    check(
        lambda text: parse_json_strictly(text, "struct<n: double>"),
        dict.fromkeys('{"n":9}' + suffix for suffix in suffixes),
    )


@hypothesis_settings(max_examples=5, deadline=None)
@given(strategies.randoms(use_true_random=True))
def test_strict_json_parsing_agrees_with_stdlib_on_fuzzed_input(spark, rng):
    def make_fuzzed_json() -> str:
        text = rng.choice(
            [
                '{"n": 1.5, "a": [true, {"b": null}, "x\\u00e9"]}',
                "{}",
                '{"n": {"m": [[], -0, 1e3]}}',
            ]
        )
        for _ in range(rng.randint(0, 3)):
            offset = rng.choice([len(text), rng.randint(0, len(text))])
            token = rng.choice([*'{}[]",:\\ 0e-\n\x01', "", '],"k":[', "{}"])
            text = text[:offset] + token + text[offset + rng.randint(0, 1) :]
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    df = make_df(spark, "text string", [(make_fuzzed_json(),) for _ in range(1000)])
    results = collect_rows(
        df.select("text", parse_json_strictly(df.text, "struct<n: string>").isNotNull())
    )
    assert [
        text for text, accepted in results if accepted != is_json_object(text)
    ] == []


def test_parses_storage_uris_and_option_lists(check):
    unknown = ("unknown",) * 3
    cases = {
        "abfss://c@a.blob.x.y/p": ("c", "a", "blob"),
        "abfss://c@a.dfs.xzy": unknown,
        None: unknown,
    }
    check(lambda uri: F.struct(*parse_storage_fields(uri, "x.y").values()), cases)
    check(
        lambda text: get_option_value(text, "host"),
        {"a -> 1, host->h.x , b -> 2": "h.x", "a -> 1": "unknown"},
    )


def test_path_matching_respects_directory_boundaries(check):
    check(
        lambda base: is_under_path(F.lit("s3://a/bc"), base),
        {"s3://a//": True, "s3://a/bc/": True, "s3://a/b": False},
    )
    check(ancestors, {"s3://a/bc": ["s3:", "s3:/", "s3://a", "s3://a/bc"], None: None})


def test_word_boundaries_and_whitespace_are_unicode_aware(check):
    cases = {
        "a DIV b": True,
        "🚆div": True,
        "édiv": False,
        "𝐀div": False,
        "div²": False,
        "div_": False,
    }
    check(lambda text: text.rlike(unicode_regex(r"\bdiv\b", ignore_case=True)), cases)
    check(strip, {"　\t a\nb\x1f\xa0": "a\nb", " ": "", None: None})


def test_render_template_substitutes_known_variables_in_order(check):
    variables = F.create_map(*map(F.lit, ["a", "1", "outer", "<{a}>", "odd", r"$0\1"]))
    cases = {
        "{a} {b} {{c}} {{a}}": "1 {b} {c} {1}",
        "{outer}{a}": "<1>1",
        "{a}{outer}": "1<{a}>",
        "{odd}": r"$0\1",
    }
    check(lambda template: render_template(template, variables), cases | {None: None})


def test_versions_are_parsed_and_compared_numerically(check):
    check(
        parse_version,
        {
            " 10.4.x-scala2.12": "10.4",
            "15.4 LTS": "15.4",
            "v9.1": None,
            "15": None,
            None: None,
        },
    )
    cases = {("9.1", "10.4"): True, ("3.12", "3.8"): False, (None, "1.0"): None}
    check(
        lambda a, b: version_number(a) < version_number(b), cases, "a string, b string"
    )
