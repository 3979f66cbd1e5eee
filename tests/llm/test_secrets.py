"""Tests for detecting and redacting known secret patterns and random strings. All credentials here are fake."""

import math
import random
import re
import string
import zlib
from pathlib import Path

import pandas
import pyspark
import pytest

from lakewright.llm.secrets import (
    fit_randomness_model,
    build_training_samples,
    redact_secrets,
    scan_secrets,
)
from tests.llm.brute_force import markov_probability, find_known_secrets
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows, make_df, collect_rows

FAKE_API_KEY = "q7Zp0XkV93mJw5TfB1yHc8Rx"
FRAGMENTS = [
    "Token",
    "api_key",
    "PASSWD",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "B7" * 4,
    "0af3" * 4,
    "é😀",
    "x.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        build_training_samples(
            make_corpus_df(
                spark,
                EDGE_CASE_ROWS + [(n, generate_text(n, 99)) for n in range(20, 600)],
            )
        )
    )


def test_known_pattern_spans_match_reference(spark, model):
    rng = random.Random(1)
    documents = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(400)
    ]
    scan_results = collect_rows(scan_secrets(make_corpus_df(spark, documents), model))
    pattern_matches = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in scan_results
    ]
    assert pattern_matches == [
        (doc_id, find_known_secrets(text)) for doc_id, text in documents
    ]
    assert {span[0] for _, spans in pattern_matches for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, model):
    documents_df = make_corpus_df(
        spark, [(1, f"😀 Api_Key' = '{'0af3' * 8}' password=1234567")]
    )
    assert_rows(
        scan_secrets(documents_df, model), [(1, [("assign", 2, 46), ("hex", 14, 46)])]
    )
    assert (
        redact_secrets(documents_df, model, "#").first().text
        == "😀 Api_Key' = '#' password=1234567"
    )


def test_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(100)
    ]
    phrases = [generate_text(1000 + n, 10) for n in range(150)]
    identifiers = [
        *(text.title().replace(" ", "") for text in phrases),
        *(text.replace(" ", "_") for text in phrases),
    ]
    assert sum(
        model.spans(f"é {key}.") == [("random", 2, 26)] for key in keys
    ) >= 0.98 * len(keys)
    assert not any(map(model.spans, identifiers))


def test_log_ratios_match_reference_markov_chains(spark):
    keys = [FAKE_API_KEY[i:] + FAKE_API_KEY[:i] for i in range(9)]
    identifiers = [generate_text(n, 5).replace(" ", "_", 3) for n in range(30)]
    labelled_rows = [(text, text in keys) for text in keys + identifiers]
    fitted_model = fit_randomness_model(
        make_df(spark, "text string, is_random boolean", labelled_rows)
    )
    training_sets = [
        [text for text in texts if zlib.crc32(text.encode()) % 5]
        for texts in (keys, identifiers)
    ]
    for candidate in FAKE_API_KEY, "bade_kilo", "++__9Z":
        probabilities = [
            [markov_probability(samples, *transition) for samples in training_sets]
            for transition in zip(["", *candidate], candidate)
        ]
        assert fitted_model.bits_per_character(candidate) == pytest.approx(
            sum(math.log2(a / b) for a, b in probabilities) / len(candidate)
        )


def test_ignores_identifiers_paths_dates_and_separators_but_detects_keys_across_alphabets(
    model,
):
    files = [
        path
        for package in (pandas, pyspark)
        for path in Path(package.__file__).parent.rglob("*.py")
    ]
    source_code = "".join(path.read_text(errors="ignore") for path in files)
    days = pandas.date_range("1995-01-01", "2030-01-01", 200)
    non_secret_groups = [
        set(re.findall(r"(?:def|class) (\w{20,})", source_code)),
        {"/".join(path.parts[-4:]) for path in files},
        [
            f"https://example.org/{day:%Y/%m/%d/%j%H%M}/index.html {day:%Y-%m-%d}--{day:%Y-12-31}"
            for day in days
        ],
        [
            separator * count
            for separator in ("-", "_", "/", "+", "+-", "-----+", "_-")
            for count in (20, 32, 80)
        ],
    ]
    for texts in non_secret_groups:
        assert sum(bool(model.spans(text)) for text in texts) <= 0.01 * len(texts)

    rng = random.Random(3)
    letter_sets = (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ABCDEF",
    )
    for alphabet in (
        *letter_sets,
        f"{string.ascii_letters}+/",
        f"{string.ascii_letters}-_",
    ):
        keys = [
            "".join(rng.choices(alphabet + string.digits, k=rng.randint(20, 64)))
            for _ in range(500)
        ]
        assert sum(bool(model.spans(key)) for key in keys) >= 0.95 * len(keys)


def test_redaction_changes_only_secrets(spark, model):
    secret_rows = [
        (20, f"token = '{'0af3' * 8}' and {FAKE_API_KEY}."),
        (21, FAKE_API_KEY),
        (22, "secret: short"),
    ]
    documents_df = make_corpus_df(spark, EDGE_CASE_ROWS + secret_rows)
    redacted_df = redact_secrets(documents_df, model, "#")
    assert redacted_df.columns == documents_df.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (20, "token = '#' and #."), (21, "#"), secret_rows[2]],
    )


def test_model_missing_a_training_class_detects_only_known_patterns(spark):
    samples_df = make_df(
        spark,
        "text string, is_random boolean",
        [("plain_name", False), (None, True), (FAKE_API_KEY, None)],
    )
    for untrained_model in fit_randomness_model(samples_df), fit_randomness_model(
        build_training_samples(make_corpus_df(spark, []))
    ):
        assert untrained_model.spans(f"{FAKE_API_KEY} token=12345678") == [
            ("assign", 25, 39)
        ]
        assert scan_secrets(make_corpus_df(spark, []), untrained_model).isEmpty()
