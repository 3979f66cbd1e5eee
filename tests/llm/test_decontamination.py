"""Tests for SimHash fingerprints, Hamming radius joins and detection of injected benchmark items."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from lakewright.llm import decontamination
from lakewright.llm.decontamination import (
    HAMMING_RADIUS,
    WINDOW_CONFIGS,
    drop_contaminated,
    find_benchmark_matches,
    flag_contamination,
    join_within_hamming_radius,
    compute_window_fingerprints,
)
from lakewright.llm.scratch import store
from lakewright.plans.skew import merge_join
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows, settings

ITEMS_SCHEMA = "item_id bigint, text string"


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "size, step", sorted({config[:2] for config in WINDOW_CONFIGS})
)
def test_fingerprint_is_bitwise_majority_of_window_hashes(spark, size, step):
    rng = random.Random(size)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]

    def simhash(window: list[int]) -> int:
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in window) > size
            )
        )

    hashes_df = make_df(
        spark, "hashes array<bigint>", [(hashes,), (hashes[: size - 1],)]
    )
    expected = [
        (start, simhash(hashes[start : start + size]))
        for start in range(0, 71 - size, step)
    ]
    assert_rows(compute_window_fingerprints(hashes_df, size, step), expected)


def test_codegen_for_largest_window_stays_under_jit_method_size_limit(spark):
    hashes_df = store(
        spark.range(1).selectExpr(
            "id AS id_key", "id AS content_key", "array(id) AS hashes"
        ),
        "hashes",
    )
    index_df = make_df(
        spark, "item bigint, length int, offset int, wanted bigint", [(1, 1, 1, 1)]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_within_hamming_radius(
            compute_window_fingerprints(hashes_df, *WINDOW_CONFIGS[-1][:2]),
            index_df,
            HAMMING_RADIUS,
            10**6,
        )
        codegen = spark._jvm.PythonSQLUtils.explainString(
            joined_df._jdf.queryExecution(), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8_000


@pytest.mark.parametrize(
    "radius, broadcast_entries",
    [(3, 10**6), (7, 10**6), (7, 0), (9, 10**6), (HAMMING_RADIUS, 10**6)],
)
def test_hamming_join_returns_exactly_the_pairs_within_radius(
    spark, no_broadcast, radius, broadcast_entries
):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        value ^ sum(1 << bit for bit in rng.sample(range(64), n % 16))
        for value in targets
        for n in range(48)
    }
    windows_df = make_df(
        spark, "fingerprint bigint", [(to_signed_int64(value),) for value in probes]
    )
    index_df = make_df(
        spark, "wanted bigint", [(to_signed_int64(value),) for value in targets]
    )
    expected = [
        (to_signed_int64(a), to_signed_int64(b))
        for a in probes
        for b in targets
        if (a ^ b).bit_count() <= radius
    ]
    assert_rows(
        join_within_hamming_radius(
            windows_df, index_df, radius, broadcast_entries
        ).distinct(),
        expected,
    )


@pytest.mark.parametrize("radius", [HAMMING_RADIUS, None])
def test_flags_only_contaminated_documents(spark, no_broadcast, radius):
    short = "Die große Straße"
    medium = generate_text(50, 30)
    long = generate_text(51, 200)
    items = [
        (1, short),
        (2, medium),
        (3, long),
        (4, medium),
        (5, None),
        (6, "?!"),
        (None, generate_text(52, 24)),
    ]
    contaminated = {
        20: (f"{generate_text(60, 40)} DIE GROSSE, STRASSE!", 1, 1, 1.0),
        21: (medium.replace(" ", " |\n"), 1, 2, 1.0),
        22: (f"{generate_text(61, 5_000)} {long} {medium} {medium}", 2, 2, 1.0),
        23: (
            f"{generate_text(62, 9)} changed {medium.split(' ', 1)[1]} and so on",
            1,
            2,
            27 / 29,
        ),
        24: (medium.split(" ", 3)[3], 1, 2, 25 / 28),
        25: (generate_text(52, 24), 1, None, 1.0),
    }
    reversed_doc = (26, " ".join(reversed(medium.split())))
    documents = [
        *EDGE_CASE_ROWS,
        reversed_doc,
        *((doc_id, case[0]) for doc_id, case in contaminated.items()),
    ]
    flags_df = flag_contamination(
        make_corpus_df(spark, documents),
        make_df(spark, ITEMS_SCHEMA, items),
        radius=radius,
    )
    expected_clean = [
        (doc_id, False, 0, None, 0.0) for doc_id, _ in [*EDGE_CASE_ROWS, reversed_doc]
    ]
    assert_rows(
        flags_df,
        expected_clean
        + [(doc_id, True, *case[1:]) for doc_id, case in contaminated.items()],
    )


def test_detects_most_items_with_one_changed_word(spark):
    items = [(n, generate_text(200 + n, 24 + n % 16)) for n in range(80)]
    documents = [
        (
            n,
            f"{generate_text(n, 30)} {replace_random_words(text, n, 1)} {generate_text(100 + n, 30)}",
        )
        for n, text in items
    ]
    flags_df = flag_contamination(
        make_corpus_df(spark, documents), make_df(spark, ITEMS_SCHEMA, items)
    )
    assert flags_df.filter("contaminated").count() >= 0.9 * len(items)


def find_matches_brute_force(
    documents: list[tuple], items: list[tuple], min_similarity: float
) -> list[tuple]:
    """Find matches by comparing each item with the passage at every offset of every document."""

    def build_shingles(words: list[str]) -> set:
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}

    item_counts = Counter(
        shingle for _, text in items for shingle in build_shingles(text.split())
    )

    def find_best_match(words: list[str], item: list[str]) -> tuple:
        item_shingles = build_shingles(item)
        candidates = [(0.0, 0)]
        for start in range(1 - len(item), len(words)):
            window_shingles = build_shingles(words[max(start, 0) : start + len(item)])
            if item_shingles & window_shingles:
                shared, total = (
                    sum(Fraction(1, item_counts[shingle]) for shingle in subset)
                    for subset in (item_shingles & window_shingles, item_shingles)
                )
                candidates.append(
                    (
                        float(shared / (total + len(window_shingles - item_shingles))),
                        max(start, 0),
                    )
                )
        return max(candidates, key=lambda pair: pair[0])

    pairs = (
        (doc_id, item_id, *find_best_match(text.split(), item.split()))
        for doc_id, text in documents
        for item_id, item in items
    )
    return [
        (doc_id, item_id, pytest.approx(similarity), offset)
        for doc_id, item_id, similarity, offset in pairs
        if similarity >= min_similarity
    ]


def matches(
    spark, documents: list[tuple], items: list[tuple], **options
) -> list[tuple]:
    matches_df = find_benchmark_matches(
        make_corpus_df(spark, documents), make_df(spark, ITEMS_SCHEMA, items), **options
    )
    return sorted(
        collect_rows(matches_df, "id_key", "item_id", "similarity", "first_word")
    )


def test_finds_all_short_items_with_two_edits_that_meet_similarity_threshold(spark):
    # The items and their edited copies are synthetic.
    items = [(n, generate_text(300 + n, 15 + n % 9)) for n in range(54)]
    documents = [
        (
            n,
            f"{generate_text(n, n % 25)} {replace_random_words(text, n, 2)} {generate_text(100 + n, 9)}",
        )
        for n, text in items
    ]
    expected = find_matches_brute_force(documents, items, 0.5)
    assert len(expected) > 30
    assert matches(spark, documents, items, radius=None) == expected


@pytest.mark.parametrize("least, broadcast_entries", [(0.5, 10**6), (0.2, 0)])
def test_exact_search_matches_brute_force(
    spark, no_broadcast, least, broadcast_entries
):
    # The items and their truncated, padded, rotated and repeated copies are synthetic.
    texts = [generate_text(400 + n, n) for n in (1, 2, 3, 4, 9, 17, 31, 70)] + [
        "ab cd " * 6 + "ef"
    ]
    items = list(
        enumerate(
            texts
            + [f"{generate_text(70, 12)} {generate_text(80 + n, 4)}" for n in range(3)]
        )
    )
    rng, variants = random.Random(0), []
    for words in (text.split() for _, text in items):
        split_index = rng.randrange(len(words))
        head = words[:split_index]
        tail = words[split_index:]
        for variant in (
            head,
            tail,
            head + tail[1:],
            [*head, "put", "in", *tail],
            tail + head,
            words * 3,
        ):
            prefix, suffix = (
                generate_text(rng.randrange(999), rng.choice([0, 5, 22]))
                for _ in range(2)
            )
            variants.append(" ".join([prefix, *variant, suffix]))
    documents = list(enumerate(variants))
    options = {
        "radius": None,
        "min_similarity": least,
        "max_broadcast_entries": broadcast_entries,
    }
    assert matches(spark, documents * 2, items, **options) == find_matches_brute_force(
        documents, items, least
    )


def test_fingerprint_search_recalls_all_unchanged_and_90_percent_of_edited_items(spark):
    # The items and their edited copies are synthetic.
    lengths = [config.min_words for config in WINDOW_CONFIGS[:-4]] + [
        *range(12, 60),
        200,
    ]
    items = list(
        enumerate(["of", *(generate_text(500 + length, length) for length in lengths)])
    )
    cases = [
        (n, text, n_changes)
        for n, text in items
        for n_changes in range(4)
        for _ in range(8)
    ]
    cases = [
        (n, text, n_changes)
        for n, text, n_changes in cases
        if 8 * n_changes < len(text.split())
    ]
    documents = [
        (
            i,
            f"{generate_text(i, i % 8)} {replace_random_words(text, i, n_changes)} {generate_text(9000 + i, 9)}",
        )
        for i, (_, text, n_changes) in enumerate(cases)
    ]
    exact, approximate = (
        {row[:2] for row in matches(spark, documents, items, radius=radius)}
        for radius in (None, HAMMING_RADIUS)
    )
    assert approximate <= exact
    for edit_count, min_recall in enumerate([1, 0.9, 0.9, 0.9]):
        expected = exact & {
            (i, n)
            for i, (n, _, n_changes) in enumerate(cases)
            if n_changes == edit_count
        }
        assert len(approximate & expected) >= min_recall * len(expected) > 200


def test_radius_search_finds_unchanged_item(spark):
    documents = [
        (1, f"{generate_text(60, 40)} {generate_text(50, 20)}"),
        (2, generate_text(61, 40)),
    ]
    assert matches(spark, documents, [(7, generate_text(50, 20))], radius=7) == [
        (1, 7, 1.0, 40)
    ]


def test_shared_template_is_downweighted_and_rows_are_dropped_individually(spark):
    template = generate_text(70, 24)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, f"{template} {generate_text(80 + n, 6)}") for n in range(10)],
    )
    leaked_text = f"{template} {generate_text(80, 6)}"
    clean_text = f"{template} {generate_text(99, 6)}"
    documents_df = make_corpus_df(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, clean_text),
            (None, leaked_text),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(documents_df, items_df)
    assert clean_df.columns == documents_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, clean_text), (None, None)])


@pytest.mark.parametrize("crowded", [False, True])
def test_prefilter_shuffles_only_possible_candidates_without_losing_matches(
    spark, monkeypatch, crowded
):
    def spy_merge_join(texts_df, *args):
        shuffled_rows.extend(collect_rows(texts_df, "text"))
        return merge_join(texts_df, *args)

    shuffled_rows, item = [], generate_text(50, 20)
    monkeypatch.setattr(decontamination, "merge_join", spy_merge_join)
    if crowded:
        monkeypatch.setattr(decontamination, "KEY_RANGES", 2)
    leaked_docs = [(n, f"{generate_text(100 + n, 30)} {item}") for n in range(8)] + [
        (1, item),
        (1, item),
        (None, item),
    ]
    clean_docs = [(n, generate_text(200 + n, 40)) for n in range(40)] + [
        (None, None),
        (1, None),
        (2, ""),
    ]
    flags_df = flag_contamination(
        make_corpus_df(spark, leaked_docs + clean_docs),
        make_df(spark, ITEMS_SCHEMA, [(7, item)]),
    )
    expected = [(doc_id, True, 1, 7, 1.0) for doc_id, _ in leaked_docs]
    assert_rows(
        flags_df, expected + [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_docs]
    )
    assert (
        len(shuffled_rows) > len(leaked_docs)
        if crowded
        else len(shuffled_rows) == len(leaked_docs)
    )


def test_empty_tables(spark):
    flags_df = flag_contamination(
        make_corpus_df(spark, EDGE_CASE_ROWS), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_rows(flags_df, "contaminated") == [(False,)] * len(EDGE_CASE_ROWS)
    assert flag_contamination(
        make_corpus_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b c")])
    ).isEmpty()
