"""Tests for row-level reconciliation, table profiling and baseline checks."""

import hashlib
import random
import zlib
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakewright.operators import digests, reconcile
from lakewright.operators.digests import prune_matching_buckets
from lakewright.operators.expectations import CheckFailed
from lakewright.parity import queries
from lakewright.parity.baselines import (
    BASELINE_SCHEMA,
    catalog_parity_reports,
    enforce_baseline,
    parity_reports,
)
from lakewright.parity.profiling import profile_catalog_tables, profile_listed_tables
from lakewright.parity.runs import enforce_run_parity
from lakewright.sources.tables import append_table, register_files
from tests.sample_notebooks import make_notebooks_df
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    get_physical_plan,
    find_queries_with_sql,
    collect_rows,
    settings,
    write_tree,
)

TABLE_VALUE_SCHEMA = "table_name string, n int"
NOTEBOOK_TABLES_SCHEMA = "notebook_id bigint, file_path string, tables array<string>"


@pytest.fixture(params=["outright", "by digests"])
def sides(spark, request):
    if request.param == "by digests":
        request.getfixturevalue("no_broadcast")
    old_df = make_df(
        spark, TABLE_VALUE_SCHEMA, [("a", 1)] * 3 + [("a", None), ("b", 2), ("c", 3)]
    )
    return old_df, make_df(
        spark, TABLE_VALUE_SCHEMA, [("c", 3), ("a", None), ("a", 1), ("b", None)]
    )


def test_diff_counts_duplicates_and_is_null_safe(sides):
    missing = [("a", 1), ("a", 1), ("b", 2)]
    assert_rows(reconcile.missing_rows(*sides), missing)
    assert_rows(
        reconcile.symmetric_diff(*sides),
        [*((*row, "old") for row in missing), ("b", None, "new")],
    )
    assert collect_rows(reconcile.table_parity(*sides)) == [(6, 4, 4, False)]
    assert collect_rows(reconcile.table_parity(*(df.limit(0) for df in sides))) == [
        (0, 0, 0, True)
    ]


def test_equal_tables_shuffle_only_digests(spark, no_broadcast):
    old_df = spark.range(50_000).selectExpr("id", "repeat(id, 20) AS text")
    assert prune_matching_buckets(old_df, old_df.repartition(3)).settled.count() == 64
    assert "text" not in get_physical_plan(
        reconcile.table_parity(old_df, old_df.repartition(3))
    )


def test_only_mismatched_buckets_are_compared_row_by_row(spark, no_broadcast):
    old_df = spark.range(40_000).selectExpr(
        "if(id < 30000, -1, id % 500) AS table_name", "id"
    )
    new_df = old_df.filter("id != 7 AND table_name != 3")
    remaining_counts = dict(
        collect_rows(
            prune_matching_buckets(old_df, new_df, ["table_name"])
            .old.groupBy("table_name")
            .count()
        )
    )
    assert remaining_counts[3] == 20 and sum(remaining_counts.values()) < 3_000
    failed_df = reconcile.table_parity(old_df, new_df, ["table_name"]).filter(
        "NOT passed"
    )
    assert_rows(failed_df, [(-1, 30_000, 29_999, 1, False), (3, 20, 0, 20, False)])


def test_digests_distinguish_rows_that_collide_under_spark_hash(spark, no_broadcast):
    schema = "n int, a int, b int, lists array<array<int>>, pair struct<x: int, y: int>, tags map<string, int>"
    colliding_pairs = [
        ({"a": 1}, {"b": 1}),
        ({"lists": [[1], [2]]}, {"lists": [[1, 2]]}),
        ({"lists": [[1, None]]}, {"lists": [[None, 1]]}),
        ({"lists": []}, {}),
        ({"pair": {"x": 1}}, {"pair": {"y": 1}}),
        ({"tags": [("k", None)]}, {"tags": [("k", 1)]}),
    ]
    old_df, new_df = (
        make_df(
            spark,
            schema,
            [pair[side] | {"n": n} for n, pair in enumerate(colliding_pairs)],
        )
        for side in (0, 1)
    )
    assert collect_rows(
        reconcile.table_parity(old_df, new_df, ["n"]), "differing_rows"
    ) == [(2,)] * len(colliding_pairs)


def test_symmetric_diff_matches_multiset_difference(spark, no_broadcast):
    rng = random.Random(1)
    old_rows = [
        (rng.choice(["a", "b", None]), rng.choice([None, *range(300)]))
        for _ in range(2_000)
    ]
    new_rows = old_rows[9:] + old_rows[20:25] + [("c", 1)]
    removed, added = (
        list((Counter(a) - Counter(b)).elements())
        for a, b in ((old_rows, new_rows), (new_rows, old_rows))
    )
    diff_df = reconcile.symmetric_diff(
        make_df(spark, TABLE_VALUE_SCHEMA, old_rows),
        make_df(spark, TABLE_VALUE_SCHEMA, new_rows),
    )
    assert_rows(
        diff_df,
        [*((*row, "old") for row in removed), *((*row, "new") for row in added)],
    )


@pytest.mark.parametrize("query", find_queries_with_sql(queries))
def test_digest_pruning_preserves_query_results(spark, data_dir, no_broadcast, query):
    assert_matches_sql(spark, query, data_dir)


def test_distinct_rows_deduplicates_despite_fingerprint_collisions(
    spark, no_broadcast, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "", None]), rng.choice([None, *range(300)]))
        for _ in range(900)
    ]
    for input_rows in rows, list(set(rows)), []:
        assert_rows(
            digests.distinct_rows(make_df(spark, TABLE_VALUE_SCHEMA, input_rows)),
            list(set(input_rows)),
        )
    monkeypatch.setattr(
        digests, "_fingerprint", lambda values, *_: F.xxhash64(values[1])
    )
    assert_rows(
        digests.distinct_rows(make_df(spark, TABLE_VALUE_SCHEMA, rows)), list(set(rows))
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_each_output_is_checked_against_all_baselines_for_its_table(
    spark, database, broadcast_limit
):
    for name in "ab":
        append_table(spark.range(3), database, name)
    row_counts = [("a", 3), ("b", 3), ("b", 4), ("gone", 1), ("unused", 1), (None, 0)]
    baseline_df = make_df(
        spark,
        BASELINE_SCHEMA,
        [dict(table_name=name, row_count=count) for name, count in row_counts],
    )
    duplicate_row = (1, "twice.py", ["a", "gone"])
    edge_cases = [
        (None, None, ["a", None, "unknown"]),
        (2, "empty.py", []),
        (3, "null.py", None),
    ]
    notebooks_df = make_df(
        spark,
        NOTEBOOK_TABLES_SCHEMA,
        [duplicate_row, duplicate_row, (1, "same id.py", ["b"]), *edge_cases],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        reports_df = catalog_parity_reports(notebooks_df, baseline_df, database)
        expected = [
            (
                1,
                "twice.py",
                ["a", "a", "gone", "gone"],
                ["pass", "pass", "fail", "fail"],
                "fail",
            ),
            (1, "same id.py", ["b", "b"], ["fail", "pass"], "fail"),
            (
                None,
                None,
                ["a", None, "unknown"],
                ["pass", "not_evaluated", "not_evaluated"],
                "pass",
            ),
            (2, "empty.py", [], [], "not_evaluated"),
            (3, "null.py", [], [], "not_evaluated"),
        ]
        columns = (
            "notebook_id",
            "file_path",
            "tables.table_name",
            "tables.verdict",
            "parity",
        )
        assert_rows(reports_df.select(*columns), expected)
        assert catalog_parity_reports(
            notebooks_df.limit(0), baseline_df, database
        ).isEmpty()


def test_notebook_outputs_are_not_materialized_or_shuffled_to_join_small_baseline(
    spark, database
):
    append_table(spark.range(3), database, "a")
    notebooks_df = spark.range(200_000).selectExpr(
        "id AS notebook_id", "'n.py' AS file_path", "array('a') AS tables"
    )
    baseline_df = make_df(spark, BASELINE_SCHEMA, [dict(table_name="a", row_count=3)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = get_physical_plan(
            catalog_parity_reports(notebooks_df, baseline_df, database)
        )
    plan_above_scan, scan, _ = plan.partition("Range (0, 200000")
    assert scan and "hashpartitioning(table_name" not in plan_above_scan


def test_checksum_is_computed_only_when_baseline_has_one(spark, database, tmp_path):
    def get_verdicts(baseline_df) -> list[str]:
        reports_df = catalog_parity_reports(
            notebooks_df, baseline_df, database, progress=str(tmp_path)
        )
        return [table.verdict for table in reports_df.first().tables]

    for name in "ab":
        append_table(spark.range(3), database, name)
    notebooks_df = make_df(
        spark,
        "notebook_id bigint, file_path string, tables array<string>",
        [(1, "n.py", ["a", "b"])],
    )
    full_baseline_df = profile_catalog_tables(spark, ["a", "b"], database)
    assert (
        get_verdicts(
            full_baseline_df.withColumn(
                "checksum", F.expr("if(table_name = 'a', checksum, null)")
            )
        )
        == ["pass"] * 2
    )
    profiles_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_rows(
        profiles_df.select("table_name", F.isnotnull("checksum")),
        [("a", True), ("b", False)],
    )
    assert get_verdicts(full_baseline_df) == ["pass"] * 2


def test_rerun_skips_already_profiled_tables(spark, database, tmp_path):
    def profile_tables(*names: str):
        table_names_df = make_df(
            spark, "table_name string", [(name,) for name in names]
        )
        return profile_listed_tables(
            table_names_df, database, f"{tmp_path}/progress", tables_per_plan=2
        )

    for name in "abd":
        append_table(spark.range(2), database, name)
    # This table's only file is deliberately not valid Parquet.
    register_files(
        spark,
        database,
        "c",
        write_tree(tmp_path / "c", {"part": "not Parquet"}),
        "id bigint",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        profile_tables(*"dcba")
    for name in "ad":
        append_table(spark.range(5), database, name)
    assert_rows(
        profile_tables("a", "d", "d", "absent").select("table_name", "row_count"),
        [("a", 2), ("d", 7)],
    )
    with pytest.raises(AnalysisException, match="absent"):
        profile_catalog_tables(spark, ["absent"], database)


def test_column_drift_distinguishes_changed_values_from_missing_rows(sides):
    expected = [("table_name", 2, 0, 0), ("n", 3, 1, 1)]
    assert_rows(reconcile.column_drift(*sides), expected)


def test_supports_column_names_with_dots_and_backticks(sides):
    old_df, new_df = (df.toDF("a.b", "c`d") for df in sides)
    assert [
        compare(old_df, new_df).count()
        for compare in (reconcile.missing_rows, reconcile.symmetric_diff)
    ] == [3, 4]
    assert_rows(
        reconcile.column_drift(old_df, new_df).select("column_name"),
        [("a.b",), ("c`d",)],
    )
    assert reconcile.profile_table(new_df).first().null_rates == {
        "a.b": 0.0,
        "c`d": 0.5,
    }


def test_enforce_run_parity_reports_table_and_schema_mismatches(sides):
    old_df, new_df = sides
    enforce_run_parity(old_df, old_df.orderBy("n"))
    with pytest.raises(CheckFailed, match="differ in: a, b[.]"):
        enforce_run_parity(old_df, new_df)
    with pytest.raises(CheckFailed, match="schemas differ in: n"):
        enforce_run_parity(old_df, new_df.withColumn("n", new_df.n.cast("bigint")))


def test_checksums_ignore_row_order_and_session_settings(spark):
    rows = [
        ('é"', datetime(2025, 6, 3, 8, 5, 0, 999), Decimal("2.4")),
        (None, None, None),
    ]
    df = make_df(spark, "text string, at timestamp_ntz, fare decimal(10,2)", rows)
    json_rows = [r'{"text":"é\"","at":"2025-06-03T08:05:00.000","fare":2.40}', "{}"]
    expected = hashlib.md5(
        str(sum(zlib.crc32(text.encode()) for text in json_rows)).encode()
    ).hexdigest()
    conf_overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.jsonGenerator.ignoreNullFields": "false",
    }
    with settings(spark, conf_overrides):
        assert collect_rows(reconcile.profile_table(df.repartition(3))) == [
            (2, dict.fromkeys(df.columns, 0.5), expected)
        ]


def test_parity_verdicts_against_baseline(spark):
    profile = (100, {"x": 0.25}, "sum")
    # Table name -> (baseline, new profile, output entry's tolerances and checksum flag, expected verdict).
    cases = {
        "same": (profile, profile, (0, 0.0, True), "pass"),
        "one more row": (profile, (101, {"x": 0.25}, "sum"), (0, 0.0, False), "fail"),
        "at the workload's tolerance": (
            profile,
            (105, {"x": 0.25}, "other"),
            (None, None, None),
            "pass",
        ),
        "more nulls": (profile, (100, {"x": 0.5}, "sum"), (0, None, False), "fail"),
        "at its own tolerance": (
            profile,
            (100, {"x": 0.5}, "sum"),
            (0, 0.25, False),
            "pass",
        ),
        "other content": (profile, (100, {"x": 0.25}, "other"), (0, 0.0, True), "fail"),
        "only a count given": (
            (100,),
            (100, {"x": 1.0}, "other"),
            (0, 0.0, True),
            "pass",
        ),
        "not written": (profile, None, (100, 1.0, False), "fail"),
        "no baseline": (None, profile, (0, 0.0, True), "not_evaluated"),
    }
    baseline_df, profiles_df = (
        make_df(
            spark,
            BASELINE_SCHEMA,
            [(name, *case[side]) for name, case in cases.items() if case[side]],
        )
        for side in (0, 1)
    )
    notebooks_df = make_notebooks_df(
        spark,
        *(
            {"file_path": name, "outputs": [(name, *case[2])]}
            for name, case in cases.items()
        ),
    )
    workloads_df = make_df(spark, "workloads", [{"workload_id": 1, "row_count_tol": 5}])
    reports_df = parity_reports(notebooks_df, workloads_df, baseline_df, profiles_df)
    assert dict(collect_rows(reports_df, "file_path", "parity")) == {
        name: case[3] for name, case in cases.items()
    }


def test_enforce_baseline_fails_table_without_baseline(spark):
    baseline_df = make_df(
        spark, BASELINE_SCHEMA, [("a", 10), ("b", 10), ("unchecked", 1)]
    )
    with pytest.raises(CheckFailed) as exc_info:
        enforce_baseline(
            baseline_df,
            make_df(spark, BASELINE_SCHEMA, [("a", 11), ("b", 12), ("c", 1)]),
            row_count_tol=1,
        )
    assert exc_info.value.failures == ["b (row_count)", "c (no baseline)"]


def test_per_table_tolerance_overrides_default(spark):
    baseline_df = make_df(
        spark,
        BASELINE_SCHEMA,
        [("lenient", 10, None, None, 5), ("strict", 10, None, None, 0), ("c", 10)],
    )
    with pytest.raises(CheckFailed) as exc_info:
        enforce_baseline(
            baseline_df,
            make_df(
                spark, BASELINE_SCHEMA, [("lenient", 15), ("strict", 11), ("c", 11)]
            ),
            1,
        )
    assert exc_info.value.failures == ["strict (row_count)"]
