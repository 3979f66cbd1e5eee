"""Tests for coverage reports, scorecards and end-to-end notebook migration."""

import json

import pytest

from lakewright.migration.coverage import (
    change_coverage,
    execution_coverage,
    residual_sites,
)
from lakewright.migration.migrate import migrate_notebooks
from lakewright.migration.rollup import roll_up_reports
from lakewright.migration.scorecards import score_reports, run_sign_off, summarize_batch
from lakewright.notebooks.ansi import ANSI_OFF_LINE
from lakewright.operators.expectations import CheckFailed
from lakewright.parity.profiling import profile_catalog_tables
from lakewright.sources.files import store_parquet
from lakewright.sources.tables import append_table, drop_table
from tests.sample_notebooks import (
    LEGACY_NAMES_NOTEBOOK,
    make_notebook_source,
    make_harbour_mapping,
    make_notebooks_df,
    make_sql_cell,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    read_json,
    read_tree,
    collect_rows,
    write_tree,
)

A = "hive_metastore.db.a"
B = "hive_metastore.db.b"


def test_change_coverage_of_typical_edits(spark):
    cases = {
        (A, "lake.db.a"): (1, 0, 1, 1.0),
        (f"{A} {B}", f"lake.db.a {B}"): (2, 1, 1, 0.5),
        (A, f"lake.db.a {B}"): (1, 0, 1, 1.0),
        (A, f"{A} {A}"): (1, 1, 0, 0.0),
        (A, f"# {A}"): (1, 0, 1, 1.0),
        ("cast(x)", "cast(x)"): (1, 1, 0, 0.0),
        ("cast(x)", f"cast(x)\n{ANSI_OFF_LINE}"): (1, 0, 1, 1.0),
        (f"cast(x) {A}", "cast(x) cast(y) cast(z)"): (2, 3, 0, 0.0),
        ("", ""): (0, 0, 0, 1.0),
    }
    notebook_rows = [
        {"source_text": before, "migrated_text": after}
        for before, after in [*cases, (A, None)]
    ]
    reports_df = change_coverage(make_notebooks_df(spark, *notebook_rows)).orderBy(
        "notebook_id"
    )
    assert collect_rows(reports_df, "overall.*") == list(cases.values())


def test_residual_sites_are_capped_at_source_reference_count(spark):
    notebooks_df = make_notebooks_df(
        spark,
        {"source_text": f"{A} {A}", "migrated_text": f"{B}\n{A.upper()}\n{A} {A}"},
    )
    assert_rows(
        residual_sites(notebooks_df).select("line_index", "column_index", "site_key"),
        [(1, 0, A), (2, 0, A)],
    )


@pytest.mark.parametrize("job", [change_coverage, residual_sites])
def test_coverage_uses_one_scan_and_no_shuffle(spark, tmp_path, job):
    plan = get_physical_plan(
        job(store_parquet(make_notebooks_df(spark, A), f"{tmp_path}/notebooks"))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_execution_coverage_counts_cells_before_first_failure(spark):
    source = make_notebook_source(
        "# header\n# MAGIC %md\n# MAGIC Title", "x = 1", make_sql_cell("SELECT 1"), ""
    )
    cases = {
        ("SUCCESS", "", 1): (True, 2, 2, 1.0),
        ("FAILED", "boom", 2): (False, 2, 1, 0.5),
        ("SUCCESS", "boom", None): (False, 2, 0, 0.0),
    }
    notebooks_df = make_notebooks_df(
        spark, *({"migrated_text": source, "last_run": run} for run in [*cases, None])
    )
    reports_df = execution_coverage(notebooks_df).orderBy("notebook_id")
    assert collect_rows(
        reports_df, "succeeded", "executable_cells", "executed_cells", "coverage"
    ) == list(cases.values())


def test_migration_writes_sources_and_residual_sites(spark, tmp_path):
    notebooks_df = make_notebooks_df(
        spark, LEGACY_NAMES_NOTEBOOK, "cast(n) FROM ships", "x = 1"
    )
    report_df = migrate_notebooks(
        notebooks_df, make_harbour_mapping(spark), str(tmp_path)
    ).orderBy("notebook_id")
    expected = [
        (6, "flag", 7, 1, 0.8571, False),
        (1, "cast", 1, 0, 1.0, True),
        (0, "none", 0, 0, 1.0, True),
    ]
    assert (
        collect_rows(report_df.drop("notebook_id", "file_path", "new_text")) == expected
    )
    assert (
        read_tree(tmp_path / "sources")["2.py"] == "try_cast(n) FROM lake.port.ships\n"
    )

    [residual_report] = [
        report
        for report in read_json(tmp_path / "coverage")
        if report["residual_sites"]
    ]
    assert residual_report["metastore"] == {
        "required": 6,
        "residual": 1,
        "resolved": 5,
        "coverage": 0.8333,
    }
    assert [site["site_key"] for site in residual_report["residual_sites"]] == [
        "hive_metastore.old.tugs"
    ]


@pytest.fixture
def reports(tmp_path) -> str:
    def to_json_lines(field: str, values: dict) -> str:
        return "\n".join(
            json.dumps({"notebook_id": ord(name), "file_path": name, field: value})
            for name, value in values.items()
        )

    full_coverage = {"coverage": 1.0}
    partial_coverage = {"coverage": 0.8333}
    files = {
        "change/1.json": to_json_lines(
            "overall", dict.fromkeys("acde", full_coverage) | {"b": partial_coverage}
        ),
        "runs/1.json": to_json_lines(
            "succeeded", dict.fromkeys("abcdf", True) | {"e": False}
        ),
        "parity/1.json": to_json_lines(
            "parity", dict.fromkeys("abe", "pass") | {"c": "fail"}
        ),
    }
    return write_tree(tmp_path, files)


def test_scorecards_list_failures_first_and_flag_missing_parity_without_failing(
    spark, reports, tmp_path
):
    score_reports(spark, reports)
    scorecards = read_json(tmp_path / "scorecards")
    actual = [
        (scorecard["file_path"], scorecard["passed"], scorecard["parity_evaluated"])
        for scorecard in scorecards
    ]
    expected_failures = [
        ("b", False, True),
        ("c", False, True),
        ("e", False, True),
        ("f", False, False),
    ]
    assert actual == [*expected_failures, ("a", True, True), ("d", True, False)]


def test_lower_coverage_threshold_passes_more_notebooks(spark, reports):
    assert collect_rows(summarize_batch(spark, reports)) == [
        (1.0, 6, 2, 33.3, 0.9667, None)
    ]
    assert collect_rows(summarize_batch(spark, reports, 0.8, f"{reports}/lenient")) == [
        (0.8, 6, 3, 50.0, 0.9667, None)
    ]


def test_directory_without_reports_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        score_reports(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        roll_up_reports(
            spark, write_tree(tmp_path, {"notes.json": "{}"}), f"{tmp_path}/out"
        )


def test_rollup_derives_notebook_names_from_report_file_names(spark, tmp_path):
    successful_run = {"runs": True, "execution_coverage": 1}
    full_coverage = {"overall": {"coverage": 1.0}, "further": [1]}
    documents = {
        **{"_a é.py.change.json": full_coverage, "_a é.py.run.json": successful_run},
        **{
            ".b.change.json": {"overall": {"coverage": 0.9}},
            ".b.run.json": successful_run,
            ".b.parity.json": {"parity": "pass"},
        },
        "c.run.run.json": {
            "runs": False,
            "execution_coverage": 0.25,
            "error": "boom",
            "first_failing_cell": 2,
        },
        **{"old/c.run.change.json": full_coverage, "summary.json": []},
    }
    reports_dir = write_tree(
        tmp_path,
        {name: json.dumps(document, indent=2) for name, document in documents.items()},
    )
    roll_up_reports(spark, reports_dir, f"{tmp_path}/out")
    assert [
        tuple(scorecard.values())
        for scorecard in read_json(tmp_path / "out/scorecards")
    ] == [
        (".b", 0.9, 1.0, True, None, None, "pass", True, False, False),
        ("c.run", None, 0.25, False, 2, "boom", "not_evaluated", False, False, False),
        ("_a é.py", 1.0, 1.0, True, None, None, "not_evaluated", False, True, True),
    ]
    roll_up_reports(spark, reports_dir, f"{tmp_path}/lenient", gate=0.9)
    assert list(read_json(tmp_path / "lenient/summary")[0].values()) == [
        0.9,
        3,
        2,
        66.7,
        0.95,
        0.75,
    ]


def test_rollup_fails_and_lists_corrupt_report_files(spark, tmp_path):
    # The corrupt reports are synthetic.
    contents = '{"runs": true}', '{"runs": ', '{"runs": "yes"}', ""
    files = {f"{name}.run.json": text for name, text in zip("abcd", contents)}
    with pytest.raises(CheckFailed) as exc_info:
        roll_up_reports(spark, write_tree(tmp_path, files), f"{tmp_path}/out")
    assert exc_info.value.failures == ["b.run.json", "c.run.json", "d.run.json"]


def test_sign_off_fails_notebooks_with_changed_or_dropped_tables(
    spark, database, tmp_path
):
    for name in "same", "changed", "gone":
        append_table(spark.range(3), database, name)
    baseline_df = profile_catalog_tables(spark, ["same", "changed", "gone"], database)
    append_table(spark.range(1), database, "changed")
    drop_table(spark, database, "gone")
    successful_notebook = {
        "source_text": "",
        "migrated_text": "",
        "last_run": ("SUCCESS", None, None),
    }
    base_df = make_notebooks_df(
        spark,
        *(
            successful_notebook | {"file_path": names}
            for names in ("same", "gone,changed,gone", "new")
        ),
    )
    notebooks_df = base_df.selectExpr("*", "split(file_path, ',') AS tables")
    scorecards_df = run_sign_off(
        notebooks_df, baseline_df, str(tmp_path), database
    ).orderBy("notebook_id")
    expected = [
        ([], "pass", True),
        (["changed", "gone"], "fail", False),
        ([], "not_evaluated", True),
    ]
    assert collect_rows(scorecards_df, "failed_tables", "parity", "passed") == expected
