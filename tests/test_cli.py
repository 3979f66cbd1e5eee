"""End-to-end tests for each CLI command, covering arguments, output and exit status."""

import json
import re
import shlex
from collections.abc import Callable
from pathlib import Path

import pytest

from lakewright.cli.commands import COMMANDS, discover_queries
from lakewright.cli.main import main
from lakewright.sources.tables import append_table
from tests.sample_notebooks import ANSI_SENSITIVE_NOTEBOOK, LEGACY_NAMES_NOTEBOOK
from tests.support import read_json, read_tree, write_tables, write_tree


@pytest.fixture
def run(spark, capsys) -> Callable[..., str]:
    """Run a command line, assert its exit status, and return the captured stdout and stderr."""

    def run_command(command_line: str, status: int = 0) -> str:
        assert main(shlex.split(command_line)) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def code(tmp_path) -> str:
    return write_tree(
        tmp_path / "code",
        {
            "jobs/crates.py": ANSI_SENSITIVE_NOTEBOOK,
            "jobs/ships.py": LEGACY_NAMES_NOTEBOOK,
        },
    )


def test_queries_are_listed_and_run_by_name(spark, run, data_dir, tmp_path):
    assert "ridership_top_stations" in run("list")
    assert "mean_boardings" in run(
        f"query ridership_top_stations {data_dir} --target {tmp_path}/top"
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 20
    with pytest.raises(SystemExit, match="no query"):
        run(f"query nothing {data_dir}")


def test_partitioning_and_bucketing_table_preserves_file_format(spark, run, database):
    append_table(spark.range(4).selectExpr("id", "id % 2 AS odd"), database, "t", "orc")
    assert "even" in run(f"lay-out-table {database} t --partition-by even", status=2)
    run(f"lay-out-table {database} t --partition-by odd --buckets 2 --bucket-by id")
    table = spark.table(f"{database}.t")
    assert table.count() == 4 and all(
        re.search(r"/odd=\d/.*_0000[01].*\.orc$", file) for file in table.inputFiles()
    )


def test_flight_commands(run, tmp_path, database):
    source = write_tree(
        tmp_path / "landing", {"a.csv": "2024,1,1,1,NA,900,1000,1000,ZZ,x\n"}
    )
    assert "ZZ" in run(f"load-flights {source} {database}")
    assert "null_ids_removed" in run(f"check-flights {source} {database}", status=1)
    assert "Passed" in run(f"validate-flight-load {source} {database}")
    assert "ZZ" in run(
        f"stream-flights {source} {database}_stream --checkpoints {tmp_path}/state"
    )
    write_tree(tmp_path / "landing", {"a.csv": "rewritten"})
    assert "a.csv" in run(
        f"check-flight-stream {source} --checkpoints {tmp_path}/state", status=1
    )


def test_ridership_spend_and_inventory_commands(run, data_root, tmp_path, database):
    input_dir = data_root / "sf0.001"
    assert "first_date" in run(
        f"publish-ridership {input_dir}/ridership.parquet {database}"
    )
    assert "01 Mar 2026" in run(
        f"alert-spend {input_dir}/usage_records.parquet {database} --as-of 2026-03-01 --threshold 1"
    )
    assert "usage_date" in run(
        f"stream-spend {input_dir}/usage_*.parquet {database} --checkpoints {tmp_path}/state"
    )
    assert "daily_spend" in run(
        f"inventory --schemas {database} --target {tmp_path}/inventory"
    )


def test_scan_and_ansi_fix_commands(run, code, tmp_path):
    output = run(
        f"scan-upgrade {code} --source-runtime 10.4 --target-runtime '15.4 LTS' --target {tmp_path}/upgrade"
    )
    assert "ready_with_changes" in output
    run(f"scan-ansi {code}/jobs/crates.py --target {tmp_path}/sites")
    assert len(read_json(tmp_path / "sites")) == 8
    assert "already exists" in run(
        f"scan-ansi {code} --target {tmp_path}/sites", status=2
    )
    assert "No such file" in run(f"fix-ansi {code}/typo", status=2)
    assert "sites_rewritten" in run(f"fix-ansi {code}")
    run(f"fix-ansi {code} --mode flag --target {tmp_path}/fixed")
    assert read_tree(tmp_path / "fixed/sources").keys() == {
        "jobs/crates.py",
        "jobs/ships.py",
    }


def test_migration_workflow_from_draft_mapping_to_scorecards(run, code, tmp_path):
    run(f"draft-mapping {code} --catalog lake --target {tmp_path}/mapping")
    assert "fully_qualified" in run(f"remap {code} --mapping {tmp_path}/mapping")
    mapping_args = (
        f"--mapping {tmp_path}/mapping --default-database hive_metastore.harbour"
    )
    assert "try_cast" in run(
        f"show-changes {code} {mapping_args} --target {tmp_path}/changes"
    )
    run(f"migrate {code} {mapping_args} --target {tmp_path}/new")
    assert (
        'FROM lake.harbour.ships")'
        in read_tree(tmp_path / "new/sources")["jobs/ships.py"]
    )
    assert read_tree(tmp_path / "code")["jobs/ships.py"] == LEGACY_NAMES_NOTEBOOK

    run(f"measure-coverage {code} {tmp_path}/new/sources --reports {tmp_path}/reports")
    outcome = {"file_path": "jobs/ships.py", "result_state": "SUCCESS"}
    outcomes_dir = write_tree(tmp_path / "outcomes", {"1.json": json.dumps(outcome)})
    run(
        f"record-runs {code} {tmp_path}/new/sources --outcomes {outcomes_dir} --reports {tmp_path}/reports"
    )
    run(f"score {tmp_path}/reports")
    [summary] = read_json(tmp_path / "reports/summary")
    assert (summary["total"], summary["passing"], summary["avg_change_coverage"]) == (
        2,
        1,
        1.0,
    )


def test_table_comparison_and_baseline_commands(spark, run, tmp_path, database):
    for table in ("old", "new"):
        append_table(spark.range(5), database, table)
    run(f"compare-tables {database}.old {database}.new")
    run(f"capture-baseline {database}.old {database}.new --target {tmp_path}/baseline")

    append_table(spark.range(1), database, "new")
    assert "Differing rows: 1" in run(
        f"compare-tables {database}.old {database}.new", status=1
    )
    run(f"check-baseline {database}.old --baseline {tmp_path}/baseline")
    output = run(
        f"check-baseline {database}.new --baseline {tmp_path}/baseline --row-count-tol 1",
        status=1,
    )
    assert "(checksum)" in output and "(row_count)" not in output
    run(
        f"check-baseline {database}.new --baseline {tmp_path}/baseline --row-count-tol 1 --skip-checksums"
    )


def test_changed_table_fails_notebook_parity_unless_within_tolerance(
    spark, run, tmp_path, database
):
    names = ("same", "changed", "tolerated")
    code_dir = write_tree(tmp_path / "code", {f"{name}.py": "1" for name in names})
    json_lines = [
        json.dumps(
            {"file_path": f"{name}.py", "tables": [name], "result_state": "SUCCESS"}
        )
        for name in names
    ]
    outputs_dir = write_tree(tmp_path / "outputs", {"1.json": "\n".join(json_lines)})
    for name in names:
        append_table(spark.range(50), database, name)
    run(
        f"capture-baseline {' '.join(names)} --database {database} --target {tmp_path}/baseline"
    )
    for name in names[1:]:
        append_table(spark.range(1), database, name)
    overrides = {"tolerated": {"row_count_tol": 1, "checksum": None}}
    for part_file in (tmp_path / "baseline").glob("*.json"):
        entries = map(json.loads, part_file.read_text().splitlines())
        part_file.write_text(
            "\n".join(
                json.dumps(entry | overrides.get(entry["table_name"], {}))
                for entry in entries
            )
        )

    reports_arg = f"--reports {tmp_path}/reports"
    run(f"measure-coverage {code_dir} {code_dir} {reports_arg}")
    run(f"record-runs {code_dir} {code_dir} --outcomes {outputs_dir} {reports_arg}")
    run(
        f"record-parity {code_dir} --outputs {outputs_dir} --baseline {tmp_path}/baseline --database {database} {reports_arg}"
    )
    run(f"score {tmp_path}/reports")
    scorecards = [
        (card["file_path"], card["parity"], card["passed"])
        for card in read_json(tmp_path / "reports/scorecards")
    ]
    assert scorecards == [
        ("changed.py", "fail", False),
        ("same.py", "pass", True),
        ("tolerated.py", "pass", True),
    ]


def test_library_scan_commands(run, tmp_path):
    code_dir = write_tree(
        tmp_path / "code",
        {"requirements.txt": "a==1", "job.py": "# MAGIC %pip install b==1\nx==1"},
    )
    releases_dir = write_tree(
        tmp_path / "releases",
        {"1.csv": "library,release,min_python,max_python\na,2,3.9,\n"},
    )
    assert "repin" in run(
        f"scan-libraries {code_dir} --releases {releases_dir} --target-runtime 15.4 --target {tmp_path}/out"
    )
    assert [finding["library"] for finding in read_json(tmp_path / "out")] == ["b"]
    upgrade_args = f"--source-runtime 14.3 --target-runtime 15.4 --releases {releases_dir} --review"
    assert "blocked" in run(
        f"scan-upgrade {code_dir} {upgrade_args} --target {tmp_path}/upgrade"
    )


def test_assess_cutover_command(run, tmp_path):
    input_dir = write_tables(tmp_path, workloads=[(1, "nightly", "14.3", "15.4")])
    write_tree(
        tmp_path,
        {
            "pins.json": '{"workload_id": 1, "text": "a==1"}',
            "releases.csv": "library,release,a,b\n",
        },
    )
    library_args = f"--pins {tmp_path}/pins.json --releases {tmp_path}/releases.csv"
    assert "blocked" in run(
        f"assess-cutover {input_dir} {library_args} --target {tmp_path}/out"
    )


def test_retire_ansi_flag_score_documents_and_import_cases_commands(run, tmp_path):
    files = {
        "a.py": "spark.conf.set('spark.sql.ansi.enabled', False)",
        "a.run.json": '{"error": "boom"}',
    }
    input_dir = write_tree(tmp_path / "in", files)
    assert "drop" in run(f"retire-ansi-flag {input_dir}")
    assert "boom" in run(f"score-documents {input_dir} --target {tmp_path}/cards")
    assert "bad_inputs" in run(
        f"import-cases {input_dir}/*.json --target {tmp_path}/cases"
    )


def test_saved_report_includes_all_blocked_bundles(run, tmp_path):
    bundles_dir = write_tree(
        tmp_path / "in",
        {f"{n}.json": '{"resources": {"jobs": {"x": {}}}}' for n in range(50)},
    )
    assert f"{tmp_path}/out" in run(
        f"check-bundles {bundles_dir} --prefix team_ --target {tmp_path}/out", status=1
    )
    assert [record["verdict"] for record in read_json(tmp_path / "out")] == [
        "blocked"
    ] * 50


def test_validate_cases_and_compare_prompts_accept_json_arrays(run, tmp_path):
    case = {"task_id": 1, "prompt_template": "fine", "solution_criteria": ["fine"]}
    cases_dir = write_tree(
        tmp_path / "cases",
        {"1.json": json.dumps([case | {"case_id": n} for n in (1, 2)], indent=1)},
    )
    tasks_dir = write_tree(
        tmp_path / "tasks",
        {"1.json": json.dumps({"task_id": 1, "input_names": ["word"]})},
    )
    assert "Lacks the input 'word'" in run(
        f"validate-cases {cases_dir} --arrays --tasks {tasks_dir} --target {tmp_path}/a"
    )
    options = f"--arrays --model tests.scripted_model:scripted_model --mandatory polite --target {tmp_path}/b"
    assert "8.0" in run(f"compare-prompts {cases_dir} --revised better {options}")


def test_check_bundles_enforces_name_prefix(run, tmp_path):
    bundles_dir = write_tree(
        tmp_path, {"prod.json": json.dumps({"resources": {"jobs": {"team_load": {}}}})}
    )
    run(f"check-bundles {bundles_dir} --prefix team_")
    assert "prod.json" in run(f"check-bundles {bundles_dir} --prefix other_", status=1)


def test_evaluate_loads_model_by_import_path(run, tmp_path):
    task = {
        "task_id": 1,
        "task_description": "fine",
        "input_names": ["word"],
        "prompt_template": "Repeat {word}",
    }
    tasks_dir = write_tree(tmp_path / "tasks", {"1.json": json.dumps(task)})
    assert "100.0" in run(
        f"evaluate {tasks_dir} --model tests.scripted_model:scripted_model --target {tmp_path}/out"
    )


def test_every_query_and_command_is_documented():
    root = Path(__file__).parents[1]
    documented = set(
        re.findall(
            r"`([\w-]+)`",
            (root / "README.md").read_text() + (root / "docs/jobs.md").read_text(),
        )
    )
    assert {
        *discover_queries(),
        *(command.__name__.replace("_", "-") for command in COMMANDS),
    } <= documented
