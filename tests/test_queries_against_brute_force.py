"""Compare queries that have no SQL equivalent with pure-Python reference implementations, on sample and fuzz data."""

import pytest

from lakewright.catalogs import queries as catalogs
from lakewright.evaluation import queries as evaluation
from lakewright.migration import queries as migration
from lakewright.notebooks import queries as notebook_queries
from lakewright.parity import queries as parity
from lakewright.policy import queries as policy
from lakewright.spend import queries as spend
from lakewright.upgrade import queries as upgrade
from tests.awkward_corpus import write_fuzz_corpus
from tests.brute_force import notebooks as slow_notebooks
from tests.brute_force import parity as slow_parity
from tests.brute_force import texts as slow_texts
from tests.brute_force import upgrade as slow_upgrade
from tests.support import assert_rows, records

JOIN_QUERIES = [
    notebook_queries.unmapped_references,
    notebook_queries.table_reference_remap,
    notebook_queries.rewrite_change_log,
    migration.notebook_migration_run,
    upgrade.upgrade_risk_scan,
]
ROW_WISE_QUERIES = [
    notebook_queries.notebook_cells,
    notebook_queries.ansi_site_scan,
    notebook_queries.ansi_remediation_choice,
    notebook_queries.ansi_cast_remediation,
    notebook_queries.ansi_flag_remediation,
    notebook_queries.ansi_flag_retirement,
    notebook_queries.shadowed_names,
    notebook_queries.legacy_reference_sites,
    migration.change_coverage,
    migration.residual_sites,
    migration.execution_coverage,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory) -> str:
    return (
        data_dir
        if request.param == "sample"
        else write_fuzz_corpus(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="module")
def notebooks(folder) -> list[dict]:
    workloads = {
        workload["workload_id"]: workload for workload in records(folder, "workloads")
    }
    return [
        row | {"workload": workloads.get(row["workload_id"], {})}
        for row in records(folder, "notebooks")
    ]


@pytest.fixture(scope="module")
def measured(folder) -> dict:
    return slow_parity.measures(records(folder, "output_rows"))


def assert_matches_per_notebook(spark, folder, notebooks, query):
    reference_impl = getattr(slow_notebooks, query.__name__, None) or getattr(
        slow_upgrade, query.__name__
    )
    expected = [row for notebook in notebooks for row in reference_impl(notebook)]
    assert expected
    assert_rows(query(spark, folder), expected)


@pytest.mark.parametrize("query", ROW_WISE_QUERIES + JOIN_QUERIES)
def test_notebook_query(spark, folder, notebooks, query):
    assert_matches_per_notebook(spark, folder, notebooks, query)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_notebook_query_with_broadcast_disabled(
    spark, folder, notebooks, no_broadcast, query
):
    assert_matches_per_notebook(spark, folder, notebooks, query)


def test_mapping_draft(spark, folder, notebooks):
    names = {
        name.lower()
        for notebook in notebooks
        for _, name in slow_notebooks.find_plain_names(notebook)
    }
    expected = [(name, name.replace("hive_metastore", "TODO", 1)) for name in names]
    assert_rows(notebook_queries.mapping_draft(spark, folder), expected)


def test_mapping_proposals(spark, folder, notebooks):
    catalog_tables = [
        (
            f"{t['catalog_name']}.{t['schema_name']}.{t['table_name']}",
            t["storage_location"],
            t["catalog_name"],
        )
        for t in records(folder, "catalog_tables")
    ]

    def propose_mapping(old_name):
        paths = [
            path
            for name, path, catalog in catalog_tables
            if catalog == "hive_metastore" and name.lower() == old_name
        ]
        non_null_paths = set(paths) - {None}
        candidates = {
            name
            for name, path, catalog in catalog_tables
            if path in non_null_paths and catalog != "hive_metastore"
        }
        status = {0: "missing" if paths else "unlisted", 1: "matched"}.get(
            len(candidates), "ambiguous"
        )
        return old_name, candidates.pop() if status == "matched" else None, status

    names = {
        name.lower()
        for notebook in notebooks
        for _, name in slow_notebooks.find_plain_names(notebook)
    }
    assert_rows(catalogs.mapping_proposals(spark, folder), map(propose_mapping, names))


def test_scan_errors(spark, folder, notebooks):
    expected = [
        row
        for notebook in notebooks
        for row in slow_upgrade.upgrade_scan_errors(notebook)
    ]
    assert_rows(upgrade.upgrade_scan_errors(spark, folder).drop("error"), expected)


def test_documented_risks(spark, folder, notebooks):
    expected = [
        row
        for notebook in notebooks
        for row in slow_upgrade.upgrade_documented_risks(notebook)
    ]
    risks_df = upgrade.upgrade_documented_risks(spark, folder)
    assert expected
    assert_rows(
        risks_df.select("notebook_id", "cell_index", "line_no", "rule_id", "mitigated"),
        expected,
    )


def test_rule_totals(spark, folder, notebooks):
    assert_rows(
        upgrade.upgrade_rule_totals(spark, folder),
        slow_upgrade.upgrade_rule_totals(notebooks),
    )


def test_leg_findings(spark, folder, notebooks):
    expected = []
    for plan in (
        upgrade.upgrade_path_plan(spark, folder)
        .dropna(subset=["source_version", "target_version"])
        .collect()
    ):
        workload_notebooks = [
            notebook
            for notebook in notebooks
            if notebook["workload_id"] == plan.workload_id
        ]
        upgrade_path = [plan.source_version, *plan.stops, plan.target_version]
        expected += slow_upgrade.upgrade_leg_findings(
            plan.workload_id, upgrade_path, workload_notebooks
        )
    assert_rows(upgrade.upgrade_leg_findings(spark, folder), expected)


def test_path_plan(spark, folder):
    expected = map(slow_upgrade.jump_size, records(folder, "workloads"))
    assert_rows(upgrade.upgrade_path_plan(spark, folder).drop("stops"), expected)


def test_active_rules(spark, folder):
    expected = [
        row
        for w in records(folder, "workloads")
        for row in slow_upgrade.upgrade_active_rules(w)
    ]
    assert_rows(upgrade.upgrade_active_rules(spark, folder), expected)


def test_readiness_report(spark, folder, notebooks):
    expected = slow_upgrade.upgrade_readiness_report(
        records(folder, "workloads"), notebooks
    )
    assert_rows(upgrade.upgrade_readiness_report(spark, folder), expected)


@pytest.mark.parametrize(
    "query", [upgrade.upgrade_waves, upgrade.upgrade_cutover_groups]
)
def test_dependency_query(spark, folder, query):
    assert_rows(
        query(spark, folder),
        getattr(slow_upgrade, query.__name__)(records(folder, "workloads")),
    )


def test_table_lineage(spark, folder, notebooks, no_broadcast):
    assert_rows(
        upgrade.workload_table_lineage(spark, folder),
        slow_upgrade.workload_table_lineage(notebooks),
    )


def test_baseline_capture(spark, folder, measured):
    assert_rows(
        parity.baseline_capture(spark, folder), slow_parity.baseline_capture(measured)
    )


@pytest.mark.parametrize(
    "query",
    [parity.baseline_checks, parity.baseline_parity, migration.migration_scorecards],
)
def test_parity_query(spark, folder, notebooks, measured, no_broadcast, query):
    reference_impl = getattr(slow_parity, query.__name__)
    assert_rows(
        query(spark, folder),
        [row for notebook in notebooks for row in reference_impl(notebook, measured)],
    )


def test_batch_summary(spark, folder, notebooks, measured):
    scorecards = [
        scorecard
        for notebook in notebooks
        for scorecard in slow_parity.migration_scorecards(notebook, measured)
    ]
    assert_rows(
        migration.migration_batch_summary(spark, folder),
        [slow_parity.migration_batch_summary(scorecards)],
    )


def test_prompt_render(spark, any_data_dir):
    expected = map(slow_texts.eval_prompt_render, records(any_data_dir, "eval_cases"))
    assert_rows(evaluation.eval_prompt_render(spark, any_data_dir), expected)


def test_policy_violations(spark, any_data_dir):
    expected = [
        row
        for w in records(any_data_dir, "workloads")
        for row in slow_texts.policy_violations(w, "flights_")
    ]
    assert_rows(policy.policy_violations(spark, any_data_dir).drop("message"), expected)


def test_alert_outbox(spark, any_data_dir):
    expected = slow_texts.spend_alert_outbox(
        records(any_data_dir, "usage_records"), spend.WINDOW_END
    )
    assert_rows(
        spend.spend_alert_outbox(spark, any_data_dir).drop(
            "alert_date", "subject", "body"
        ),
        expected,
    )
