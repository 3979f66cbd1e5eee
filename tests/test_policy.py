"""Tests for the naming and tagging policy. All bundles, including the malformed ones, are synthetic."""

import json

import pytest

from lakewright.operators.expectations import CheckFailed
from lakewright.policy.bundles import bundle_verdicts, enforce_policy, policy_violations
from tests.support import assert_rows, make_df, collect_rows


def make_bundle_json(**jobs: dict) -> str:
    return json.dumps({"resources": {"jobs": jobs}})


def workloads(spark, *bundles: str | None):
    return make_df(
        spark,
        "workloads",
        [{"workload_id": n, "bundle_json": text} for n, text in enumerate(bundles, 1)],
    )


def test_job_name_defaults_to_key_and_empty_tags_do_not_warn(spark):
    bundle_json = make_bundle_json(
        team_a={"tags": {}},
        team_b={"name": "Team_b"},
        other={"tags": {"x": 1}},
        named={"name": "team_c"},
    )
    violations = policy_violations(workloads(spark, bundle_json), "team_")
    denied = [("team_b", "deny", "Team_b"), ("other", "deny", "other")]
    warned = [("team_b", "warn", "Team_b"), ("named", "warn", "team_c")]
    assert_rows(
        violations.select("job_key", "severity", "job_name"), [*denied, *warned]
    )
    assert all(row.job_key in row.message for row in violations.collect())


def test_only_denials_and_invalid_bundles_block_deployment(spark):
    invalid = (None, None, None, "invalid")
    cases = {
        make_bundle_json(team_a={}): (1, 0, 1, "allowed"),
        "{}": (0, 0, 0, "allowed"),
        make_bundle_json(a={}): (1, 1, 1, "blocked"),
        make_bundle_json(team_a={})[:-1]: invalid,
        "[{}]": invalid,
        "": invalid,
    }
    workloads_df = workloads(spark, *cases, None)
    assert collect_rows(
        bundle_verdicts(workloads_df, "team_").drop("workload_id")
    ) == list(cases.values())
    enforce_policy(workloads_df.filter("workload_id <= 2"), "team_")
    with pytest.raises(CheckFailed, match="3, 4, 5, 6[.]"):
        enforce_policy(workloads_df, "team_")


def test_malformed_bundles_are_blocked_or_invalid(spark):
    cases = {
        make_bundle_json(a={"name": "bad"}, b="x", team_c=None, team_d=[1]): (
            4,
            2,
            4,
            "blocked",
        ),
        make_bundle_json(team_a={"name": {"x": 1}, "tags": []}): (1, 1, 0, "blocked"),
        '{"resources": {"jobs": [{"name": "bad"}]}}': (None, None, None, "invalid"),
        '{}],"x":[1': (None, None, None, "invalid"),
    }
    assert collect_rows(
        bundle_verdicts(workloads(spark, *cases), "team_").drop("workload_id")
    ) == list(cases.values())
