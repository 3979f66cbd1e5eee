"""Reference implementations of the text-processing jobs: prompts, policy findings and alert messages."""

import json
import re
from collections import defaultdict
from datetime import timedelta


def eval_prompt_render(case):
    entries = (entry.values() for entry in case["prompt_inputs"] or [] if entry)
    values = {
        f"{{{name}}}": value for name, value in entries if None not in (name, value)
    }
    prompt = case["prompt_template"]
    for placeholder in re.findall(r"\{[^{}]+\}", prompt or ""):
        prompt = values.get(placeholder, placeholder).join(prompt.split(placeholder))
    return case["case_id"], prompt and re.sub(r"([{}])\1", r"\1", prompt)


def policy_violations(workload, prefix):
    try:
        jobs = json.loads(workload["bundle_json"])["resources"]["jobs"]
    except (KeyError, TypeError, ValueError):
        return
    for key, job in jobs.items():
        name = job.get("name", key)
        violated = {"deny": not name.startswith(prefix), "warn": "tags" not in job}
        yield from (
            (workload["workload_id"], key, severity, name)
            for severity in violated
            if violated[severity]
        )


def spend_alert_outbox(usage_records, as_of):
    by_user_workspace = defaultdict(dict)
    for record in usage_records:
        if (
            record["user_email"] is not None
            and as_of - timedelta(7) < record["used_at"] <= as_of
        ):
            by_user_workspace[record["user_email"], record["workspace_id"]][
                record["record_id"]
            ] = record
    for user_workspace, records_by_id in by_user_workspace.items():
        cost, units = (
            sum(record[column] or 0 for record in records_by_id.values())
            for column in ("list_cost", "units")
        )
        paths = {record["notebook_path"] for record in records_by_id.values()} - {None}
        if cost > 1000:
            yield *user_workspace, f"${cost:,.2f}", f"{units:,.1f}", len(paths)
