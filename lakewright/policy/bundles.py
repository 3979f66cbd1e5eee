"""Policy checks for the jobs under ``resources.jobs`` in each workload's ``bundle_json``.

A job whose name lacks the required prefix is denied; an unnamed job falls back to its key. A job without a
``tags`` field gets a warning, which never blocks a deployment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.documents import parse_json_strictly
from lakewright.functions.logic import first_match, let, make_struct
from lakewright.operators.expectations import enforce_report
from lakewright.sources.trees import scan_text_corpus


def read_bundles(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read JSON files or folders as workloads identified by file path. An unreadable file is an invalid bundle."""
    files = scan_text_corpus(spark, paths, [".json"]).fillna({"text": ""})
    return files.select(
        F.col("path").alias("workload_id"), F.col("text").alias("bundle_json")
    )


def _parse_jobs(prefix: str) -> Column:
    """Parse a bundle's jobs into an array of ``(job_key, job_name, misnamed, untagged)``.

    The result is null if the bundle or its ``jobs`` field is not a JSON object. Each job is parsed separately, so a
    malformed job does not affect the others. A job that is not an object is treated as having no name or tags.
    """

    def check_job(entry: Column) -> Column:
        def evaluate_rules(job: Column) -> Column:
            name = F.coalesce(job["name"], entry["key"])
            untagged = job["tags"].isNull()
            return make_struct(
                job_key=entry["key"],
                job_name=name,
                misnamed=~name.startswith(prefix),
                untagged=untagged,
            )

        return let(
            F.from_json(entry["value"], "name string, tags string"), evaluate_rules
        )

    def check_all_jobs(resources: Column) -> Column:
        jobs = F.transform(F.map_entries(resources["jobs"]), check_job)
        return F.when(resources.isNotNull(), F.coalesce(jobs, F.array()))

    def extract_resources(bundle: Column) -> Column:
        return F.when(bundle["resources"].startswith("{"), bundle["resources"]).when(
            bundle.isNotNull(), "{}"
        )

    resources = let(
        parse_json_strictly(F.col("bundle_json"), "struct<resources: string>"),
        extract_resources,
    )
    return let(
        let(
            resources,
            lambda text: parse_json_strictly(text, "struct<jobs: map<string, string>>"),
        ),
        check_all_jobs,
    )


def policy_violations(workloads: DataFrame, prefix: str) -> DataFrame:
    """Return one row per job and violated rule, with a severity ('deny' or 'warn') and a message."""

    def build_violation(flag_column: str, severity: str, description: str) -> Column:
        message = F.concat(F.lit("Job "), "job_key", F.lit(f" {description}"))
        return F.when(
            F.col(flag_column),
            make_struct(severity=severity, job_name=F.col("job_name"), message=message),
        )

    violations = F.array(
        build_violation(
            "misnamed", "deny", f"needs a name that begins with '{prefix}'"
        ),
        build_violation(
            "untagged", "warn", "has no tags, so its cost cannot be attributed"
        ),
    )
    jobs = workloads.select("workload_id", F.inline(_parse_jobs(prefix)))
    return jobs.select("workload_id", "job_key", F.inline(F.array_compact(violations)))


def bundle_verdicts(workloads: DataFrame, prefix: str) -> DataFrame:
    """Return each bundle's job, denial and warning counts and its verdict: 'allowed', 'blocked' or 'invalid'."""

    def count_jobs(jobs: Column) -> Column:
        return F.array_size(jobs).cast("bigint")

    bundles = workloads.dropna(subset="bundle_json").select(
        "workload_id", _parse_jobs(prefix).alias("checked")
    )
    counts_df = bundles.select(
        "workload_id",
        count_jobs(F.col("checked")).alias("jobs"),
        count_jobs(F.filter("checked", lambda job: job["misnamed"])).alias("denials"),
        count_jobs(F.filter("checked", lambda job: job["untagged"])).alias("warnings"),
    )
    verdict = first_match(
        [(F.isnull("jobs"), "invalid"), (F.col("denials") > 0, "blocked")], "allowed"
    )
    return counts_df.withColumn("verdict", verdict)


def enforce_policy(
    workloads: DataFrame, prefix: str, target: str | None = None
) -> None:
    """Raise an error listing the blocked or invalid workloads, if any. All verdicts are written to ``target``."""
    is_allowed = F.col("verdict") == "allowed"
    enforce_report(
        bundle_verdicts(workloads, prefix),
        "workload_id",
        "The policy stops the workloads",
        is_allowed,
        target,
    )
