"""Predefined policy checks on the ``workloads`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.policy import bundles

JOB_PREFIX = "flights_"


def policy_violations(
    spark: SparkSession, data_dir: str, prefix: str = JOB_PREFIX
) -> DataFrame:
    """Return the jobs that violate the naming rule or have no tags.

    A naming violation has severity 'deny' and missing tags have severity 'warn', so a job can have two rows.
    """
    return bundles.policy_violations(load(spark, data_dir, "workloads"), prefix)


def bundle_policy_gate(
    spark: SparkSession, data_dir: str, prefix: str = JOB_PREFIX
) -> DataFrame:
    """Report whether the policy allows each bundle to deploy.

    Any denial blocks a bundle; warnings never do. A bundle that is not a JSON object is 'invalid'.
    """
    return bundles.bundle_verdicts(load(spark, data_dir, "workloads"), prefix)
