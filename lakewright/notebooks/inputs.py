"""Load notebooks and table name mappings from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.notebooks.mapping import workload_mappings
from lakewright.plans.parallelism import repartition_if_small


def load_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the notebooks, repartitioning small inputs to use all cores.

    Source text compresses well, so even a small file can be expensive to process.
    """
    return repartition_if_small(load(spark, data_dir, "notebooks"), "notebook_id")


def load_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table name mappings for all workloads."""
    return workload_mappings(load(spark, data_dir, "workloads"))
