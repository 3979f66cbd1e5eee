"""Loaders for the old and new runs in a data directory's ``output_rows`` dataset."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.operators.reconcile import profile_table
from lakewright.parity.runs import split_sides


def load_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the output rows of the old and new runs."""
    return split_sides(load(spark, data_dir, "output_rows"))


def load_profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the old and new runs and profile each of their output tables."""
    old_rows, new_rows = load_sides(spark, data_dir)
    return profile_table(old_rows, ["table_name"]), profile_table(
        new_rows, ["table_name"]
    )
