"""Predefined type conversions for the ``raw_taps`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.plans.workspace import create_temp_database
