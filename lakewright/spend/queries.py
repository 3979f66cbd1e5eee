"""Predefined queries over the ``usage_records`` table in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import load
from lakewright.plans.workspace import create_temp_database
from lakewright.spend import alerts

WINDOW_END = datetime(2026, 3, 1)


def spend_offenders(
    spark: SparkSession, data_dir: str, as_of: datetime = WINDOW_END
) -> DataFrame:
    """Return users whose spend in a workspace exceeded $1,000 in the seven days ending at ``as_of``.

    The result has one row per user and workspace, with exact sums and the paths of the notebooks that ran.
    """
    return alerts.find_overspenders(load(spark, data_dir, "usage_records"), as_of)


def spend_notebook_breakdown(
    spark: SparkSession, data_dir: str, as_of: datetime = WINDOW_END
) -> DataFrame:
    """Return each overspender's spend by notebook.

    ``cost_share`` shows which notebooks to optimize first. Corrections can make it negative; a user's shares sum to 1.
    """
    return alerts.get_spend_by_notebook(load(spark, data_dir, "usage_records"), as_of)


def spend_alert_outbox(
    spark: SparkSession, data_dir: str, as_of: datetime = WINDOW_END
) -> DataFrame:
    """Write one message per overspender to the outbox table of a new database and return the table."""
    return alerts.queue_alerts(
        load(spark, data_dir, "usage_records"),
        create_temp_database(spark, "spend"),
        as_of,
    )


def spend_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that a daily check would have raised over the full history.

    Use this to see how often the rule would fire. ``is_new`` marks the first day of each run of consecutive alerts.
    """
    return alerts.backtest_alerts(load(spark, data_dir, "usage_records"))
