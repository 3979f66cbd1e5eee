"""Find users whose spend in a workspace exceeds a threshold, and generate alerts for them.

Redelivered records are deduplicated, null amounts count as 0, and negative corrections reduce the total.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize_if_large
from lakewright.sources.tables import append_table, scan_table, table_exists

USER_WORKSPACE_KEYS = ["user_email", "workspace_id"]
OUTBOX_TABLE = "spend_alert_outbox"

SUBJECT_TEMPLATE = "Your notebooks cost %s in the last %d days"
BODY_TEMPLATE = """\
In the %d days up to %s, your notebooks in workspace %s cost %s at list price and used %s units.

Notebooks that ran (%d):
%s

Please check whether all of them still need to run as often and on clusters as large.
"""


@dataclass(frozen=True)
class AlertRule:
    """Alert when list cost over a window of ``days`` days is strictly greater than ``threshold`` dollars."""

    days: int = 7
    threshold: Decimal = Decimal(1000)


def sum_amount(column: str) -> Column:
    """Return the exact decimal sum of ``column``, aliased to the same name, or 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)


def _deduplicate_usage(usage_df: DataFrame, *columns: str) -> DataFrame:
    """Select the keys and ``columns`` of records that have a user, dropping redeliveries (exact duplicates)."""
    return (
        usage_df.filter(F.isnotnull("user_email"))
        .select("record_id", *USER_WORKSPACE_KEYS, *columns)
        .distinct()
    )


def _get_usage_in_window(
    usage_df: DataFrame, as_of: datetime, rule: AlertRule
) -> DataFrame:
    start, end = (
        F.lit(t.isoformat()).cast("timestamp_ntz")
        for t in (as_of - timedelta(rule.days), as_of)
    )
    in_window_df = usage_df.filter(
        (F.col("used_at") > start) & (F.col("used_at") <= end)
    )
    return _deduplicate_usage(in_window_df, "notebook_path", "list_cost", "units")


def find_overspenders(
    usage_df: DataFrame, as_of: datetime, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return cost, units and notebooks per user and workspace over the threshold in the window ending at ``as_of``."""
    paths = F.collect_set("notebook_path")
    return (
        _get_usage_in_window(usage_df, as_of, rule)
        .groupBy(*USER_WORKSPACE_KEYS)
        .agg(
            sum_amount("list_cost"),
            sum_amount("units"),
            F.size(paths).cast("bigint").alias("notebooks_used"),
            F.sort_array(paths).alias("notebook_paths"),
        )
        .filter(F.col("list_cost") > rule.threshold)
    )


def get_spend_by_notebook(
    usage_df: DataFrame, as_of: datetime, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Return each overspender's spend by notebook, with each notebook's share of their total cost."""
    notebook_spend_df = materialize_if_large(
        _get_usage_in_window(usage_df, as_of, rule)
        .groupBy(*USER_WORKSPACE_KEYS, "notebook_path")
        .agg(sum_amount("list_cost"), sum_amount("units"))
    )
    totals_df = notebook_spend_df.groupBy(*USER_WORKSPACE_KEYS).agg(
        F.sum("list_cost").alias("total")
    )
    overspenders_df = totals_df.filter(F.col("total") > rule.threshold)
    return (
        skew_join(
            notebook_spend_df,
            overspenders_df,
            USER_WORKSPACE_KEYS,
            "inner",
            split_by="notebook_path",
        )
        .withColumn(
            "cost_share", F.try_divide(F.col("list_cost").cast("double"), "total")
        )
        .drop("total")
    )


def backtest_alerts(usage_df: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return the alerts a daily midnight check would have raised. ``is_new`` means no alert the previous day.

    Spend is pre-aggregated by day, then each day is exploded into the few alert dates whose window includes it.
    """
    next_midnight = F.date_add(
        F.to_date(F.col("used_at") - F.expr("INTERVAL 1 MICROSECOND")), 1
    )
    daily_df = (
        _deduplicate_usage(usage_df, "used_at", "list_cost")
        .groupBy(*USER_WORKSPACE_KEYS, next_midnight.alias("first_alert"))
        .agg(sum_amount("list_cost"))
    )
    alert_dates = F.sequence("first_alert", F.date_add("first_alert", rule.days - 1))
    previous_alert = F.lag("alert_date").over(
        Window.partitionBy(*USER_WORKSPACE_KEYS).orderBy("alert_date")
    )
    return (
        daily_df.repartition(*USER_WORKSPACE_KEYS)
        .withColumn("alert_date", F.explode(alert_dates))
        .groupBy("alert_date", *USER_WORKSPACE_KEYS)
        .agg(sum_amount("list_cost"))
        .filter(F.col("list_cost") > rule.threshold)
        .withColumn("is_new", ~previous_alert.eqNullSafe(F.date_sub("alert_date", 1)))
    )


def format_alerts(
    overspenders_df: DataFrame, as_of: datetime, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Format one plain-text message per row returned by :func:`find_overspenders`."""
    cost = F.concat(F.lit("$"), F.format_number("list_cost", 2))
    units = F.format_number("units", 1)
    alert_date = F.date_format(F.lit(as_of.date()), "dd MMM yyyy")
    paths = F.array_join(
        F.transform("notebook_paths", lambda path: F.concat(F.lit("  - "), path)), "\n"
    )
    days = F.lit(rule.days)
    return overspenders_df.select(
        F.col("user_email").alias("recipient"),
        "workspace_id",
        cost.alias("cost_text"),
        units.alias("units_text"),
        "notebooks_used",
        alert_date.alias("alert_date"),
        F.format_string(SUBJECT_TEMPLATE, cost, days).alias("subject"),
        F.format_string(
            BODY_TEMPLATE,
            days,
            alert_date,
            "workspace_id",
            cost,
            units,
            "notebooks_used",
            paths,
        ).alias("body"),
    )


def queue_alerts(
    usage_df: DataFrame, database: str, as_of: datetime, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Append one message per overspender to the outbox table and return the table. Messages are not sent.

    Messages are deduplicated by recipient, workspace and date, so the job is safe to rerun, including for late data.
    """
    messages_df = format_alerts(find_overspenders(usage_df, as_of, rule), as_of, rule)
    if table_exists(usage_df.sparkSession, database, OUTBOX_TABLE):
        queued_df = scan_table(usage_df.sparkSession, database, OUTBOX_TABLE)
        messages_df = messages_df.join(
            queued_df, ["recipient", "workspace_id", "alert_date"], "left_anti"
        )
    return append_table(messages_df, database, OUTBOX_TABLE)
