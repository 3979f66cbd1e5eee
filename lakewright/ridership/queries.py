"""Predefined queries on the ``ridership`` table in a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.datasets import dataset_path, load
from lakewright.operators.aggregates import (
    group_totals,
    pandas_group_mean,
    pivot_mean,
    top_groups,
)
from lakewright.plans.workspace import create_temp_database
from lakewright.ridership.exports import publish_ridership
from lakewright.ridership.forecast import backtest
from lakewright.ridership.planning import (
    build_demand_plan,
    build_station_calendar,
    with_demand_factor,
)
from lakewright.ridership.statistics import (
    line_day_stats,
    median_estimates,
    station_year_average,
)
from lakewright.sources.local import MAX_LOCAL_ROWS, from_local, to_local

RAIL_LINES = ("Amber", "Cobalt", "Juniper", "Saffron")


def ridership_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export as a table in a new database and summarize its contents.

    The single row of counts and dates is computed from the stored table, so it reflects what readers will see.
    """
    return publish_ridership(
        spark,
        dataset_path(data_dir, "ridership"),
        create_temp_database(spark, "ridership"),
    )


def ridership_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return system-wide boardings per year.

    Null counts are ignored, and a year with only null counts totals 0.
    """
    totals = group_totals(
        load(spark, data_dir, "ridership"), ["service_year"], "total_boardings"
    )
    return totals.withColumnRenamed("total", "boardings")


def ridership_line_day_stats(
    spark: SparkSession, data_dir: str, min_year: int = 2024
) -> DataFrame:
    """Return the count, mean and exact median of recent daily boardings per line and day type.

    The median is included because spikes and closures distort the mean. Both are rounded half to even to whole
    numbers.
    """
    return line_day_stats(load(spark, data_dir, "ridership"), min_year)


def ridership_station_year_average(
    spark: SparkSession, data_dir: str, min_year: int = 2023
) -> DataFrame:
    """Return average daily boardings per station, line and year, busiest first.

    ``day_count`` is the number of rows in each group, including those with null boardings.
    """
    return station_year_average(load(spark, data_dir, "ridership"), min_year)


def ridership_line_means(
    spark: SparkSession, data_dir: str, max_lines: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Compute mean daily boardings per line on the cluster and round-trip the result through pandas.

    Fails if there are more than ``max_lines`` lines, rather than exhausting driver memory or truncating the result.
    """
    means = pandas_group_mean(
        load(spark, data_dir, "ridership"), ["rail_line"], "total_boardings"
    )
    return from_local(
        spark, to_local(means, max_lines).rename(columns={"mean": "mean_boardings"})
    )


def ridership_year_line_pivot(
    spark: SparkSession, data_dir: str, lines: Sequence[str] = RAIL_LINES
) -> DataFrame:
    """Pivot mean daily boardings to one row per year and one column per line.

    The value is null for a year in which a line did not run, so that charts show a gap rather than a zero.
    """
    column_names = {line: line.lower() for line in lines}
    ridership = load(spark, data_dir, "ridership")
    return pivot_mean(
        ridership, "service_year", "rail_line", "total_boardings", column_names
    )


def ridership_top_stations(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` stations by mean daily boardings.

    ``place`` is a unique rank starting at 1; ties are broken by line, then station.
    """
    top_stations = top_groups(
        load(spark, data_dir, "ridership"),
        ["rail_line", "station"],
        "total_boardings",
        k,
    )
    return top_stations.withColumnRenamed("mean", "mean_boardings")


def ridership_median_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median of daily boardings per line, day type and year.

    Each estimate is an observed value from its group. This takes one pass, whereas an exact median takes two.
    """
    return median_estimates(load(spark, data_dir, "ridership"))


def ridership_period_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each boarding count with the demand factor of its period.

    Dividing by the factor makes counts from before, during and after the drop in demand comparable.
    """
    counts = load(spark, data_dir, "ridership").select(
        "station", "service_date", "total_boardings"
    )
    return with_demand_factor(counts)


def ridership_date_spine(
    spark: SparkSession, data_dir: str, end: date = date(2025, 12, 31)
) -> DataFrame:
    """Return a date spine per station that flags the reported days.

    It runs from each station's first report through ``end``, so that missing days can be counted and charted.
    """
    return build_station_calendar(load(spark, data_dir, "ridership"), end)


def ridership_scale_and_split(
    spark: SparkSession, data_dir: str, base_year: int = 2019, plan_year: int = 2026
) -> DataFrame:
    """Return planned daily boardings per station and fare product.

    A station's weekday mean in the base year is scaled by fixed weekday, month and demand factors. Stations without
    that baseline are excluded.
    """
    return build_demand_plan(load(spark, data_dir, "ridership"), base_year, plan_year)


def ridership_demand_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2025, 1, 1)
) -> DataFrame:
    """Return predicted and actual boardings for the holdout period.

    The error between ``predicted`` and ``actual`` indicates how reliable a forecast for the coming year would be.
    """
    return backtest(load(spark, data_dir, "ridership"), held_out_from)
