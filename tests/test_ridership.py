"""Tests for ridership statistics, demand plans and forecasts."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lakewright.datasets import load
from lakewright.ridership import forecast, planning, queries, statistics
from lakewright.ridership.exports import import_ridership_csv, publish_ridership
from lakewright.sources.files import write_csv
from tests.support import assert_rows, make_df, records, collect_rows

NEW_YEAR = date(2025, 1, 1)


def count(station: str, day: date, boardings: int | None, **overrides) -> dict:
    """Build one row of the ridership table."""
    day_type = "weekend" if day.weekday() >= 5 else "weekday"
    date_fields = {"service_date": day, "service_year": day.year, "day_type": day_type}
    return {
        "station": station,
        "rail_line": "Amber",
        "total_boardings": boardings,
        **date_fields,
        **overrides,
    }


def test_line_stats_round_half_even_and_station_averages_round_half_up(spark):
    rows = [
        count("a", NEW_YEAR, 2),
        count("a", NEW_YEAR, 3),
        count("b", NEW_YEAR, None),
    ]
    ridership = make_df(
        spark, "ridership", [*rows, count("c", date(2023, 1, 2), 9, rail_line=None)]
    )
    assert collect_rows(statistics.line_day_stats(ridership, 2024)) == [
        ("Amber", "weekday", 2, 2.0, 2.0)
    ]
    busiest_first = [
        ("c", None, 2023, 9.0, 1),
        ("a", "Amber", 2025, 3.0, 2),
        ("b", "Amber", 2025, None, 1),
    ]
    assert (
        collect_rows(statistics.station_year_average(ridership, 2023)) == busiest_first
    )


def test_median_estimates_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in records(data_dir, "ridership"):
        if None not in (row["rail_line"], row["total_boardings"]):
            groups[row["rail_line"], row["day_type"], row["service_year"]].append(
                row["total_boardings"]
            )
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(queries.ridership_median_estimates(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for key, (size, estimate) in estimates.items():
        values = sorted(groups[key])
        assert size == len(values) and estimate in values
        assert (
            bisect_left(values, estimate) <= 0.501 * size
            and bisect_right(values, estimate) >= 0.499 * size
        )


def test_station_calendar_flags_reported_days(spark):
    days = [date(2025, 1, day) for day in (3, 3, 5)]
    ridership = make_df(
        spark,
        "ridership",
        [*(count("a", day, None) for day in days), count("b", date(2026, 1, 1), 1)],
    )
    calendar = planning.build_station_calendar(ridership, date(2025, 1, 5)).select(
        "station", "day_of_week", "reported"
    )
    assert_rows(calendar, [("a", 4, True), ("a", 5, False), ("a", 6, True)])


def test_demand_plan_uses_exact_decimals(spark):
    monday = date(2019, 1, 7)
    rows = [
        count("a", monday, 2000),
        count("a", monday, 2001),
        count("b", monday, -5),
        count("c", monday, None),
    ]
    plan = planning.build_demand_plan(make_df(spark, "ridership", rows), 2019, 2026)
    assert plan.count() == 2 * 365
    # Expected demand for a Sunday in March: 2000 x 0.40 x 1.00 x 0.95.
    sunday = plan.filter(F.col("service_date") == date(2026, 3, 1)).drop("service_date")
    assert_rows(sunday, [("a", 760, 418, 114, 190, 38), ("b", 0, 0, 0, 0, 0)])


def test_exports_round_trip_through_csv_and_publish_is_idempotent(
    spark, tmp_path, database
):
    edge_cases = [
        count(' "Süd", 1 ', NEW_YEAR, 2**40, municipality="007"),
        count("b", NEW_YEAR, None, rail_line=None),
    ]
    ridership = make_df(spark, "ridership", edge_cases * 2)
    write_csv(ridership, f"{tmp_path}/csv")
    imported = import_ridership_csv(spark, f"{tmp_path}/csv")
    assert imported.dtypes == ridership.dtypes
    assert_rows(imported, collect_rows(ridership))

    ridership.write.parquet(f"{tmp_path}/parquet")
    for _ in range(2):
        assert collect_rows(
            publish_ridership(spark, f"{tmp_path}/parquet", database)
        ) == [(4, 2, 1, 1, NEW_YEAR, NEW_YEAR)]


def test_forecast_learns_weekend_pattern_without_holdout_leakage(spark):
    def typical_boardings(day: date) -> int:
        return 400 if day.weekday() >= 5 else 1000

    history = [
        count("a", day, typical_boardings(day))
        for day in (NEW_YEAR - timedelta(n) for n in range(1, 731))
    ]
    holdout_days = [NEW_YEAR + timedelta(n) for n in range(7)]
    edge_cases = [
        count("closed", date(2018, 1, 1), 0),
        count("closed", NEW_YEAR, 5),
        count("new", NEW_YEAR, 5),
    ]
    ridership = make_df(
        spark,
        "ridership",
        [*history, *edge_cases, *(count("a", day, 10**9) for day in holdout_days)],
    )
    predicted = {
        row[:2]: row.predicted
        for row in forecast.backtest(ridership, NEW_YEAR).collect()
    }
    assert predicted == pytest.approx(
        {("a", day): typical_boardings(day) for day in holdout_days}
        | {("closed", NEW_YEAR): 0},
        rel=0.01,
    )


def test_forecast_beats_station_mean_on_holdout_year(spark, data_dir):
    training = forecast.aggregate_station_days(
        load(spark, data_dir, "ridership")
    ).filter(F.col("service_date") < NEW_YEAR)
    means = training.groupBy("station").agg(F.avg("actual").alias("mean"))
    scored = queries.ridership_demand_forecast(spark, data_dir).join(means, "station")
    assert (
        scored.selectExpr(
            "sum(abs(predicted - actual)) / sum(abs(mean - actual))"
        ).first()[0]
        < 0.6
    )
