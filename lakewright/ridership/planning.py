"""Calendars and demand plans per station."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.arithmetic import exact_sum
from lakewright.functions.datetimes import calendar_features
from lakewright.operators.joins import build_date_spine, period_lookup
from lakewright.plans.skew import merge_join

# Demand relative to 2019, keyed by period start date. The factor is 1 before the first period.
DEMAND_PERIODS = {
    date(2020, 3, 15): 0.20,
    date(2020, 6, 1): 0.35,
    date(2020, 9, 1): 0.40,
    date(2021, 1, 1): 0.50,
    date(2021, 7, 1): 0.60,
    date(2022, 1, 1): 0.70,
    date(2022, 9, 1): 0.78,
    date(2023, 6, 1): 0.85,
    date(2024, 1, 1): 0.90,
    date(2025, 1, 1): 0.95,
}
# Demand relative to a typical weekday, ordered Monday to Sunday and January to December.
WEEKDAY_FACTORS = (1.0, 1.0, 1.0, 1.0, 1.0, 0.55, 0.40)
MONTH_FACTORS = (0.90, 0.95, 1.00, 1.02, 1.03, 0.95, 0.85, 0.85, 1.05, 1.05, 1.02, 0.88)
# Share of boardings per fare product. Day passes get the remainder.
FARE_SHARES = {
    "adult_boardings": 0.55,
    "concession_boardings": 0.15,
    "monthly_pass_boardings": 0.25,
}
REMAINDER_FARE_COLUMN = "daypass_boardings"

FACTOR_TYPE = "decimal(5,3)"


def with_demand_factor(
    ridership: DataFrame, periods: Mapping[date, float] = DEMAND_PERIODS
) -> DataFrame:
    """Add the ``period_start`` and ``factor`` of the demand period that contains each ``service_date``."""
    return period_lookup(ridership, "service_date", periods, before=1.0)


def build_station_calendar(ridership: DataFrame, end: date) -> DataFrame:
    """Build a date spine per station from its first report through ``end``, flagging the reported days."""
    first_days = ridership.groupBy("station").agg(
        F.min("service_date").alias("first_day")
    )
    date_spine = build_date_spine(
        first_days, "station", F.col("first_day"), end, "service_date"
    ).drop("first_day")
    reported_days = (
        ridership.select("station", "service_date")
        .distinct()
        .withColumn("reported", F.lit(True))
    )
    features = calendar_features(F.col("service_date"))
    return merge_join(
        date_spine, reported_days, ["station", "service_date"], "left"
    ).select(
        "station",
        "service_date",
        *(feature.alias(name) for name, feature in features.items()),
        F.isnotnull("reported").alias("reported"),
    )


def scale_and_split(
    df: DataFrame,
    base: Column,
    factors: Sequence[Column],
    total_column: str,
    shares: Mapping[str, float],
    remainder_column: str,
) -> DataFrame:
    """Add ``total_column``, an integer base multiplied by up to three factors, and one column per share of it.

    ``remainder_column`` gets the unallocated share. Arithmetic is decimal, with factors and shares at three decimal
    places. Every result is truncated to a non-negative integer, so the parts may sum to less than the total.
    """
    scaled = base.cast("decimal(19,0)")
    for factor in factors:
        scaled = scaled * factor.cast(FACTOR_TYPE)
    decimal_shares = {name: Decimal(str(share)) for name, share in shares.items()}
    decimal_shares[remainder_column] = max(1 - sum(decimal_shares.values()), Decimal(0))
    allocations = {
        name: F.col(total_column) * F.lit(share).cast(FACTOR_TYPE)
        for name, share in decimal_shares.items()
    }
    return df.withColumn(
        total_column, F.greatest(scaled.cast("bigint"), F.lit(0))
    ).withColumns(
        {name: allocation.cast("bigint") for name, allocation in allocations.items()}
    )


def build_demand_plan(
    ridership: DataFrame, base_year: int, plan_year: int
) -> DataFrame:
    """Project daily boardings by fare product for ``plan_year`` from each station's base-year weekday mean."""
    base_weekdays = ridership.filter(
        (F.col("service_year") == base_year) & (F.col("day_type") == "weekday")
    )
    baselines = (
        base_weekdays.dropna(subset="total_boardings")
        .groupBy("station")
        .agg(
            F.call_function("div", exact_sum("total_boardings"), F.count("*")).alias(
                "base"
            )
        )
    )
    date_spine = build_date_spine(
        baselines,
        "station",
        F.lit(date(plan_year, 1, 1)),
        date(plan_year, 12, 31),
        "service_date",
    )
    factors = [
        F.get(F.lit(list(WEEKDAY_FACTORS)), F.weekday("service_date")),
        F.element_at(F.lit(list(MONTH_FACTORS)), F.month("service_date")),
        F.col("factor"),
    ]
    plan = scale_and_split(
        with_demand_factor(date_spine),
        F.col("base"),
        factors,
        "total_boardings",
        FARE_SHARES,
        REMAINDER_FARE_COLUMN,
    )
    return plan.drop("base", "period_start", "factor")
