"""Statistics of daily boardings. Duplicate rows and recounts of the same day are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.aggregates import PERCENTILE_ACCURACY, group_stats


def line_day_stats(ridership: DataFrame, min_year: int) -> DataFrame:
    """Return the count, mean and exact median per line and day type, rounded half to even to whole numbers."""
    recent_df = ridership.filter(F.col("service_year") >= min_year)
    return group_stats(recent_df, ["rail_line", "day_type"], "total_boardings").select(
        "rail_line",
        "day_type",
        "observations",
        F.bround("mean").alias("mean_boardings"),
        F.bround("median").alias("median_boardings"),
    )


def station_year_average(ridership: DataFrame, min_year: int) -> DataFrame:
    """Return mean daily boardings per station, line and year, rounded half up, busiest first."""
    return (
        ridership.filter(F.col("service_year") >= min_year)
        .groupBy("station", "rail_line", "service_year")
        .agg(
            F.round(F.avg("total_boardings")).alias("avg_daily_boardings"),
            F.count("*").alias("day_count"),
        )
        .orderBy(F.desc("avg_daily_boardings"), "station", "rail_line", "service_year")
    )


def median_estimates(ridership: DataFrame) -> DataFrame:
    """Approximate the median per line, day type and year in a single pass, with a rank error of at most 0.01%."""
    return (
        ridership.dropna(subset=["rail_line", "total_boardings"])
        .groupBy("rail_line", "day_type", "service_year")
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx("total_boardings", 0.5, PERCENTILE_ACCURACY).alias(
                "median_estimate"
            ),
        )
    )
