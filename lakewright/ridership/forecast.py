"""A multiplicative forecast of daily boardings: station level x weekday factor x month factor.

Every term is a weighted mean of log boardings, so fitting takes two aggregations regardless of the number of
stations and is robust to spikes. Recent days get the most weight, so the model tracks lasting shifts in demand.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.plans.workspace import materialize

# Exponential decay constants: the age in days at which a day's weight falls to 1/e of the latest day's.
LEVEL_DECAY_DAYS = 120
CALENDAR_DECAY_DAYS = 365


@dataclass(frozen=True)
class DemandModel:
    """Log-scale calendar effects shared by all stations, and a DataFrame of each station's log-scale ``level``."""

    weekday_effects: list[float]
    month_effects: list[float]
    levels: DataFrame

    def predict(self, station_days: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``(station, service_date)`` rows, dropping stations not seen in training."""
        effect = _calendar_effect(self.weekday_effects, self.month_effects)
        predicted = F.coalesce(F.exp(F.col("level") + effect), F.lit(0.0))
        return (
            station_days.join(self.levels, "station")
            .withColumn("predicted", predicted)
            .drop("level")
        )


def aggregate_station_days(ridership: DataFrame) -> DataFrame:
    """Return the mean of the non-null boarding counts per station and day as ``actual``."""
    non_null_df = ridership.dropna(subset="total_boardings")
    return non_null_df.groupBy("station", "service_date").agg(
        F.avg("total_boardings").alias("actual")
    )


def fit(station_days: DataFrame, cutoff: date) -> DemandModel:
    """Fit the model on the days before ``cutoff``. Days with no boardings are treated as closures and ignored."""
    training_df = station_days.filter(F.col("service_date") < cutoff).withColumn(
        "log_actual", F.log("actual")
    )
    weekday_effects, month_effects = _fit_calendar(training_df, cutoff)
    deseasonalized = F.col("log_actual") - _calendar_effect(
        weekday_effects, month_effects
    )
    weight = _recency_weight(cutoff, LEVEL_DECAY_DAYS)
    levels = training_df.groupBy("station").agg(
        (F.sum(deseasonalized * weight) / F.sum(weight)).alias("level")
    )
    return DemandModel(weekday_effects, month_effects, levels)


def backtest(ridership: DataFrame, held_out_from: date) -> DataFrame:
    """Train on the days before ``held_out_from`` and return ``actual`` and ``predicted`` boardings for the rest."""
    station_days = materialize(aggregate_station_days(ridership))
    return fit(station_days, held_out_from).predict(
        station_days.filter(F.col("service_date") >= held_out_from)
    )


def _fit_calendar(
    training_df: DataFrame, cutoff: date
) -> tuple[list[float], list[float]]:
    """Estimate weekday and month effects from a 7 x 12 table of deviations from each station's yearly mean."""
    deviation = F.col("log_actual") - F.avg("log_actual").over(
        Window.partitionBy("station", F.year("service_date"))
    )
    weekday_month_sums = (
        training_df.withColumns(
            {
                "deviation": deviation,
                "weight": _recency_weight(cutoff, CALENDAR_DECAY_DAYS),
            }
        )
        .dropna(subset="deviation")
        .groupBy(F.weekday("service_date"), F.month("service_date") - 1)
        .agg(F.sum(F.col("deviation") * F.col("weight")), F.sum("weight"))
    )
    sums = np.zeros((7, 12))
    weights = np.full((7, 12), np.finfo(float).tiny)
    for weekday, month, weighted_sum, weight in weekday_month_sums.collect():
        sums[weekday, month], weights[weekday, month] = weighted_sum, weight
    weekday_effects = sums.sum(axis=1) / weights.sum(axis=1)
    month_effects = (sums - weights * weekday_effects[:, None]).sum(
        axis=0
    ) / weights.sum(axis=0)
    return weekday_effects.tolist(), month_effects.tolist()


def _calendar_effect(
    weekday_effects: list[float], month_effects: list[float]
) -> Column:
    weekday_effect = F.get(F.lit(weekday_effects), F.weekday("service_date"))
    return weekday_effect + F.element_at(F.lit(month_effects), F.month("service_date"))


def _recency_weight(cutoff: date, decay_days: int) -> Column:
    """Return the decay weight of a day with boardings. It never underflows, so long-closed stations keep a level."""
    scaled_age = F.datediff(F.lit(cutoff), "service_date") / decay_days
    return F.when(F.isnotnull("log_actual"), F.exp(-F.least(scaled_age, F.lit(500))))
