"""Lookup joins and date spines. Facts are pre-aggregated before joining, so a hot key reduces to a single row."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match
from lakewright.plans.parallelism import task_count


def count_by_dimension(
    fact: DataFrame, dimension: DataFrame, on: str, label_column: str
) -> DataFrame:
    """Return the ``count`` of matching fact and dimension row pairs, grouped by the dimension's ``label_column``."""
    return (
        fact.groupBy(on)
        .count()
        .join(dimension, on)
        .groupBy(label_column)
        .agg(F.sum("count").alias("count"))
    )


def annotate_counts(fact: DataFrame, annotations: DataFrame, on: str) -> DataFrame:
    """Count facts per key and left join ``annotations``, giving one row per annotation, or one if a key has none."""
    return fact.groupBy(on).count().join(annotations, on, "left")


def period_lookup(
    df: DataFrame,
    date_column: str,
    periods: Mapping[date, Any],
    before: Any = None,
    output_column: str = "factor",
) -> DataFrame:
    """Add ``period_start`` and the value of the period that contains each row's date.

    ``periods`` maps start dates to values; each period ends where the next begins. Earlier dates get a null
    start and the value ``before``. The lookup is a column expression, so no rows are shuffled, dropped or duplicated.
    """
    row_date = F.col(date_column)
    start_dates = sorted(periods, reverse=True)
    cases = [
        *((row_date >= start, periods[start]) for start in start_dates),
        (row_date.isNotNull(), before),
    ]
    period_start = first_match(
        (row_date >= start, start) for start in start_dates
    ).cast("date")
    return df.withColumns(
        {"period_start": period_start, output_column: first_match(cases)}
    )


def build_date_spine(
    entities: DataFrame, key: str, start: Column, end: date, output_column: str
) -> DataFrame:
    """Return one row per entity and day from its ``start`` through ``end``, omitting entities that start after ``end``.

    Entities are repartitioned across all tasks first, since a small input can explode into many rows.
    """
    dates = F.when(start <= end, F.sequence(start, F.lit(end)))
    return entities.repartition(task_count(entities.sparkSession), key).withColumn(
        output_column, F.explode(dates)
    )
