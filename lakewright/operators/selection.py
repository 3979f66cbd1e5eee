"""Row filters and column projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import any_of


def filter_project(
    df: DataFrame, predicate: Column, columns: Sequence[str]
) -> DataFrame:
    """Filter by ``predicate`` and select ``columns``. Both are pushed down to the scan."""
    return df.filter(predicate).select(*columns)


def filter_any_present(
    df: DataFrame, columns: Sequence[str], sentinel: str = "NA"
) -> DataFrame:
    """Keep rows where at least one of ``columns`` is neither null nor the missing-value ``sentinel``."""
    return df.filter(any_of(F.col(column) != sentinel for column in columns))


def preview(
    df: DataFrame, num_rows: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the top ``num_rows`` rows by ``order_by``, or arbitrary ones. Each task keeps only its local top N."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and drop the rows where it is null.

    A plain filter would be pushed down toward the scan and evaluate the expression twice.
    """
    return df.withColumn(
        name, F.explode(F.filter(F.array(value), lambda item: item.isNotNull()))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so the condition does not run in the few tasks upstream of a repartition."""
    return with_non_null_column(df, "_kept", F.when(condition, True)).drop("_kept")
