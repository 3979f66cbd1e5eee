"""Pagination helpers for iterating over inputs of any length in bounded-size pages."""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.plans.workspace import materialize

T = TypeVar("T")


def paginate(items: Iterable[T], page_size: int) -> Iterator[list[T]]:
    """Yield lists of ``page_size`` items. The last page may be shorter."""
    iterator = iter(items)
    while page := list(islice(iterator, page_size)):
        yield page


def iter_distinct_pages(df: DataFrame, column: str, page_size: int) -> Iterator[list]:
    """Yield a column's distinct non-null values in ascending order, ``page_size`` at a time.

    Use this for work that only the driver can launch, such as one job per table. The values are materialized in
    shared storage, and the driver holds one page at a time.
    """
    key = F.col(column)
    distinct_df = materialize(df.select(key).dropna().distinct())
    page = distinct_df.orderBy(key).take(page_size)
    while page:
        yield [row[0] for row in page]
        page = (
            distinct_df.filter(key > page[-1][0]).orderBy(key).take(page_size)
            if len(page) == page_size
            else []
        )
