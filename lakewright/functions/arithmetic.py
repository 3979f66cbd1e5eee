"""Arithmetic that returns null on error, and ratios with exact rounding."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.casts import try_parse

MIN_BIGINT = -(2**63)


def safe_divide(
    dividend: Column,
    divisor: Column,
    kind: Literal["quotient", "remainder", "ratio"] = "ratio",
) -> Column:
    """Divide two columns, returning null on division by zero or overflow.

    A ``quotient`` is truncated toward zero, and a ``remainder`` has the sign of the dividend.
    """
    if kind == "ratio":
        return F.try_divide(dividend, divisor)
    if kind == "remainder":
        return F.try_mod(dividend, divisor)
    if kind == "quotient":
        overflows = (dividend == MIN_BIGINT) & (divisor == -1)
        return F.when(
            (divisor != 0) & ~overflows, F.call_function("div", dividend, divisor)
        )
    raise ValueError(f"Unknown kind of division: {kind!r}")


def coerce_arithmetic(number: Column, factor_text: Column) -> Column:
    """Multiply ``number`` by ``factor_text`` parsed as a double; return null if the string is not numeric."""
    return number * try_parse(factor_text, "double")


def exact_sum(number: Column | str) -> Column:
    """Sum integers as decimals to avoid bigint overflow."""
    return F.sum(
        (F.col(number) if isinstance(number, str) else number).cast("decimal(28,0)")
    )


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the ratio of two non-negative counts, rounded half up, or null if ``denominator`` is 0.

    Rounding uses integer arithmetic, so ties are not affected by floating-point error.
    """
    scale = 10**decimal_places
    numerator = numerator.cast("bigint")
    denominator = denominator.cast("bigint")
    return F.when(
        denominator != 0,
        F.call_function("div", numerator * (2 * scale) + denominator, denominator * 2)
        / scale,
    )
