"""Numeric casts in three modes: null on error, strict, and legacy (non-ANSI).

Each mode is an expression, so a query can mix them regardless of ``spark.sql.ansi.enabled``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType

# Accepted formats: ASCII digits only, with optional ASCII whitespace around the number.
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
FIXED_POINT_PATTERN = r"\A\s*[+-]?(\d++\.?\d*|\.\d+)\s*\z"
NUMBER_PATTERN = r"\A\s*[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def to_data_type(data_type: DataType | str) -> DataType:
    """Parse a DDL string into a ``DataType``; return an existing ``DataType`` unchanged."""
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def try_parse(text: Column, data_type: DataType | str) -> Column:
    """Parse a string as ``data_type``, returning null if it is malformed or out of range.

    Integers cannot have a fraction or exponent; decimals round half away from zero; 'NaN' is rejected.
    """
    data_type = to_data_type(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        # Detect underflow as a double first to avoid an expensive exact rescale of values like '1e-999999999'.
        rounds_to_zero = F.abs(text.try_cast("double")) < 10.0 ** -(data_type.scale + 1)
        return F.when(
            text.rlike(NUMBER_PATTERN),
            F.when(rounds_to_zero, "0").otherwise(text).try_cast(data_type),
        )
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def legacy_parse(text: Column, data_type: DataType | str) -> Column:
    """Parse a string as ``data_type`` with non-ANSI semantics: integer casts truncate fractions, not reject them."""
    data_type = to_data_type(data_type)
    if not isinstance(data_type, IntegralType):
        return text.try_cast(data_type)
    integer_part = F.regexp_replace(text, r"(?s)\A\s*([+-]?)(\d*).*", "$10$2")
    return F.when(text.rlike(FIXED_POINT_PATTERN), integer_part.try_cast(data_type))


def cast_with_wraparound(number: Column, data_type: DataType | str) -> Column:
    """Cast an integer to a narrower type, keeping its low-order bits: 70000 becomes 4464 as a smallint."""
    data_type = to_data_type(data_type)
    shift_bits = 64 - INTEGER_BITS[data_type.simpleString()]
    return F.shiftright(
        F.shiftleft(number.cast("bigint"), shift_bits), shift_bits
    ).cast(data_type)


def fail_on_invalid_cast(
    converted: Column, original: Column, description: str
) -> Column:
    """Return ``converted``, failing the job if the cast turned a non-null value into null."""
    error = F.raise_error(
        F.concat(F.lit(f"Cannot convert {description}: "), original.cast("string"))
    )
    return F.when(original.isNotNull(), F.coalesce(converted, error))
