"""Validate JSON values, stored as variants, against their expected types.

A cast alone is too permissive: it coerces the number 5 to a string, and an invalid array element to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
)

from lakewright.functions.casts import to_data_type
from lakewright.functions.logic import all_of, is_true, let


def parse_variant(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores content after the first value, such as the next record after a missing comma. To detect
    this, the input is parsed as the first element of an array whose second element must be a sentinel: the input's hash.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    ).cast("array<variant>")
    return let(
        wrapped,
        lambda elements: F.when(
            F.get(elements, 1).try_cast("bigint") == sentinel, F.get(elements, 0)
        ),
    )


def member(value: Column, name: str) -> Column:
    """Return the field ``name`` of a JSON object, or null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object. Never null."""
    return value.try_cast("map<string, variant>").isNotNull()


def matches_type(
    value: Column, data_type: DataType | str, nulls: bool = True
) -> Column:
    """Recursively check whether a value matches ``data_type``. Never null.

    Objects may have extra fields that are not in the struct. If ``nulls`` is true, null or missing values are
    allowed at any level.
    """
    data_type = to_data_type(data_type)
    if isinstance(data_type, StructType):
        field_checks = (
            let(member(value, f.name), lambda x: matches_type(x, f.dataType, nulls))
            for f in data_type
        )
        matches = is_object(value) & all_of(field_checks)
    elif isinstance(data_type, ArrayType):
        matches = F.forall(
            value.try_cast("array<variant>"),
            lambda x: matches_type(x, data_type.elementType, nulls),
        )
    elif isinstance(data_type, MapType):
        values = F.map_values(value.try_cast("map<string, variant>"))
        matches = F.forall(
            values, lambda x: matches_type(x, data_type.valueType, nulls)
        )
    else:
        variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
        matches = (
            variant_type.isin(*_get_compatible_variant_types(data_type))
            & value.try_cast(data_type).isNotNull()
        )
    return is_true(
        value.isNull() | F.is_variant_null(value) | matches if nulls else matches
    )


def cast_if_type_matches(
    value: Column, data_type: DataType | str, nulls: bool = True
) -> Column:
    """Cast the value to ``data_type`` if it passes :func:`matches_type`; otherwise return null."""
    return F.when(
        matches_type(value, data_type, nulls), value.try_cast(to_data_type(data_type))
    )


def _get_compatible_variant_types(data_type: DataType) -> tuple[str, ...]:
    """Return the Spark variant type names that are compatible with a primitive type."""
    if isinstance(data_type, NumericType):
        return (
            ("BIGINT",)
            if isinstance(data_type, IntegralType)
            else ("BIGINT", "DECIMAL", "DOUBLE")
        )
    return ("BOOLEAN",) if isinstance(data_type, BooleanType) else ("STRING",)
