"""Permissive reader for hand-edited JSON files: each record is parsed independently, and malformed ones are flagged.

For files where any corruption must fail the job, such as reports, see :func:`lakewright.sources.landing.scan_landing_files`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.casts import to_data_type
from lakewright.functions.logic import first_match
from lakewright.functions.variants import (
    cast_if_type_matches,
    is_object,
    member,
    parse_variant,
)
from lakewright.plans.sizes import split_bytes
from lakewright.sources.files import NO_LOCAL_CHECKSUM_OPTIONS
from lakewright.sources.json_arrays import read_array_elements
from lakewright.sources.landing import (
    NON_BLANK_PATTERN,
    data_files,
    file_name,
    prepare_scan_paths,
)

# Lineage columns: a record's source location and raw text.
ORIGIN_COLUMNS = ("source_file", "position", "json")


def read_json_records(
    spark: SparkSession, path: str, arrays: bool = False
) -> DataFrame:
    """Read each record under ``path`` as ``ORIGIN_COLUMNS`` plus a ``record`` variant, which is null for invalid JSON.

    Files contain JSON Lines or, with ``arrays``, a single array or object each. Both formats are split across tasks, and
    hidden files are included. ``position`` is the record's zero-based array index, or null for JSON Lines.
    """
    if arrays:
        files, large_file_count = data_files(
            spark, path, counted=F.col("size") > split_bytes(spark)
        )
        raw_df = read_array_elements(files, large_file_count > 0).drop("root")
    else:
        lines = spark.read.options(**NO_LOCAL_CHECKSUM_OPTIONS).text(
            prepare_scan_paths(spark, path), recursiveFileLookup=True
        )
        raw_df = lines.filter(F.col("value").rlike(NON_BLANK_PATTERN)).select(
            file_name(), F.lit(None).cast("bigint"), "value"
        )
    # Use a generator so the parser runs once; a plain column expression would be inlined into every downstream filter.
    return raw_df.toDF(*ORIGIN_COLUMNS).withColumn(
        "record", F.explode(F.array(parse_variant(F.col("json"))))
    )


def parse_record_fields(
    records: DataFrame,
    schema: StructType | str,
    fallbacks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace ``record`` with the fields of ``schema`` and a ``read_error`` column that is null for valid records.

    Missing fields are null. Fields of the wrong type are also null and are reported in ``read_error``. ``fallbacks``
    maps field names to alternative expressions that are tried when a value does not match the field's type.
    """
    fields, fallbacks = to_data_type(schema).fields, fallbacks or {}
    raw_values = {field.name: member(F.col("record"), field.name) for field in fields}
    typed_cols = (
        F.coalesce(
            cast_if_type_matches(raw_values[f.name], f.dataType),
            F.lit(fallbacks.get(f.name)),
        ).alias(f.name)
        for f in fields
    )
    type_errors = (
        F.when(
            F.isnull(field.name)
            & raw_values[field.name].isNotNull()
            & ~F.is_variant_null(raw_values[field.name]),
            f"'{field.name}' is not of the type {field.dataType.simpleString()}",
        )
        for field in fields
    )
    error = F.coalesce(
        json_object_error(), F.nullif(F.concat_ws("; ", *type_errors), F.lit(""))
    )
    return (
        records.select("*", F.inline(F.array(F.struct(*typed_cols))))
        .withColumn("read_error", error)
        .drop("record")
    )


def json_object_error() -> Column:
    """Return an error message for a :func:`read_json_records` row that is not a JSON object, or null otherwise."""
    error_cases = [
        (
            F.col("json") == "",
            "A record is missing here, or the file ends before its array does",
        ),
        (F.isnull("record"), "The record is not valid JSON, or has a key twice"),
        (~is_object(F.col("record")), "The record is not a JSON object"),
    ]
    return first_match(error_cases)
