"""Read and classify flight records. Shared by the batch and streaming loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakewright.datasets import FLIGHT_FIELDS
from lakewright.functions.logic import first_match
from lakewright.operators.expectations import Rules, expect_or_drop
from lakewright.sources.landing import file_name, parse_csv_lines, scan_csv
from lakewright.streaming.sources import Intake, stream_csv

# The missing-value marker in the source files, and the arr_time value that identifies a header row.
MISSING_VALUE = "NA"
ARR_TIME_HEADER = "ArrTime"

# Delay labels by cause column, in order of precedence. Delays caused by the carrier have no label.
DELAY_CAUSES = {
    "weather_delay": "WeatherDelay",
    "nas_delay": "NASDelay",
    "security_delay": "SecurityDelay",
    "late_aircraft_delay": "LateAircraftDelay",
}
UNCATEGORIZED_DELAY = "UncategorizedDelay"
DELAY_TYPES = (*DELAY_CAUSES.values(), UNCATEGORIZED_DELAY)


def flight_schema() -> StructType:
    """Return the 31-field schema of a flight record."""
    return StructType.fromDDL(FLIGHT_FIELDS)


def _string_schema() -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in flight_schema().names]
    )


def _cast_fields(df: DataFrame) -> DataFrame:
    """Validate and cast the int fields. A plain cast would also accept whitespace around the digits."""
    int_cast_template = (
        "CASE WHEN {0} NOT RLIKE '[^-+0-9]' THEN try_cast({0} AS int) END AS {0}"
    )
    select_exprs = [
        int_cast_template.format(f.name) if f.dataType == IntegerType() else f.name
        for f in flight_schema()
    ]
    return df.selectExpr(*select_exprs, "source_file")


def read_flight_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank line from a file, directory or glob pattern as a record with its source file name.

    Header rows and malformed records are kept; missing fields and invalid ints become null.
    """
    return _cast_fields(scan_csv(spark, path, _string_schema()))


def stream_flight_files(
    spark: SparkSession, path: str, ledger_dir: str, options: Intake = Intake()
) -> DataFrame:
    """Stream records like :func:`read_flight_files`, tracking ingested files in ``ledger_dir``."""
    return _cast_fields(stream_csv(spark, path, _string_schema(), ledger_dir, options))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse a DataFrame of raw ``(source_file, csv_line)`` rows into records like :func:`read_flight_files`."""
    return _cast_fields(parse_csv_lines(lines, _string_schema()))


def is_header() -> Column:
    """Return whether a record is a header row. Never null."""
    return F.col("arr_time").eqNullSafe(ARR_TIME_HEADER)


def admission_rules() -> Rules:
    """Return the validation rules a record must pass to be loaded into the raw table."""
    return {"not_a_header": ~is_header(), "has_arrival_field": F.isnotnull("arr_time")}


def classify_delay(flights: DataFrame) -> DataFrame:
    """Add a ``delay_type`` column with the first reported cause, even if its value is '0'.

    Flights with no reported cause are uncategorized if flagged as delayed, and otherwise have a null delay type.
    """
    cause_rules = [
        (F.col(column) != MISSING_VALUE, label)
        for column, label in DELAY_CAUSES.items()
    ]
    is_delayed = (F.col("is_arr_delayed") == "YES") | (F.col("is_dep_delayed") == "YES")
    return flights.withColumn(
        "delay_type", first_match([*cause_rules, (is_delayed, UNCATEGORIZED_DELAY)])
    )


def add_ingest_metadata(
    df: DataFrame, include_time: bool = True, now: datetime | None = None
) -> DataFrame:
    """Append columns for the load timestamp (or date, if ``include_time`` is false) and the source file name."""
    load_time = F.current_timestamp() if now is None else F.lit(now)
    last_updated = (
        load_time.alias("last_updated_time")
        if include_time
        else F.to_date(load_time).alias("last_updated_date")
    )
    source_file = F.col("source_file") if "source_file" in df.columns else file_name()
    return df.select(
        *df.drop("source_file").columns, last_updated, source_file.alias("source_file")
    )


def to_raw_rows(
    records: DataFrame,
    include_time: bool = True,
    report_to: Observation | str | None = None,
) -> DataFrame:
    """Prepare batch or streaming records for the raw table: validate, classify delays and add ingest metadata."""
    valid_records = expect_or_drop(records, admission_rules(), report_to)
    return add_ingest_metadata(classify_delay(valid_records), include_time)
