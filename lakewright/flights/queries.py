"""Predefined queries on the ``flights``, ``flight_lines`` and ``carriers`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.datasets import SCHEMAS, dataset_path, load
from lakewright.flights.cleaners import normalize_delay_minutes
from lakewright.flights.quality import build_admission_report
from lakewright.flights.records import (
    DELAY_CAUSES,
    MISSING_VALUE,
    classify_delay,
    is_header,
    parse_flight_lines,
)
from lakewright.operators.joins import annotate_counts, count_by_dimension
from lakewright.operators.profiles import distinct_counts, null_counts
from lakewright.operators.selection import filter_any_present, preview
from lakewright.plans.workspace import create_temp_database
from lakewright.sources.tables import register_files, create_sample_table

IDENTIFYING_COLUMNS = (
    "dep_time",
    "unique_carrier",
    "flight_num",
    "tail_num",
    "origin",
    "dest",
)


def flights_with_delay_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that report at least one delay cause.

    Any string other than 'NA' counts as reported, including '0', which shows how the cause columns are populated in
    practice. Carrier delay is not one of the causes checked.
    """
    flights_with_cause = filter_any_present(
        load(spark, data_dir, "flights"), list(DELAY_CAUSES), MISSING_VALUE
    )
    return flights_with_cause.select(*DELAY_CAUSES, "is_arr_delayed")


def flights_preview(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """Preview the most recent flights with their delay type. Ties are broken by sorting on all columns."""
    flights = load(spark, data_dir, "flights").filter(~is_header())
    latest_first = map(
        F.desc, ("flight_year", "flight_month", "day_of_month", "crs_dep_time")
    )
    return classify_delay(preview(flights, rows, [*latest_first, *flights.columns]))


def flights_admission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records a load would admit from each landed file, and which rules the rest violate."""
    return build_admission_report(
        parse_flight_lines(load(spark, data_dir, "flight_lines"))
    )


def flights_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count and null fraction of every column.

    'NA' and empty strings are not counted as null. A spike in nulls suggests misaligned columns or a truncated file.
    """
    return null_counts(load(spark, data_dir, "flights"))


def flights_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column that identifies a flight.

    Values are not normalized, so the counts expose inconsistent case and whitespace. Nulls are not counted.
    """
    return distinct_counts(load(spark, data_dir, "flights"), IDENTIFYING_COLUMNS)


def flights_test_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy up to 1,000 flights into a new test database.

    Use the copy to test a job without touching production. Row selection is nondeterministic.
    """
    return create_sample_table(
        load(spark, data_dir, "flights"),
        create_temp_database(spark, "flights_test"),
        "flights",
    )


def flights_per_carrier_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per carrier name, excluding carriers missing from the lookup table.

    Codes that share a name are aggregated together. A code listed twice in the lookup table double-counts its flights.
    """
    flights, carriers = _load_flights_and_carriers(spark, data_dir)
    counts = count_by_dimension(flights, carriers, "unique_carrier", "description")
    return counts.withColumnRenamed("count", "flights")


def carrier_counts_annotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per carrier code and left join the descriptions from the lookup table.

    An unmatched code appears once with a null description and a duplicate code appears once per match, which exposes
    data quality issues in the lookup table.
    """
    flights, carriers = _load_flights_and_carriers(spark, data_dir)
    return annotate_counts(flights, carriers, "unique_carrier").withColumnRenamed(
        "count", "flights"
    )


def _load_flights_and_carriers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    carriers = load(spark, data_dir, "carriers").withColumnRenamed(
        "code", "unique_carrier"
    )
    return load(spark, data_dir, "flights"), carriers
