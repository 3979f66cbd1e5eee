"""Data quality checks for flight loads. Checks can either return a report or fail the run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.flights.loads import RAW_TABLE, SUMMARY_TABLE, append_flights
from lakewright.flights.records import (
    ARR_TIME_HEADER,
    DELAY_TYPES,
    admission_rules,
    is_header,
    parse_flight_lines,
    read_flight_files,
)
from lakewright.functions.logic import all_of, is_true, make_struct
from lakewright.operators.expectations import count_violations, enforce_report
from lakewright.operators.profiles import aggregate_to_rows
from lakewright.operators.reconcile import count_missing
from lakewright.sources.landing import read_lines_directly
from lakewright.sources.tables import create_database, drop_table, scan_table


def build_quality_report(spark: SparkSession, source: str, database: str) -> DataFrame:
    """Count the violations of each expectation on the raw and summary tables loaded from ``source``."""
    raw = scan_table(spark, database, RAW_TABLE)
    row_rules = {
        "null_ids_removed": F.isnotnull("flight_num"),
        "valid_type": F.isnull("delay_type") | F.col("delay_type").isin(*DELAY_TYPES),
        "load_time_set": F.isnotnull("last_updated_time"),
    }
    summary = scan_table(spark, database, SUMMARY_TABLE).agg(
        F.count("unique_carrier").alias("carriers")
    )

    source_df = read_flight_files(spark, source).filter(~is_header())
    missing_df = count_missing(source_df, raw.select(*source_df.columns))
    missing_count = F.col("missing")
    reports = [
        missing_df.select(
            F.inline(
                F.array(
                    make_struct(
                        rule_name="keep_all_rows",
                        violations=missing_count,
                        passed=missing_count == 0,
                    )
                )
            )
        ),
        count_violations(raw, row_rules),
        count_violations(summary, {"valid_count": F.col("carriers") > 0}),
    ]
    return reduce(DataFrame.unionByName, reports)


def build_admission_report(records: DataFrame) -> DataFrame:
    """Count total records, violations of each admission rule, and admitted records per source file."""
    rules = admission_rules()
    return records.groupBy("source_file").agg(
        F.count("*").alias("records"),
        *(
            F.count_if(~is_true(rule)).alias(f"failing_{name}")
            for name, rule in rules.items()
        ),
        F.count_if(all_of(rules.values())).alias("admitted"),
    )


def enforce_quality(spark: SparkSession, source: str, database: str) -> None:
    """Raise an error listing the violated rules if the loaded tables fail any expectation."""
    enforce_report(
        build_quality_report(spark, source, database),
        "rule_name",
        "Violated flight expectations",
    )


def validate_load(spark: SparkSession, source: str, test_database: str) -> DataFrame:
    """Drop and reload the raw table, then reconcile it against a second read of the source files.

    The second read uses independent file discovery, so it detects files that the load skipped.
    """
    create_database(spark, test_database)
    drop_table(spark, test_database, RAW_TABLE)
    actual = append_flights(spark, source, test_database)
    expected = parse_flight_lines(read_lines_directly(spark, source)).filter(
        F.col("arr_time") != ARR_TIME_HEADER
    )
    return compare_loads(expected, actual)


def assert_load_valid(spark: SparkSession, source: str, test_database: str) -> None:
    """Run :func:`validate_load` and raise an error on any mismatch."""
    enforce_report(
        validate_load(spark, source, test_database),
        "metric",
        "The table differs from the files in",
    )


def compare_loads(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two flight tables by their counts of rows, null departure times and distinct departure times."""

    def compute_metrics(flights: DataFrame, value_col: str) -> DataFrame:
        metrics = {
            "rows": F.count("*"),
            "null_dep_times": F.count_if(F.isnull("dep_time")),
            "distinct_dep_times": F.count_distinct("dep_time"),
        }
        return aggregate_to_rows(
            flights,
            (
                make_struct(metric=name, **{value_col: expr})
                for name, expr in metrics.items()
            ),
        )

    comparison = compute_metrics(expected, "expected").join(
        compute_metrics(actual, "actual"), "metric"
    )
    return comparison.withColumn("passed", F.col("expected") == F.col("actual"))
