"""Input tables and their schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.files import scan_parquet

# The 31 fields of a flight record, in file order. Fields that may contain the literal 'NA' are typed as strings.
FLIGHT_FIELDS = """
    flight_year int, flight_month int, day_of_month int, day_of_week int,
    dep_time string, crs_dep_time int, arr_time string, crs_arr_time int,
    unique_carrier string, flight_num int, tail_num string,
    actual_elapsed_time string, crs_elapsed_time int, air_time string, arr_delay string, dep_delay string,
    origin string, dest string, distance_miles string, taxi_in string, taxi_out string,
    cancelled int, cancellation_code string, diverted int,
    carrier_delay string, weather_delay string, nas_delay string, security_delay string,
    late_aircraft_delay string, is_arr_delayed string, is_dep_delayed string
"""

SCHEMAS = {
    "flights": f"source_file string, {FLIGHT_FIELDS}",
    "flight_lines": "source_file string, line_no bigint, arrived_at timestamp_ntz, csv_line string",
    "carriers": "code string, description string",
    "ridership": """
        station string, rail_line string, municipality string, fare_zone bigint,
        service_date date, service_year bigint, service_month bigint, day_of_week bigint, day_type string,
        total_boardings bigint, adult_boardings bigint, concession_boardings bigint,
        monthly_pass_boardings bigint, daypass_boardings bigint
    """,
    "raw_taps": """
        tap_id bigint, route_id string, zone_raw string, fare_text string, card_serial string,
        tap_day string, tap_time string, maybe_num string, total_taps bigint, active_vehicles bigint,
        revenue double, stops array<string>, stop_pos int,
        tap_tags array<struct<tag_name: string, tag_value: string>>
    """,
    "workloads": """
        workload_id bigint, workload_name string, source_runtime string, target_runtime string,
        default_database string, name_mapping array<struct<old_name: string, new_name: string>>,
        tables_read array<string>, tables_written array<string>,
        row_count_tol bigint, null_rate_tol double, bundle_json string
    """,
    "notebooks": """
        notebook_id bigint, workload_id bigint, file_path string, source_text string, migrated_text string,
        outputs array<struct<
            table_name: string, row_count_tol: bigint, null_rate_tol: double, with_checksum: boolean>>,
        last_run struct<result_state: string, error_text: string, first_failing_cell: int>
    """,
    "output_rows": """
        table_name string, side string,
        rider_id bigint, route_id string, tap_ts timestamp_ntz, fare_amount decimal(10,2)
    """,
    "catalog_tables": """
        table_id bigint, catalog_name string, schema_name string, table_name string, provider string,
        storage_location string, metadata_location string, metadata_text string,
        describe_error string, read_error string,
        catalog_sync_name string, auto_refresh_status string, metadata_info string
    """,
    "catalog_settings": """
        setting_id bigint, catalog_name string, kind string,
        setting_name string, setting_value string, flag string
    """,
    "usage_records": """
        record_id bigint, user_email string, workspace_id string, used_at timestamp_ntz,
        loaded_at timestamp_ntz, notebook_path string, units decimal(18,2), list_cost decimal(18,2)
    """,
    "eval_cases": """
        case_id bigint, task_id bigint, task_description string, input_names array<string>,
        prompt_template string, scenario string,
        prompt_inputs array<struct<input_name: string, input_value: string>>,
        solution_criteria array<string>, grader_reply string
    """,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return scan_parquet(spark, dataset_path(data_dir, name), SCHEMAS[name])
