"""Audits of federated catalogs, that is, those with a connection to a remote warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.catalogs.endpoints import (
    STORAGE_DOMAIN,
    check_endpoint_workarounds,
    filter_settings_by_kind,
    filter_user_tables,
)
from lakewright.functions.logic import any_of, is_true
from lakewright.functions.storage import (
    ancestors,
    is_under_path,
    get_option_value,
    strip_trailing_slashes,
)
from lakewright.plans.skew import merge_join, skew_join
from lakewright.plans.workspace import materialize_if_large
from lakewright.sources.files import write_json

# URI schemes that support direct reads, and path characters that prevent them.
SUPPORTED_SCHEMES = ("s3", "s3a", "s3n", "abfs", "abfss", "gs", "r2", "wasb", "wasbs")
UNSUPPORTED_CHARACTERS = " #[]"

MAX_ERROR_LENGTH = 200


def filter_federated_tables(tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the tables in federated catalogs, excluding the system schema."""
    catalogs = materialize_if_large(
        filter_settings_by_kind(settings, "connection")
        .select("catalog_name")
        .distinct()
    )
    return skew_join(
        filter_user_tables(tables),
        catalogs,
        ["catalog_name"],
        "left_semi",
        split_by="table_id",
    )


def failed_tables(tables: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the federated tables whose metadata or data could not be read, with truncated error messages."""
    failed = tables.filter(F.isnotnull("describe_error") | F.isnotnull("read_error"))
    errors = (
        F.substring(error_col, 1, MAX_ERROR_LENGTH).alias(error_col)
        for error_col in ("describe_error", "read_error")
    )
    return filter_federated_tables(failed, settings).select(
        "table_id", "catalog_name", "schema_name", "table_name", *errors
    )


def build_audit_summary(
    tables: DataFrame, settings: DataFrame, domain: str = STORAGE_DOMAIN
) -> DataFrame:
    """Summarize each federated catalog: host, schema and table counts, readability and blob endpoint issues.

    A catalog passes if it has at least one table and all its tables are readable, regardless of their endpoints.
    """
    hosts = (
        filter_settings_by_kind(settings, "connection")
        .groupBy("catalog_name")
        .agg(
            get_option_value(F.min_by("setting_value", "setting_id"), "host").alias(
                "host"
            )
        )
    )
    table_stats = (
        filter_user_tables(tables)
        .groupBy("catalog_name")
        .agg(
            F.count_distinct("schema_name").alias("schema_count"),
            F.count("*").alias("table_count"),
            F.count_if(F.isnull("describe_error")).alias("metadata_readable"),
            F.count_if(F.isnull("read_error")).alias("data_readable"),
        )
    )
    endpoint_stats = (
        check_endpoint_workarounds(tables, settings, domain)
        .groupBy("catalog_name")
        .agg(
            F.count("*").alias("affected"),
            F.count_if(~F.col("resolved")).alias("unresolved"),
            F.count("read_error").alias("affected_read_failures"),
        )
    )
    all_readable = F.least("metadata_readable", "data_readable") == F.col("table_count")
    return (
        hosts.join(table_stats, "catalog_name", "left")
        .join(endpoint_stats, "catalog_name", "left")
        .fillna(0)
        .withColumn("passed", (F.col("table_count") > 0) & all_readable)
    )


def audit_federation(
    tables: DataFrame,
    settings: DataFrame,
    output_path: str,
    domain: str = STORAGE_DOMAIN,
) -> DataFrame:
    """Write the failed tables as JSON to the new directory ``output_path`` and return the audit summary."""
    write_json(failed_tables(tables, settings), output_path)
    return build_audit_summary(tables, settings, domain)


def check_direct_read_eligibility(
    tables: DataFrame,
    settings: DataFrame,
    domain: str = STORAGE_DOMAIN,
    unsupported_chars: str = UNSUPPORTED_CHARACTERS,
) -> DataFrame:
    """Check whether each federated table can be read directly from storage, listing failed checks in ``reasons``."""
    location = F.col("storage_location")
    metadata_location = F.col("metadata_location")
    authorized_paths = filter_settings_by_kind(settings, "authorized_path").select(
        "catalog_name", strip_trailing_slashes(F.col("setting_value")).alias("base")
    )
    federated = materialize_if_large(
        filter_federated_tables(tables, settings).select(
            "table_id", "catalog_name", "provider", location, metadata_location
        )
    )
    ancestor_paths = federated.select(
        "table_id", "catalog_name", F.explode(ancestors(location)).alias("base")
    )
    matched_paths = skew_join(
        ancestor_paths,
        authorized_paths.distinct(),
        ["catalog_name", "base"],
        "left_semi",
        split_by="table_id",
    )
    authorized_tables = matched_paths.select(
        "table_id", F.lit(True).alias("authorized")
    ).distinct()

    failure_conditions = {
        "not_iceberg": ~is_true(F.lower("provider") == "iceberg"),
        "bad_characters": any_of(
            location.contains(character) for character in unsupported_chars
        ),
        "metadata_outside": ~is_true(is_under_path(metadata_location, location)),
        "unsupported_scheme": ~is_true(
            location.rlike(rf"\A({'|'.join(SUPPORTED_SCHEMES)})://")
        ),
        "not_authorized": F.isnull("authorized"),
        "blob_endpoint": metadata_location.contains(f".blob.{domain}"),
    }
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
    )
    return (
        merge_join(federated, authorized_tables, "table_id", "left")
        .select("table_id", reasons.alias("reasons"))
        .withColumn("eligible", F.size("reasons") == 0)
    )
