"""Audit the remote warehouse's side of a federation: its settings and the sync state of its tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, make_struct

# Required settings for a catalog integration.
REST_CATALOG_TYPE = "ICEBERG_REST"
REST_CATALOG_PATH = "unity-catalog/iceberg-rest"


class SettingRule(NamedTuple):
    """A rule that assigns ``status`` and ``reason`` to settings of the given ``kind`` that match ``condition``."""

    kind: str
    condition: Column
    status: str
    reason: str


def build_setting_rules(rest_path: str = REST_CATALOG_PATH) -> list[SettingRule]:
    """Build the default rules in order of precedence. A null value or flag never triggers a rule."""
    value = F.col("setting_value")
    is_disabled = F.col("flag") == "false"

    def build_property_rule(
        name: str, condition: Column, status: str, reason: str
    ) -> SettingRule:
        return SettingRule(
            "property", (F.col("setting_name") == name) & condition, status, reason
        )

    return [
        SettingRule(
            "integration", is_disabled, "FAIL", "The integration is switched off"
        ),
        SettingRule(
            "integration",
            value != REST_CATALOG_TYPE,
            "WARN",
            "It is not a REST catalog integration",
        ),
        build_property_rule(
            "ENABLED", value == "false", "FAIL", "The integration is switched off"
        ),
        build_property_rule(
            "CATALOG_SOURCE",
            value != REST_CATALOG_TYPE,
            "FAIL",
            "The source is not a REST catalog",
        ),
        build_property_rule(
            "REST_AUTHENTICATION",
            value.contains("BEARER"),
            "WARN",
            "A bearer token will expire",
        ),
        build_property_rule(
            "REST_CONFIG",
            ~value.contains(rest_path),
            "FAIL",
            f"The URI lacks {rest_path}",
        ),
        SettingRule(
            "volume", is_disabled, "WARN", "Nothing can be written to the volume"
        ),
    ]


def audit_settings(
    settings: DataFrame, rules: Sequence[SettingRule] | None = None
) -> DataFrame:
    """Give each setting the status and reason of the first matching rule, or PASS. Kinds without rules are omitted."""
    rules = rules or build_setting_rules()
    rule_result = first_match(
        (
            (
                (F.col("kind") == r.kind) & r.condition,
                make_struct(status=r.status, reason=r.reason),
            )
            for r in rules
        ),
        make_struct(status="PASS", reason=None),
    )
    audited = settings.filter(
        F.col("kind").isin(sorted({r.kind for r in rules}))
    ).withColumn("grade", rule_result)
    return audited.select(
        "setting_id", "catalog_name", "kind", "setting_name", "grade.*"
    )


def audit_table_sync(tables: DataFrame) -> DataFrame:
    """Check whether each Iceberg table syncs to the catalog and, independently, whether its metadata resolves."""
    refresh_status = F.col("auto_refresh_status")
    sync_failures = [
        (F.coalesce("catalog_sync_name", F.lit("")) == "", "FAIL_NO_SYNC"),
        (
            refresh_status.contains("invalid") | refresh_status.contains("error"),
            "FAIL_SYNC_ERROR",
        ),
    ]
    metadata_resolves = F.col("metadata_info").contains('"status":"success"')
    iceberg_tables = tables.filter(
        (F.lower("provider") == "iceberg")
        & (F.col("schema_name") != "INFORMATION_SCHEMA")
    )
    return iceberg_tables.select(
        "table_id",
        "catalog_name",
        "schema_name",
        "table_name",
        first_match(sync_failures, "PASS").alias("sync_status"),
        F.when(metadata_resolves, "PASS").otherwise("FAIL").alias("metadata_status"),
    )
