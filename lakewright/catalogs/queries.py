"""Predefined audit queries over the ``catalog_tables`` and ``catalog_settings`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.catalogs import endpoints, federation, integrations, successors
from lakewright.datasets import load
from lakewright.notebooks.inputs import load_mappings, load_notebooks
from lakewright.notebooks.references import build_draft_mapping
from lakewright.plans.workspace import new_temp_path


def _load_inventory(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "catalog_tables"), load(
        spark, data_dir, "catalog_settings"
    )


def federation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status of each federated catalog and write its failed tables to the shared directory."""
    return federation.audit_federation(
        *_load_inventory(spark, data_dir), new_temp_path(spark, "failed-tables")
    )


def federation_failed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the federated tables whose metadata or data could not be read, with truncated error messages."""
    return federation.failed_tables(*_load_inventory(spark, data_dir))


def direct_read_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all reasons why a federated table cannot be read directly from storage.

    Ineligible tables must be read through the remote warehouse. ``reasons`` is empty for eligible tables.
    """
    return federation.check_direct_read_eligibility(*_load_inventory(spark, data_dir))


def storage_prefix_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether an external location covers each table metadata container on both endpoints.

    An uncovered container fails. An uncovered blob endpoint equivalent only warns, as not every table uses it.
    """
    return endpoints.check_prefix_coverage(*_load_inventory(spark, data_dir))


def endpoint_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage endpoints that each table's metadata points to.

    A table is ``affected`` if its metadata file or the data files it references are on the blob endpoint.
    """
    classified = endpoints.classify_endpoints(load(spark, data_dir, "catalog_tables"))
    return classified.select(
        "table_id",
        "container",
        "account",
        "metadata_endpoint",
        "data_endpoint",
        "affected",
    )


def endpoint_workarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a location or an account key already covers each table on the blob endpoint."""
    affected = endpoints.check_endpoint_workarounds(*_load_inventory(spark, data_dir))
    return affected.select(
        "table_id", "blob_prefix", "location_covers", "key_configured", "resolved"
    )


def integration_settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PASS, WARN or FAIL for each integration, integration property and external volume."""
    return integrations.audit_settings(load(spark, data_dir, "catalog_settings"))


def table_sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each Iceberg table is synced to the catalog and its metadata resolves."""
    return integrations.audit_table_sync(load(spark, data_dir, "catalog_tables"))


def legacy_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each legacy table's successors by storage path.

    A table is 'matched' with one successor, 'missing' with none and 'ambiguous' with several.
    """
    return successors.match_by_location(load(spark, data_dir, "catalog_tables"))


def mapping_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a successor, matched by storage path, for each legacy table name referenced in the notebooks."""
    draft_mapping = build_draft_mapping(load_notebooks(spark, data_dir))
    return successors.propose_mapping(
        draft_mapping, load(spark, data_dir, "catalog_tables")
    )


def mapping_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each hand-written mapping entry points to the same data as its legacy table.

    Run this before renaming: an incorrect entry would be applied without error and then read the wrong data.
    """
    return successors.verify_mappings(
        load_mappings(spark, data_dir), load(spark, data_dir, "catalog_tables")
    )
