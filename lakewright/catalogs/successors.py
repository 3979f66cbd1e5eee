"""Match legacy tables to their successors by storage path, since a matching name does not imply the same data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, make_struct
from lakewright.notebooks.mapping import LEGACY_CATALOG
from lakewright.plans.skew import many_to_many_join, merge_join, skew_join
from lakewright.plans.workspace import materialize_if_large


def _qualified_table_name() -> Column:
    return F.concat_ws(".", "catalog_name", "schema_name", "table_name")


def match_by_location(
    tables: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """For each legacy table with a storage location, list the tables in other catalogs at exactly that location."""
    with_location = tables.dropna(subset="storage_location")
    is_legacy = F.col("catalog_name") == legacy_catalog
    legacy = with_location.filter(is_legacy).select(
        "table_id", _qualified_table_name().alias("old_name"), "storage_location"
    )
    # Filter to legacy locations before aggregating, to avoid collecting names for unrelated hot keys.
    legacy_locations = legacy.select("storage_location").distinct()
    successors = (
        skew_join(
            with_location.filter(~is_legacy),
            legacy_locations,
            ["storage_location"],
            "left_semi",
            split_by="table_id",
        )
        .groupBy("storage_location")
        .agg(F.sort_array(F.collect_set(_qualified_table_name())).alias("new_names"))
    )
    match_count = F.col("match_count")
    return (
        skew_join(legacy, successors, ["storage_location"], "left", split_by="table_id")
        .select(
            "table_id",
            "old_name",
            F.coalesce("new_names", F.array()).alias("new_names"),
        )
        .withColumn("match_count", F.size("new_names").cast("bigint"))
        .withColumn(
            "status",
            first_match(
                [(match_count == 0, "missing"), (match_count == 1, "matched")],
                "ambiguous",
            ),
        )
    )


def propose_mapping(
    old_names: DataFrame, tables: DataFrame, legacy_catalog: str = LEGACY_CATALOG
) -> DataFrame:
    """Add a ``new_name``, matched by storage path, to a draft mapping of distinct lowercase ``old_name`` values.

    ``status`` is 'matched' if there is exactly one successor. Otherwise ``new_name`` is null and ``status`` is
    'ambiguous', 'missing', or 'unlisted' if the legacy table itself is not in the inventory.
    """
    is_legacy = F.col("catalog_name") == legacy_catalog
    legacy = tables.filter(is_legacy).select(
        "table_id",
        F.lower(_qualified_table_name()).alias("old_name"),
        "storage_location",
    )
    # Comparing the min and max name distinguishes one successor from several without collecting them.
    successors = (
        tables.filter(~is_legacy)
        .groupBy("storage_location")
        .agg(
            F.min(_qualified_table_name()).alias("first"),
            F.max(_qualified_table_name()).alias("last"),
        )
    )
    min_name, max_name = F.min("first"), F.max("last")
    status = first_match(
        [(min_name == max_name, "matched"), (min_name < max_name, "ambiguous")],
        "missing",
    )
    proposals = (
        skew_join(legacy, successors, ["storage_location"], "left", split_by="table_id")
        .groupBy("old_name")
        .agg(
            F.when(min_name == max_name, min_name).alias("new_name"),
            status.alias("status"),
        )
    )
    return merge_join(
        old_names.select("old_name"), proposals, "old_name", "left"
    ).fillna({"status": "unlisted"})


def verify_mappings(mapping: DataFrame, tables: DataFrame) -> DataFrame:
    """Check that both tables in each mapping entry exist and share a storage location.

    ``status`` is 'confirmed' or the failure reason. Names are matched in lowercase, and name pairs are deduplicated
    across workloads so that each is checked once.
    """
    entries = materialize_if_large(mapping.withColumn("new_key", F.lower("new_name")))
    inventory = materialize_if_large(
        tables.select(
            F.lower(_qualified_table_name()).alias("name"), "storage_location"
        ).distinct()
    )

    key_cols = ["old_name", "new_key"]
    name_structs = F.array(
        make_struct(name=F.col("old_name"), is_old=True),
        make_struct(name=F.col("new_key"), is_old=False),
    )
    names = (
        entries.select(*key_cols).distinct().select(*key_cols, F.inline(name_structs))
    )
    locations = (
        many_to_many_join(names, inventory, ["name"])
        .groupBy(*key_cols, "storage_location")
        .agg(
            F.bool_or("is_old").alias("has_old"),
            F.bool_or(~F.col("is_old")).alias("has_new"),
        )
    )
    is_shared_location = (
        F.col("has_old") & F.col("has_new") & F.isnotnull("storage_location")
    )
    failure_conditions = [
        (~F.bool_or("has_old"), "old_missing"),
        (~F.bool_or("has_new"), "new_missing"),
        (~F.bool_or(is_shared_location), "unconfirmed"),
    ]
    statuses = locations.groupBy(*key_cols).agg(
        first_match(failure_conditions, "confirmed").alias("status")
    )
    verified = skew_join(
        entries, statuses, key_cols, "left", split_by="workload_id"
    ).fillna({"status": "old_missing"})
    return verified.select("workload_id", "old_name", "new_name", "status")
