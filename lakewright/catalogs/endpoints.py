"""Check whether external locations and account keys cover the storage that federated tables point to.

A storage account has a ``dfs`` and a ``blob`` endpoint. Access is usually configured for ``dfs`` only, so a
table whose metadata references ``blob`` cannot be read until a location or an account key covers that too.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match
from lakewright.functions.storage import parse_storage_fields, uri_root
from lakewright.plans.skew import many_to_many_join, skew_join
from lakewright.plans.workspace import materialize_if_large
from lakewright.sources.catalog import SYSTEM_SCHEMA

STORAGE_DOMAIN = "store.example"


def filter_settings_by_kind(settings: DataFrame, kind: str) -> DataFrame:
    """Return the catalog settings of the given kind."""
    return settings.filter(F.col("kind") == kind)


def filter_user_tables(tables: DataFrame) -> DataFrame:
    """Exclude tables in the system schema from the inventory."""
    return tables.filter(F.col("schema_name") != SYSTEM_SCHEMA)


def _filter_described_abfss_tables(tables: DataFrame) -> DataFrame:
    described = filter_user_tables(tables).filter(F.isnull("describe_error"))
    return described.filter(F.col("metadata_location").startswith("abfss://"))


def find_covering_locations(prefixes: DataFrame, settings: DataFrame) -> DataFrame:
    """Return ``(prefix, location_name)`` pairs where the prefix starts with the location's URL, or vice versa."""
    locations = _get_external_locations(
        settings, F.col("setting_name").alias("location_name")
    )
    pairs = many_to_many_join(
        _expand_candidate_roots(prefixes, locations), locations, ["root"]
    )
    return pairs.filter(_location_covers_prefix()).select("prefix", "location_name")


def find_covered_prefixes(prefixes: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the distinct prefixes that :func:`find_covering_locations` matches, using a semi join to avoid fan-out."""
    urls = _get_external_locations(settings)
    join_condition = (F.col("root") == F.col("url_root")) & _location_covers_prefix()
    matched = _expand_candidate_roots(prefixes, urls).join(
        urls.withColumnRenamed("root", "url_root"), join_condition, "semi"
    )
    return matched.select("prefix").distinct()


def _location_covers_prefix() -> Column:
    return F.col("prefix").startswith(F.col("url")) | F.col("url").startswith(
        F.col("prefix")
    )


def _get_external_locations(settings: DataFrame, *extra_cols: Column) -> DataFrame:
    urls = filter_settings_by_kind(settings, "location").select(
        F.col("setting_value").alias("url"), *extra_cols
    )
    return materialize_if_large(urls.distinct()).withColumn(
        "root", uri_root(F.col("url"))
    )


def _expand_candidate_roots(prefixes: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode each prefix into one row per ``root`` that a covering location could have.

    The prefix's own root must start with the location's root. Truncating each prefix to every distinct location
    root length therefore yields a join key, which allows an equi-join instead of a cross join.
    """
    prefix = F.col("prefix")
    root_lengths = locations.agg(F.collect_set(F.length("root"))).scalar()
    return (
        prefixes.select(prefix, root_lengths.alias("lengths"))
        .select(prefix, F.explode("lengths").alias("length"))
        .filter(F.col("length") <= F.length(uri_root(prefix)))
        .select(prefix, F.left(prefix, "length").alias("root"))
    )


def check_prefix_coverage(
    tables: DataFrame, settings: DataFrame, domain: str = STORAGE_DOMAIN
) -> DataFrame:
    """Report the locations that cover each table metadata container and its equivalent on the blob endpoint."""
    container = F.regexp_extract("metadata_location", r"\Aabfss://[^/]+/", 0)
    blob_prefix = F.replace(
        "container", F.lit(f".dfs.{domain}"), F.lit(f".blob.{domain}")
    )
    prefixes = (
        materialize_if_large(
            _filter_described_abfss_tables(tables)
            .select(container.alias("container"))
            .distinct()
        )
        .filter(F.col("container") != "")
        .withColumn("twin", F.nullif(blob_prefix, F.col("container")))
        .withColumn("prefix", F.explode(F.array_compact(F.array("container", "twin"))))
    )
    location_names = F.sort_array(F.collect_set("location_name")).alias("names")
    covered = (
        find_covering_locations(prefixes, settings)
        .groupBy("prefix")
        .agg(location_names)
    )

    def get_location_names(prefix_col: str) -> Column:
        return F.max(F.when(F.col("prefix") == F.col(prefix_col), F.col("names")))

    has_blob_prefix = F.isnotnull("twin")
    return (
        prefixes.join(covered, "prefix", "left")
        .groupBy("container", "twin")
        .agg(
            get_location_names("container").alias("own"),
            get_location_names("twin").alias("twins"),
        )
        .select(
            F.col("container").alias("prefix"),
            F.coalesce("own", F.array()).alias("location_names"),
            F.when(F.isnull("own"), "FAIL").otherwise("PASS").alias("status"),
            F.col("twin").alias("blob_prefix"),
            F.when(has_blob_prefix, F.coalesce("twins", F.array())).alias(
                "blob_location_names"
            ),
            F.when(F.isnotnull("twins"), "PASS")
            .when(has_blob_prefix, "WARN")
            .alias("blob_status"),
        )
    )


def classify_endpoints(tables: DataFrame, domain: str = STORAGE_DOMAIN) -> DataFrame:
    """Add the metadata endpoint, data endpoint and ``affected`` flag to each successfully described abfss table."""
    location = F.col("metadata_location")
    metadata_text = F.col("metadata_text")
    uses_blob, uses_dfs = (
        metadata_text.rlike(rf"@[^.]+\.{endpoint}\.{re.escape(domain)}")
        for endpoint in ("blob", "dfs")
    )
    data_endpoint = first_match(
        [
            (metadata_text.isNull(), "unreadable"),
            (uses_blob, F.when(uses_dfs, "mixed").otherwise("blob")),
            (uses_dfs, "dfs"),
        ],
        "relative",
    )
    return (
        _filter_described_abfss_tables(tables)
        .withColumns(
            {**parse_storage_fields(location, domain), "data_endpoint": data_endpoint}
        )
        .withColumnRenamed("endpoint", "metadata_endpoint")
        .withColumn(
            "affected",
            location.contains(f".blob.{domain}")
            | (metadata_text.isNotNull() & uses_blob),
        )
    )


def check_endpoint_workarounds(
    tables: DataFrame, settings: DataFrame, domain: str = STORAGE_DOMAIN
) -> DataFrame:
    """Return the affected tables, flagging whether a location or an account key covers their blob endpoint."""
    blob_prefix = F.concat(
        F.lit("abfss://"), "container", F.lit("@"), "account", F.lit(f".blob.{domain}/")
    )
    classified = classify_endpoints(tables, domain).drop("metadata_text")
    affected = materialize_if_large(classified.filter("affected")).withColumn(
        "prefix", blob_prefix
    )

    prefixes = affected.select("prefix", "account").distinct()
    covered = find_covered_prefixes(prefixes, settings).withColumn(
        "location_covers", F.lit(True)
    )
    accounts_with_keys = filter_settings_by_kind(settings, "keyed_account").select(
        F.col("setting_name").alias("account"), F.lit(True).alias("key_configured")
    )
    workarounds = skew_join(
        prefixes, accounts_with_keys.distinct(), ["account"], "left", split_by="prefix"
    )
    workarounds = workarounds.drop("account").join(covered, "prefix", "left")
    return (
        skew_join(affected, workarounds, ["prefix"], "left", split_by="table_id")
        .fillna(False, ["location_covers", "key_configured"])
        .withColumn("resolved", F.col("location_covers") | F.col("key_configured"))
        .withColumnRenamed("prefix", "blob_prefix")
    )
