"""Paginated, resumable profiling of any number of catalog tables."""

from collections.abc import Iterable
from functools import partial, reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.logic import is_true
from lakewright.operators.reconcile import PROFILE_SCHEMA, profile_table
from lakewright.plans.journal import AppendOnlyLog
from lakewright.plans.paging import paginate, iter_distinct_pages
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import merge_join
from lakewright.plans.workspace import new_temp_path

NAMES_PER_PAGE = 4096
TABLES_PER_PLAN = 64


def profile_catalog_tables(
    spark: SparkSession,
    table_names: Iterable[str],
    database: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Run :func:`profile_listed_tables` on a short list of tables, all of which must exist."""
    tables_df = spark.createDataFrame(
        pa.table({"table_name": pa.array(table_names, pa.string())})
    )
    return profile_listed_tables(tables_df, database, progress, missing_ok=False)


def profile_listed_tables(
    tables_df: DataFrame,
    database: str | None = None,
    progress: str | None = None,
    missing_ok: bool = True,
    tables_per_plan: int = TABLES_PER_PLAN,
    with_checksum: bool = True,
) -> DataFrame:
    """Run :func:`~lakewright.operators.reconcile.profile_table` on each distinct ``table_name`` that exists.

    Names are resolved in ``database`` if given, so tables in two databases can share the same names. The tables may
    have different schemas. The driver holds one page of names and one query plan of ``tables_per_plan`` tables.

    Profiles are checkpointed as each plan completes. Resuming from a ``progress`` directory skips the tables already
    profiled there, even if they have changed since, so use a new directory to get fresh profiles.
    Profiles with and without a checksum are never substituted for each other.
    """
    spark = tables_df.sparkSession
    prefix = "" if database is None else f"{database}."
    schema = f"{PROFILE_SCHEMA}, prefix string, no_checksum boolean"
    checkpoint = AppendOnlyLog(
        spark, progress or new_temp_path(spark, "profiles"), schema
    )
    table_names = tables_df.select("table_name").distinct()

    def read_completed() -> DataFrame:
        matches_settings = (F.col("prefix") == prefix) & (
            is_true(F.col("no_checksum")) != with_checksum
        )
        return checkpoint.read().filter(matches_settings).drop("prefix", "no_checksum")

    def build_profile(name: str) -> list[DataFrame]:
        try:
            table = spark.table(prefix + name)
        except AnalysisException as error:
            if missing_ok and error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                return []
            raise
        metadata = {
            "table_name": F.lit(name),
            "prefix": F.lit(prefix),
            "no_checksum": F.lit(not with_checksum),
        }
        return [profile_table(table, with_checksum=with_checksum).withColumns(metadata)]

    pending = (
        table_names
        if checkpoint.is_new
        else merge_join(table_names, read_completed(), "table_name", "anti")
    )
    for page in iter_distinct_pages(pending, "table_name", NAMES_PER_PAGE):
        for batch in paginate(page, tables_per_plan):
            if profiles := sum(
                run_concurrently(
                    spark, (partial(build_profile, name) for name in batch)
                ),
                [],
            ):
                checkpoint.add(reduce(DataFrame.unionByName, profiles).coalesce(1))
    return (
        read_completed()
        if checkpoint.is_new
        else merge_join(read_completed(), table_names, "table_name", "semi")
    )
