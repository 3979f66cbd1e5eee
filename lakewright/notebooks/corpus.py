"""Read directory trees of source files into notebook DataFrames, and write them back out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.plans.parallelism import repartition_if_small
from lakewright.plans.skew import merge_join, skew_join
from lakewright.plans.workspace import materialize_if_large
from lakewright.sources.trees import contained_path, scan_text_corpus, write_text_tree


def read_sources(
    spark: SparkSession, roots: Sequence[str], workload_id: int = 0
) -> DataFrame:
    """Read the source files under ``roots`` as the notebooks of one workload. Notebook IDs are hashes of the paths."""
    return scan_text_corpus(spark, roots).select(
        F.xxhash64("root", "path").alias("notebook_id"),
        F.lit(workload_id).cast("bigint").alias("workload_id"),
        F.col("path").alias("file_path"),
        F.col("text").alias("source_text"),
        F.col("error").alias("read_error"),
    )


def read_numbered_sources(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read source files from exports with the directory layout ``<notebook id>/<file path>``."""
    notebook_id = F.substring_index("path", "/", 1)
    return scan_text_corpus(spark, roots).select(
        notebook_id.try_cast("bigint").alias("notebook_id"),
        F.substr("path", F.length(notebook_id) + 2).alias("file_path"),
        F.col("text").alias("source_text"),
    )


def read_source_pairs(
    spark: SparkSession, original_root: str, migrated_root: str
) -> DataFrame:
    """Read the originals with :func:`read_sources` and left join ``migrated_text`` from ``migrated_root`` by path."""
    migrated = read_sources(spark, [migrated_root]).select(
        "file_path", F.col("source_text").alias("migrated_text")
    )
    return merge_join(
        read_sources(spark, [original_root]), migrated, "file_path", "left"
    )


def write_sources(notebooks: DataFrame, text_column: str, root: str) -> None:
    """Write each non-null text to its ``file_path`` under the new directory ``root``.

    To prevent overwrites, notebooks with the same path are written to ``<parent>/<notebook id>/<file name>``.
    """
    files = notebooks.select(
        "notebook_id",
        contained_path("file_path").alias("path"),
        F.col(text_column).alias("text"),
    )
    duplicate_paths = materialize_if_large(
        files.groupBy("path").count().filter(F.col("count") > 1)
    )
    files_with_text = repartition_if_small(files.dropna(subset="text"), "notebook_id")
    files_with_counts = skew_join(
        files_with_text,
        duplicate_paths,
        ["path"],
        "left",
        split_by="notebook_id",
        key_source=lambda: files,
    )
    path_with_id = F.regexp_replace(
        "path", F.lit(r"[^/]+\z"), F.concat("notebook_id", F.lit("/$0"))
    )
    write_text_tree(
        files_with_counts.withColumn("path", F.nvl2("count", path_with_id, "path")),
        root,
    )
