"""Tests for paginated file listing and reading files in splits."""

import gzip
import random
import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakewright.plans.paging import iter_distinct_pages
from lakewright.sources import listing, splits
from tests.support import assert_rows, settings, write_tree

FILE_TREE = {
    path: "x" * len(path)
    for n in range(70)
    for path in (f"flat/{n}", f"_{n} é%/a/b", f"top {n}")
}


@pytest.mark.parametrize("page, is_remote", [(1_000, False), (40, False), (60, True)])
def test_each_file_is_listed_once_with_driver_or_executor_pagination(
    spark, tmp_path, monkeypatch, page, is_remote
):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", page)
    monkeypatch.setattr(listing, "_tasks_can_page", lambda _: not is_remote)
    entries_df, file_count = listing.list_recursive(
        spark, [write_tree(tmp_path, FILE_TREE)], F.col("kind") == "file"
    )
    assert file_count == len(FILE_TREE)
    assert_rows(
        entries_df.filter("kind = 'file'").select("path", "size"),
        [(path, len(path)) for path in FILE_TREE],
    )


def test_roots_beyond_driver_limit_are_listed_on_executors(spark, tmp_path):
    write_tree(tmp_path, FILE_TREE)
    entries_df, deferred_count = listing.list_recursive(
        spark, list(map(str, tmp_path.iterdir())), F.col("path") == ""
    )
    assert (
        deferred_count == 141 - listing.MAX_LISTINGS_PER_FOLDER
        and entries_df.filter("size > 0").count() == len(FILE_TREE)
    )


def test_task_memory_is_bounded_for_large_flat_directory(tmp_path, monkeypatch):
    def measure_peak_memory(num_files: int) -> int:
        write_tree(tmp_path, dict.fromkeys(map(str, range(num_files)), ""))
        tracemalloc.start()
        pages = listing._list_folders(
            [pa.record_batch({"root": [tmp_path.as_uri()], "path": [""]})]
        )
        assert list(map(len, pages)) == [100] * (num_files // 100)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 100)
    measure_peak_memory(100)
    assert 1.5 * measure_peak_memory(300) > measure_peak_memory(6_000)


def test_small_tree_is_listed_without_a_spark_job(spark, tmp_path):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    assert (
        listing.list_recursive(spark, [write_tree(tmp_path, {"a": "", "b/c": ""})])[1]
        == 2
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))


def test_iter_distinct_pages_yields_sorted_non_null_values(spark):
    names_df = spark.range(20).selectExpr("nullif(id % 8, 3) AS name")
    assert list(iter_distinct_pages(names_df, "name", 3)) == [[0, 1, 2], [4, 5, 6], [7]]


@pytest.mark.parametrize("split_bytes, block_bytes", [(5, 3), (40, 16), (40, 1_000)])
def test_each_line_belongs_to_one_split(
    spark, tmp_path, monkeypatch, split_bytes, block_bytes
):
    text = "".join(
        random.Random(1).choices(["a", "é😀", "long " * 20, "\n", "\r\n", "\r"], k=200)
    )
    write_tree(tmp_path, {"plain": "﻿" + text, "empty": ""})
    (tmp_path / "packed.gz").write_bytes(gzip.compress(text.encode()))
    monkeypatch.setattr(splits, "BLOCK_BYTES", block_bytes)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        lines_df = splits.read_lines(
            splits.plan_file_splits(listing.list_recursive(spark, [str(tmp_path)])[0])
        )
    assert_rows(
        lines_df,
        [
            (name, line)
            for name in ("plain", "packed.gz")
            for line in re.findall(r"[^\r\n]+", text)
        ],
    )


def test_each_row_group_belongs_to_one_split(spark, tmp_path):
    pq.write_table(
        pa.table({"N": pa.array(range(99), pa.int32()), "unread": ["x"] * 99}),
        tmp_path / "t",
        7,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        splits_df = splits.plan_file_splits(
            listing.list_recursive(spark, [str(tmp_path)])[0]
        )
    assert_rows(
        splits.read_row_groups(splits_df, "n bigint, absent string"),
        [(n, None) for n in range(99)],
    )
