"""Tests that writes preserve a table's partitioning, bucketing, format, comments and properties."""

from pathlib import Path

import pytest

from lakewright.flights import loads
from lakewright.sources import tables
from lakewright.sources.layouts import (
    Layout,
    LayoutError,
    TableMetadata,
    describe_table,
)
from lakewright.streaming.sinks import stream_append
from lakewright.streaming.sources import stream_csv
from tests.support import assert_rows, make_df, get_physical_plan, settings, write_tree

SCHEMA = "id bigint, `a b` string, part string"
OLD_ROWS = [(1, "x", "gone"), (2, "y", "stays")]
NEW_ROWS = [(3, "x", "stays"), (4, "y", "a b/%=é"), (5, "z", None), (5, "z", None)]


@pytest.fixture(params=["managed", "external"])
def laid_out(spark, database, tmp_path, request) -> str:
    """Create table ``t`` with every layout and metadata setting, load ``OLD_ROWS`` and return its qualified name."""
    location_clause = f"LOCATION '{tmp_path}/t'" if request.param == "external" else ""
    spark.sql(rf"""
        CREATE TABLE {database}.t (id bigint COMMENT 'the key', `a b` string COMMENT 'a letter', part string)
        USING orc OPTIONS (compression 'zlib') PARTITIONED BY (part) CLUSTERED BY (id) SORTED BY (`a b`) INTO 3 BUCKETS
        {location_clause} COMMENT 'the team\'s table' TBLPROPERTIES ('steward' = 'a, b=\' ? :c', 'destination' = 'anywhere')
    """)
    assert_rows(
        tables.append_table(make_df(spark, SCHEMA, OLD_ROWS), database, "t"), OLD_ROWS
    )
    return f"{database}.t"


def test_overwrite_preserves_layout_and_metadata(
    spark, database, laid_out, no_broadcast
):
    before = describe_table(spark, laid_out)
    table_df = tables.overwrite_table(make_df(spark, SCHEMA, NEW_ROWS), database, "t")
    assert_rows(table_df, NEW_ROWS)
    assert describe_table(spark, laid_out) == before
    assert before[0] == Layout(
        "orc", ("part",), 3, ("id",), ("a b",), {"compression": "zlib"}
    )
    assert spark.sql(f"SHOW PARTITIONS {laid_out}").count() == 3
    assert "Exchange" not in get_physical_plan(
        table_df.join(spark.table(laid_out), "id")
    )
    assert_rows(table_df.filter("id = 4 AND part = 'a b/%=é'"), NEW_ROWS[1:2])


def test_overwrite_without_partition_column_requires_new_layout(
    spark, database, laid_out
):
    with pytest.raises(LayoutError, match="part, a b"):
        tables.overwrite_table(spark.range(1), database, "t")
    assert_rows(spark.table(laid_out), OLD_ROWS)
    assert_rows(tables.overwrite_table(spark.range(1), database, "t", Layout()), [(0,)])
    layout, metadata = describe_table(spark, laid_out)
    assert (layout, metadata.column_comments) == (Layout(), {"id": "the key"})


@pytest.mark.parametrize("is_complete", [False, True])
def test_crash_recovery_swaps_in_staging_table_only_if_complete(
    spark, database, laid_out, monkeypatch, is_complete
):
    def simulate_crash(*args, original_put_on=TableMetadata.put_on):
        if is_complete:
            original_put_on(*args)
        raise SystemExit

    before = describe_table(spark, laid_out)
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(TableMetadata, "put_on", simulate_crash)
        tables.overwrite_table(make_df(spark, SCHEMA, NEW_ROWS), database, "t")
    table_df = tables.append_evolving(
        make_df(spark, SCHEMA, OLD_ROWS[:1]), database, "t"
    )
    assert_rows(table_df, (NEW_ROWS if is_complete else OLD_ROWS) + OLD_ROWS[:1])
    assert describe_table(spark, laid_out) == before


@pytest.mark.parametrize("folder", ["hourly", "day=1 %3D.v2"])
def test_external_table_overwrite_supports_any_directory_name(
    spark, database, tmp_path, folder
):
    spark.range(1).write.parquet(location := f"{tmp_path}/{folder}")
    tables.register_files(spark, database, "t", location, "id bigint")
    assert_rows(tables.overwrite_table(spark.range(5, 6), database, "t"), [(5,)])
    assert_rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(5,)])
    assert_rows(spark.read.parquet(location), [(5,)])


def test_redacted_table_property_is_logged_as_dropped(spark, database, caplog):
    spark.sql(
        f"CREATE TABLE {database}.t (id bigint) USING parquet TBLPROPERTIES (guide_url = 'x', steward = 'y')"
    )
    tables.overwrite_table(spark.range(1), database, "t")
    assert "guide_url" in caplog.text and describe_table(spark, f"{database}.t")[
        1
    ].properties == {"steward": "y"}


def test_only_skewed_partition_is_split_into_multiple_files(spark, database):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "sha1(string(id)) AS text", "least(id % 2000, 2) AS part"
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
        "spark.sql.shuffle.partitions": "50",
    }
    with settings(spark, small_partition_conf):
        table_df = tables.append_table(
            skewed_df, database, "t", Layout(partition_by=["part"])
        )
    partition_dirs = [Path(file).parent.name for file in table_df.inputFiles()]
    assert (
        partition_dirs.count("part=0")
        == partition_dirs.count("part=1")
        == 1
        < partition_dirs.count("part=2")
    )


def test_stream_append_supports_partitioning_but_rejects_bucketing(
    spark, database, tmp_path
):
    def run_stream(table_name: str, layout: Layout | None = None, **files: str) -> None:
        stream_df = stream_csv(
            spark,
            write_tree(tmp_path / "in", files),
            "n int, part int",
            f"{tmp_path}/ledger",
        )
        stream_append(
            stream_df.drop("source_file"),
            database,
            table_name,
            f"{tmp_path}/{table_name}",
            layout,
        )

    tables.create_table(spark, database, "t", "n int, part int", ["part"])
    run_stream("t", first="1,1\n2,2\n")
    run_stream("t", second="3,2\n")
    table_df = tables.scan_table(spark, database, "t")
    assert_rows(table_df, [(1, 1), (2, 2), (3, 2)])
    assert {Path(file).parent.name for file in table_df.inputFiles()} == {
        "part=1",
        "part=2",
    }
    with pytest.raises(LayoutError, match="buckets"):
        run_stream("bucketed", Layout(buckets=2, bucket_by=["n"]))


def test_flight_loads_preserve_raw_table_year_partitioning(spark, database, tmp_path):
    landing_dir = write_tree(
        tmp_path, {"a.csv": "2024,1,1,1,900,900,1000\n2025,1,1,3,900,900,1000\n"}
    )
    loads.append_flights(spark, landing_dir, database)
    tables.change_layout(
        spark, database, loads.RAW_TABLE, Layout(partition_by=["flight_year"])
    )
    assert loads.append_flights(spark, landing_dir, database).count() == 4
    summary_df = loads.rebuild_summary(spark, landing_dir, database)
    assert_rows(summary_df.select("flight_year", "flights"), [(2024, 1), (2025, 1)])
    partitions_df = spark.sql(f"SHOW PARTITIONS {database}.{loads.RAW_TABLE}")
    assert_rows(partitions_df, [("flight_year=2024",), ("flight_year=2025",)])
