"""Tests for reading and writing files, directory trees, catalog tables and pandas DataFrames."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from lakewright.sources import files, landing, tables
from lakewright.sources.catalog import catalog_inventory
from lakewright.sources.local import from_local, to_local
from tests.support import assert_rows, make_df, collect_rows, settings, write_tree


def test_csv_with_explicit_schema_keeps_headers_and_malformed_lines(spark, tmp_path):
    write_tree(tmp_path, {"sub/a b+%é.csv": 'n,text\n1,"x,y",surplus\n\n2\nbad, NA \n'})
    scanned = landing.scan_csv(spark, str(tmp_path), "n int, text string")
    assert_rows(
        scanned.drop("source_file"),
        [(None, "text"), (1, "x,y"), (2, None), (None, " NA ")],
    )
    assert_rows(scanned.select("source_file").distinct(), [("a b+%é.csv",)])


def test_csv_quotes_are_literal_unless_they_enclose_the_field(spark):
    # The malformed lines are synthetic.
    cases = {
        '"a ""b"", c",""': ('a "b", c', None),
        '"open,b': ('"open', "b"),
        'a"b,"': ('a"b', '"'),
        '"' + "x," * 50_000 + '",b' + ',""' * 300_000: ("x," * 50_000, "b"),
    }
    lines = make_df(
        spark, "source_file string, csv_line string", [(None, line) for line in cases]
    )
    assert collect_rows(
        landing.parse_csv_lines(lines, "a string, b string"), "a", "b"
    ) == list(cases.values())


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_reads_each_data_file_once_with_source_name_and_skips_markers(
    spark, tmp_path, pattern
):
    data_files = [
        "a.csv",
        "_b.csv",
        ".c é%+.csv",
        "_d=1.csv",
        "_e/a.csv",
        "s/.f/_b.csv",
        "_metadata2/g.csv",
        "_metadata.csv",
    ]
    marker_files = [
        "_SUCCESS",
        "_temporary/0/part.csv",
        "sub/.h.csv.crc",
        ".1f.tmp",
        "i.csv._COPYING_",
    ]
    root = (
        write_tree(
            tmp_path, {f"delivery/{path}": path for path in data_files + marker_files}
        )
        + pattern
    )
    expected = [(path, path.rpartition("/")[2]) for path in data_files]
    assert_rows(landing.scan_csv(spark, root, "path string"), expected)
    assert_rows(
        landing.read_lines_directly(spark, root).select("csv_line", "source_file"),
        expected,
    )
    assert collect_rows(
        landing.scan_csv(spark, f"{tmp_path}/delivery/_b.csv", "path string")
    ) == [("_b.csv", "_b.csv")]


@pytest.mark.parametrize("name, is_copied", [("a é%+.csv", False), ("_a.csv", True)])
def test_direct_read_splits_large_file_across_partitions(
    spark, tmp_path, name, is_copied
):
    lines = [f"line {number}" for number in range(4_000)]
    root = write_tree(tmp_path / "in é+", {name: "\n".join(lines)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = landing.read_lines_directly(spark, root)
        rows = collect_rows(
            lines_df.selectExpr("source_file", "csv_line", "spark_partition_id()")
        )
    assert sorted(row[:2] for row in rows) == [(name, line) for line in sorted(lines)]
    assert len({partition_id for *_, partition_id in rows}) > 5
    assert [landing.COPY_DIR_PREFIX in file for file in lines_df.inputFiles()] == [
        is_copied
    ]


def test_csv_round_trip_with_inferred_types(spark, tmp_path):
    values = [(' a,"b" \\', "007", date(2025, 1, 2), 3), ("é\nü", "1", None, None)]
    files.write_csv(
        make_df(spark, "text string, code string, day date, n int", values),
        f"{tmp_path}/out",
    )
    assert_rows(
        landing.scan_csv_inferred(spark, f"{tmp_path}/out", ["code"], multiline=True),
        values,
    )


def test_json_round_trip_and_multiline_read(spark, tmp_path):
    values = [(1, ["a", None]), (None, None)]
    assert_rows(
        files.store_json(
            make_df(spark, "n int, items array<string>", values), f"{tmp_path}/out"
        ),
        values,
    )
    write_tree(tmp_path, {"array.json": '[\n{"n": 1},\n{"n": 2}\n]'})
    assert_rows(
        files.scan_json(spark, f"{tmp_path}/array.json", "n int", multiline=True),
        [(1,), (2,)],
    )


def test_reading_malformed_json_raises(spark, tmp_path):
    # The truncated record is synthetic.
    write_tree(tmp_path, {"cut.json": '{"n": 1}\n{"n": '})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.scan_json(spark, str(tmp_path), "n int").collect()


@pytest.mark.parametrize(
    "write", [files.write_json, files.write_csv, files.store_parquet]
)
def test_writers_fail_if_path_exists(spark, tmp_path, write):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark.range(1), str(tmp_path))


def test_append_overwrite_and_drop(spark, database):
    tables.append_table(spark.range(2), database, "t")
    assert_rows(tables.append_table(spark.range(1), database, "t"), [(0,), (0,), (1,)])
    replaced = tables.overwrite_table(
        make_df(spark, "name string", [("x",)]), f"spark_catalog.{database}", "t"
    )
    assert_rows(replaced, [("x",)])
    assert [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ] == ["t"]
    tables.drop_table(spark, database, "t")
    assert not tables.table_exists(spark, database, "t")


def test_failed_overwrite_preserves_existing_table(spark, database):
    tables.overwrite_table(spark.range(2), database, "t")
    with pytest.raises(Exception, match="made-up crash"):
        tables.overwrite_table(
            spark.range(9).where("assert_true(id < 5, 'made-up crash') IS NULL"),
            database,
            "t",
        )
    assert_rows(tables.scan_table(spark, database, "t"), [(0,), (1,)])
    assert [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ] == ["t"]


def test_overwrite_preserves_external_table_type_and_location(
    spark, database, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/kept here")
    tables.register_files(spark, database, "t", f"{tmp_path}/kept here", "id bigint")
    doubled = tables.scan_table(spark, database, "t").selectExpr("id * 2 AS twice")
    assert_rows(tables.overwrite_table(doubled, database, "t"), [(0,), (2,), (4,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/kept here"), [(0,), (2,), (4,)])
    remaining_tables = [
        (table.name, table.tableType)
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    assert remaining_tables == [("t", "EXTERNAL")]


@pytest.mark.parametrize(
    "failing_rename",
    [0, 1, 2],
    ids=["writing", "moving the old files", "moving the new files"],
)
def test_failed_overwrite_preserves_external_table(
    spark, database, tmp_path, monkeypatch, failing_rename
):
    def flaky_rename(*args, call_counter=iter(range(1, 9)), original=tables.rename):
        if next(call_counter) == failing_rename:
            raise OSError("made-up crash")
        original(*args)

    spark.range(3).write.parquet(location := f"{tmp_path}/table")
    tables.register_files(spark, database, "t", location, "id bigint")
    monkeypatch.setattr(tables, "rename", flaky_rename)
    new_rows = spark.range(5, 9).where(
        f"assert_true(id < 8 OR {failing_rename} > 0, 'made-up crash') IS NULL"
    )
    with pytest.raises(Exception, match="made-up crash"):
        tables.overwrite_table(new_rows, database, "t")
    for df in tables.scan_table(spark, database, "t"), spark.read.parquet(location):
        assert_rows(df, [(0,), (1,), (2,)])
    assert tables.append_table(spark.range(1), database, "t").count() == 4


@pytest.mark.parametrize("step", ["rename", "drop_table"])
def test_next_write_completes_interrupted_commit_and_retains_old_files(
    spark, database, tmp_path, monkeypatch, step
):
    def run_step_and_exit(*args, original=getattr(tables, step)):
        original(*args)
        raise SystemExit

    spark.range(3).write.parquet(location := f"{tmp_path}/table")
    old_files = {path.name for path in Path(location).iterdir()}
    tables.register_files(spark, database, "t", location, "id bigint")
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(tables, step, run_step_and_exit)
        tables.overwrite_table(spark.range(5, 7), database, "t")
    tables.append_table(spark.range(9, 10), database, "t")
    assert_rows(spark.read.parquet(location), [(5,), (6,), (9,)])
    assert {path.name for path in tmp_path.glob("_table.replaced-*/*")} == old_files


def test_next_write_completes_interrupted_table_swap(spark, database, monkeypatch):
    def drop_and_crash(*args, original=tables.drop_table):
        original(*args)
        raise InterruptedError

    tables.overwrite_table(spark.range(1), database, "t")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(tables, "drop_table", drop_and_crash)
        tables.overwrite_table(spark.range(5, 7), database, "t")
    assert_rows(
        tables.append_table(spark.range(9, 10), database, "t"), [(5,), (6,), (9,)]
    )


def test_table_name_is_escaped_against_sql_injection(spark, database):
    tables.append_table(spark.range(1), database, "t")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        tables.scan_table(spark, database, "t` --")


def test_scan_table_reads_temp_view_without_database(spark):
    spark.range(2).createOrReplaceTempView("two_rows")
    assert tables.scan_table(spark, None, "two_rows").count() == 2


def test_sample_table_is_created_only_once(spark, database):
    initial_rows = collect_rows(
        tables.create_sample_table(spark.range(50), database, "copy", rows=10)
    )
    assert len(set(initial_rows)) == 10
    assert_rows(
        tables.create_sample_table(spark.range(100, 200), database, "copy"),
        initial_rows,
    )


def test_schema_evolution_adds_columns_and_fills_missing_values_with_null(
    spark, database
):
    tables.append_evolving(
        make_df(spark, "a int, b string", [(1, "old")]), database, "t"
    )
    table = tables.append_evolving(
        make_df(spark, "`c d` string, A int", [("new", 2)]), database, "t"
    )
    assert table.columns == ["a", "b", "c d"]
    assert_rows(table, [(1, "old", None), (2, None, "new")])


def test_insert_with_cast_raises_or_writes_null_on_overflow(spark, database):
    tables.create_table(spark, database, "t", "name string, n smallint")
    source_df = make_df(
        spark, "x string, y bigint", [("fits", 32767), ("overflows", 32768)]
    )
    with pytest.raises(Exception, match="Cannot convert n to smallint: 32768"):
        tables.insert_with_cast(source_df, database, "t", "strict")
    table = tables.insert_with_cast(source_df, database, "t", "try")
    assert table.dtypes == [("name", "string"), ("n", "smallint")]
    assert_rows(table, [("fits", 32767), ("overflows", None)])


def test_replace_partitions_overwrites_only_partitions_in_input(spark, database):
    tables.create_table(spark, database, "t", "n int, part int", partition_by=["part"])
    for values in ([(1, 1), (2, 2)], [(3, 2), (4, 3)]):
        tables.replace_partitions(
            make_df(spark, "n int, part int", values), database, "t", ["part"]
        )
    assert_rows(tables.scan_table(spark, database, "t"), [(1, 1), (3, 2), (4, 3)])


def test_inventory_records_read_errors_and_continues(spark, database, tmp_path):
    # The table's only file is deliberately invalid Parquet.
    tables.register_files(
        spark,
        database,
        "damaged",
        write_tree(tmp_path, {"part": "not Parquet"}),
        "id bigint",
    )
    tables.append_table(spark.range(9), database, "large")
    tables.append_table(spark.range(2), database, "small", fmt="json")
    inventory = catalog_inventory(spark, schemas=database).selectExpr(
        "table_name",
        "provider",
        "storage_location IS NOT NULL",
        "read_error IS NULL",
        "rows_read",
    )
    expected = [
        ("damaged", "parquet", True, False, None),
        ("large", "parquet", True, True, 5),
    ]
    assert_rows(inventory, [*expected, ("small", "json", True, True, 2)])


def test_inventory_job_count_does_not_grow_with_file_table_count(
    spark, database, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/some rows")

    def count_inventory_jobs(num_tables: int) -> int:
        while (
            num_existing := spark.sql(f"SHOW TABLES IN {database} LIKE 'n*'").count()
        ) < num_tables:
            tables.register_files(
                spark,
                database,
                f"n{num_existing}",
                f"{tmp_path}/some rows",
                "id bigint",
            )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{database}-{num_tables}"
        )
        inventory = catalog_inventory(spark, schemas=database)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert collect_rows(inventory, "rows_read") == [(3,)] * num_tables
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_inventory_jobs(2) == count_inventory_jobs(12)


def test_pandas_conversion_preserves_nulls_and_enforces_row_limit(spark):
    values = [(2**60 + 1, None), (None, 0.5)]
    pandas_df = to_local(make_df(spark, "n bigint, x double", values))
    assert isinstance(pandas_df, pd.DataFrame)
    assert collect_rows(from_local(spark, pandas_df)) == values
    with pytest.raises(ValueError, match="more than 3 rows"):
        to_local(spark.range(4), max_rows=3)
