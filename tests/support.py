"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.datasets import SCHEMAS, dataset_path
from lakewright.sql import load_sql, get_sql_path


def to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a DDL string or an input table name; missing dict fields become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows; see :func:`to_arrow_table`."""
    return spark.createDataFrame(
        to_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the given tables to ``data_dir`` as Parquet; all other input tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            dataset_path(str(data_dir), name),
        )
    return str(data_dir)


def write_tree(root_dir: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at their relative paths under ``root_dir`` and return the directory path."""
    for path, text in contents_by_path.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(text.encode())
    return str(root_dir)


def read_tree(root_dir: Path) -> dict[str, str]:
    """Return the contents of all files under ``root_dir``, keyed by relative path."""
    return {
        str(path.relative_to(root_dir)): path.read_bytes().decode()
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def read_json(directory: Path) -> list[dict]:
    """Read the records from a directory of JSON Lines files, in write order."""
    return [
        json.loads(line)
        for part_file in sorted(directory.glob("*.json"))
        for line in part_file.read_bytes().splitlines()
    ]


@cache
def records(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(dataset_path(data_dir, table)).to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as tuples in row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _comparable(value: Any) -> Any:
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_comparable, df.collect()))
    expected_counts = Counter(map(_comparable, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} surplus and {len(missing)} missing rows"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(dataset_path(data_dir, table)).create_view(table)
    return connection.sql(statement).to_arrow_table()


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a query returns the same schema and rows as its reference SQL."""
    result_df = query(spark, data_dir)
    expected = run_sql(load_sql(query), data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows(result_df, expected.to_pylist())


def find_queries_with_sql(*modules: ModuleType) -> list[Callable]:
    """Return the functions defined in these modules that have a reference SQL file."""
    module_members = (
        f
        for module in modules
        for f in vars(module).values()
        if getattr(f, "__module__", "") == module.__name__
    )
    return [function for function in module_members if get_sql_path(function).exists()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
