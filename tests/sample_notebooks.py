"""Sample notebooks and table name mappings for tests. All code and names in them are synthetic."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.notebooks.mapping import workload_mappings
from tests.support import make_df


def make_notebook_source(*cells: str) -> str:
    """Join cells into the source text of an exported notebook."""
    return "\n# COMMAND ----------\n".join(cells) + "\n"


def make_sql_cell(*lines: str) -> str:
    """Format lines as a ``%sql`` cell of an exported notebook."""
    return "\n".join(f"# MAGIC {line}" for line in ("%sql", *lines))


def make_notebooks_df(spark: SparkSession, *notebooks: str | dict) -> DataFrame:
    """Build a DataFrame from source strings or field dicts. By default, notebooks are .py files in workload 1 with IDs from 1."""
    overrides = (
        {"source_text": notebook} if isinstance(notebook, str) else notebook
        for notebook in notebooks
    )
    rows = (
        {"notebook_id": n, "workload_id": 1, "file_path": f"{n}.py"} | fields
        for n, fields in enumerate(overrides, 1)
    )
    return make_df(spark, "notebooks", rows)


def make_harbour_mapping(
    spark: SparkSession, default_database: str = "hive_metastore.harbour"
) -> DataFrame:
    """Build the table name mapping for workload 1."""
    entries = [
        (f"hive_metastore.harbour.{table}", f"lake.port.{table}")
        for table in ("ships", "berths")
    ]
    workload = {
        "workload_id": 1,
        "default_database": default_database,
        "name_mapping": entries,
    }
    return workload_mappings(make_df(spark, "workloads", [workload]))


ANSI_SENSITIVE_NOTEBOOK = make_notebook_source(
    "# MAGIC %md\n# MAGIC Crates div pallets",
    'crates = raw.select(raw.n.cast("int"), raw.kg.cast ("double"))',
    make_sql_cell(
        "SELECT CAST(n AS INT), to_date(day),",
        "  crates div pallets, TRY_CAST(kg AS INT)",
        "-- a div b",
    ),
    make_sql_cell("INSERT INTO totals SELECT kg * '1.1'"),
    "label = Cast(code)",
)
LEGACY_NAMES_NOTEBOOK = make_notebook_source(
    'ships = spark.table("hive_metastore.harbour.ships")',
    make_sql_cell(
        "SELECT * FROM HIVE_METASTORE.Harbour.Ships JOIN hive_metastore.harbour.berths"
    ),
    make_sql_cell(
        "WITH berths AS (FROM hive_metastore.harbour.berths)",
        "FROM berths JOIN hive_metastore.old.tugs",
    ),
    'spark.sql("INSERT INTO hive_metastore.harbour.berths SELECT * FROM ships")',
)
