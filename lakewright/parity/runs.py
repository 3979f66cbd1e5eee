"""Row-level comparison of two runs of the same notebooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.expectations import enforce_report
from lakewright.operators.reconcile import table_parity


def split_sides(output_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``output_rows`` into the old and new runs and drop the ``side`` column."""
    old, new = (
        output_rows.filter(F.col("side") == side).drop("side")
        for side in ("old", "new")
    )
    return old, new


def run_parity(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Check whether both runs wrote the same rows for each ``table_name``. Fails fast on a schema mismatch."""
    return table_parity(old_rows, new_rows, ["table_name"])


def enforce_run_parity(old_rows: DataFrame, new_rows: DataFrame) -> None:
    """Raise an error listing the mismatched tables unless both runs wrote identical rows."""
    enforce_report(run_parity(old_rows, new_rows), "table_name", "The runs differ in")
