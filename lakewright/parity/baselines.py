"""Validation of migrated output tables against baseline profiles captured on the old system.

Profiles have the columns of :func:`~lakewright.operators.reconcile.profile_table` per ``table_name``. A
baseline is stored as JSON Lines. It can also be written by hand, in which case only the metrics it specifies
are checked. A table's record can also set ``row_count_tol`` and ``null_rate_tol``, overriding all other tolerances.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.casts import to_data_type
from lakewright.functions.logic import first_match, is_true, make_struct
from lakewright.operators.expectations import enforce_report
from lakewright.operators.reconcile import PROFILE_SCHEMA
from lakewright.parity.profiling import profile_listed_tables
from lakewright.plans.sizes import is_small
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize, materialize_if_large
from lakewright.sources.files import write_json
from lakewright.sources.landing import scan_landing_files

BASELINE_SCHEMA = f"{PROFILE_SCHEMA}, row_count_tol bigint, null_rate_tol double"
OUTPUT_LIST_SCHEMA = "file_path string, tables array<string>"
TOLERANCES = ("row_count_tol", "null_rate_tol")


def store_baseline(profiles: DataFrame, target: str) -> DataFrame:
    """Write the old system's table profiles to the new directory ``target`` and read them back."""
    write_json(profiles, target)
    return read_baseline(profiles.sparkSession, target)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a captured, edited or hand-written baseline."""
    return scan_landing_files(spark, path, BASELINE_SCHEMA, "json")


def declared_outputs(notebooks: DataFrame, workloads: DataFrame) -> DataFrame:
    """Explode each notebook's ``outputs`` into rows. A notebook with no outputs gets one row with a null index.

    Each tolerance comes from the output entry, falling back to the workload's value and then to 0.
    """
    with_defaults = skew_join(
        notebooks.select("notebook_id", "file_path", "workload_id", "outputs"),
        workloads.select("workload_id", *TOLERANCES),
        ["workload_id"],
        "left",
        split_by="notebook_id",
    )
    return with_defaults.select(
        "*", F.posexplode_outer("outputs").alias("output_index", "output")
    ).select(
        "notebook_id",
        "file_path",
        "output_index",
        "output.table_name",
        "output.with_checksum",
        *(
            F.coalesce(f"output.{name}", name, F.lit(0)).alias(name)
            for name in TOLERANCES
        ),
    )


def compare_to_baseline(
    outputs: DataFrame, baseline: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add a ``checks`` array to each row of :func:`declared_outputs`, empty if the table has no baseline.

    ``profiles`` describes the new tables. A table without a profile is treated as empty.
    """
    metrics = _pack_metrics(baseline, "expected").join(
        _pack_metrics(profiles, "actual"), "table_name", "left"
    )
    joined = skew_join(
        materialize_if_large(outputs),
        metrics,
        ["table_name"],
        "left",
        split_by="notebook_id",
    )
    checks = _build_checks(F.col("expected"), F.col("actual"))
    return joined.select(
        "notebook_id", "file_path", "output_index", "table_name", checks.alias("checks")
    )


def enforce_baseline(
    baseline: DataFrame,
    profiles: DataFrame,
    row_count_tol: int = 0,
    null_rate_tol: float = 0.0,
    with_checksum: bool = True,
    target: str | None = None,
) -> None:
    """Raise an error listing the failed tables and checks if a profiled table has no baseline or exceeds a tolerance.

    Any difference changes the checksum, so a difference within tolerance passes only if ``with_checksum`` is false.
    """
    settings = {
        "row_count_tol": row_count_tol,
        "null_rate_tol": null_rate_tol,
        "with_checksum": with_checksum,
    }
    checks = (
        _pack_metrics(profiles, "actual")
        .join(_pack_metrics(baseline, "expected"), "table_name", "left")
        .withColumns({name: F.lit(value) for name, value in settings.items()})
        .select(
            "table_name",
            F.inline_outer(_build_checks(F.col("expected"), F.col("actual"))),
        )
        .withColumn(
            "check",
            F.format_string(
                "%s (%s)", "table_name", F.coalesce("check_name", F.lit("no baseline"))
            ),
        )
    )
    enforce_report(checks, "check", "Failed baseline checks", F.col("ok"), target)


def _pack_metrics(profiles: DataFrame, alias: str) -> DataFrame:
    conformed = profiles.to(to_data_type(BASELINE_SCHEMA))
    return conformed.select(
        "table_name", F.struct(*conformed.drop("table_name").columns).alias(alias)
    )


def _build_checks(expected: Column, actual: Column) -> Column:
    def check_metric(
        name: Column | str,
        expected_value: Column,
        actual_value: Column,
        tolerance_column: str,
    ) -> Column:
        expected_value = expected_value.cast("double")
        actual_value = actual_value.cast("double")
        ok = is_true(
            F.abs(actual_value - expected_value)
            <= F.coalesce(expected[tolerance_column], tolerance_column)
        )
        return make_struct(
            check_name=name, expected=expected_value, actual=actual_value, ok=ok
        )

    def check_null_rate(entry: Column) -> Column:
        """Check one column's null rate. Fails if either table is empty, since its null rates are undefined."""
        name = F.concat(F.lit("null_rate:"), entry["key"])
        return check_metric(
            name, entry["value"], actual["null_rates"][entry["key"]], "null_rate_tol"
        )

    count_check = check_metric(
        "row_count",
        expected["row_count"],
        F.coalesce(actual["row_count"], F.lit(0)),
        "row_count_tol",
    )
    optional_count_check = F.when(expected["row_count"].isNotNull(), count_check)
    null_rate_checks = F.coalesce(
        F.transform(F.map_entries(expected["null_rates"]), check_null_rate), F.array()
    )
    checksum_matches = expected["checksum"].eqNullSafe(actual["checksum"])
    checksum_check = F.when(
        F.col("with_checksum") & expected["checksum"].isNotNull(),
        make_struct(
            check_name="checksum", expected=None, actual=None, ok=checksum_matches
        ),
    )
    return F.array_compact(
        F.concat(
            F.array(optional_count_check), null_rate_checks, F.array(checksum_check)
        )
    )


def explode_checks(comparison: DataFrame) -> DataFrame:
    """Explode the result of :func:`compare_to_baseline` into one row per check."""
    checks = comparison.select(
        "notebook_id", "output_index", "table_name", F.inline_outer("checks")
    )
    columns = (
        "notebook_id",
        "output_index",
        "check_name",
        "table_name",
        "expected",
        "actual",
        "ok",
    )
    return checks.dropna(subset="check_name").select(*columns)


def parity_rollup(comparison: DataFrame) -> DataFrame:
    """Summarize each notebook: its ``tables`` with checks and verdicts, counts by verdict, and overall ``parity``.

    A table passes if all its checks pass. A notebook fails if any table fails. Otherwise it passes if at least
    one table passes, and is 'not_evaluated' if none does.
    """
    verdict = first_match(
        [
            (F.size("checks") == 0, "not_evaluated"),
            (F.array_contains("checks.ok", False), "fail"),
        ],
        "pass",
    )
    table_result = F.struct(
        "output_index", "table_name", verdict.alias("verdict"), "checks"
    )
    notebooks = comparison.groupBy("notebook_id", "file_path").agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("output_index"), table_result))
        ).alias("tables")
    )

    def count_tables(status: str) -> Column:
        return F.size(F.filter("tables.verdict", lambda x: x == status)).cast("bigint")

    parity = first_match(
        [(count_tables("fail") > 0, "fail"), (count_tables("pass") > 0, "pass")],
        "not_evaluated",
    )
    return notebooks.withColumns(
        {
            "tables_passed": count_tables("pass"),
            "tables_failed": count_tables("fail"),
            "tables_not_evaluated": count_tables("not_evaluated"),
            "parity": parity,
        }
    )


def parity_reports(
    notebooks: DataFrame, workloads: DataFrame, baseline: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return the :func:`parity_rollup` of every notebook's declared outputs."""
    return parity_rollup(
        compare_to_baseline(declared_outputs(notebooks, workloads), baseline, profiles)
    )


def catalog_parity_reports(
    notebooks: DataFrame,
    baseline: DataFrame,
    database: str | None = None,
    row_count_tol: int = 0,
    null_rate_tol: float = 0.0,
    with_checksum: bool = True,
    progress: str | None = None,
) -> DataFrame:
    """Return the :func:`parity_rollup` for notebooks that list the catalog ``tables`` they write.

    Each listed table with a baseline is profiled and checked once, and is resolved in ``database`` if given. A missing
    table is treated as empty, and a table without a baseline is not evaluated. Pass the ``progress`` checkpoint
    directory of an interrupted run to profile only the remaining tables. Checksums are computed only where they will
    be compared.
    """
    settings = {
        "row_count_tol": row_count_tol,
        "null_rate_tol": null_rate_tol,
        "with_checksum": with_checksum,
    }
    exploded_tables = F.posexplode_outer("tables").alias("output_index", "table_name")
    outputs = notebooks.select("notebook_id", "file_path", exploded_tables)

    expected = (
        outputs.select("table_name")
        .distinct()
        .join(_pack_metrics(baseline, "expected"), "table_name")
    )
    needs_checksum = F.bool_or(
        F.isnotnull("expected.checksum") & F.lit(with_checksum)
    ).alias("needs_checksum")
    tables_df = materialize(expected.groupBy("table_name").agg(needs_checksum))
    checksum_profiles, basic_profiles = (
        profile_listed_tables(
            tables_df.filter(F.col("needs_checksum") == flag),
            database,
            progress,
            with_checksum=flag,
        )
        for flag in (True, False)
    )

    # All outputs share the same settings, so check each table once using a placeholder output row.
    placeholder_output = {
        "notebook_id": 0,
        "file_path": "",
        "output_index": 0,
        **settings,
    }
    table_outputs = tables_df.withColumns(
        {name: F.lit(value) for name, value in placeholder_output.items()}
    )
    table_checks = compare_to_baseline(
        table_outputs, baseline, checksum_profiles.unionByName(basic_profiles)
    )
    return parity_rollup(
        _with_checks(outputs, table_checks.select("table_name", "checks"))
    )


def _with_checks(outputs: DataFrame, table_checks: DataFrame) -> DataFrame:
    """Join each output to its table's ``checks``, defaulting to an empty array.

    Materializing the outputs and detecting hot keys is only worthwhile when the checks are too large to broadcast.
    """
    if is_small(table_checks):
        joined = outputs.join(F.broadcast(table_checks), "table_name", "left")
    else:
        joined = skew_join(
            materialize_if_large(outputs),
            table_checks,
            ["table_name"],
            "left",
            split_by="notebook_id",
        )
    return joined.withColumn("checks", F.coalesce("checks", F.array()))
