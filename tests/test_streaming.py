"""Tests for crash recovery in streaming sinks and for the ledger that tracks ingested files."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakewright.flights.loads import LEDGER_DIR, stream_flights
from lakewright.plans.journal import AppendOnlyLog
from lakewright.sources.tables import scan_table
from lakewright.streaming import sources
from lakewright.streaming.sinks import refresh_summary, stream_append
from lakewright.streaming.sources import (
    Intake,
    register_new_files,
    audit_ledger,
    stream_csv,
)
from tests.support import assert_rows, settings, write_tree


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a stream of the numbers 1 to 6, with one number per file and two files per micro-batch."""
    landing = write_tree(
        tmp_path / "landing", {f"{n}.csv": f"{n}\n" for n in range(1, 7)}
    )
    return stream_csv(
        spark, landing, "n int", f"{tmp_path}/ledger", Intake(files_per_batch=2)
    ).select("n")


def raise_error_on_four(df):
    return df.withColumn(
        "n",
        F.when(F.col("n") == 4, F.raise_error("made-up crash")).otherwise(F.col("n")),
    )


def test_append_recovers_from_crash_without_duplicates(
    spark, numbers, tmp_path, database
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stream_append(
            raise_error_on_four(numbers), database, "numbers", f"{tmp_path}/state"
        )
    stream_append(numbers, database, "numbers", f"{tmp_path}/state")
    assert_rows(scan_table(spark, database, "numbers"), [(n,) for n in range(1, 7)])


def test_summary_recovers_from_crash_without_double_counting(
    spark, numbers, tmp_path, database
):
    def refresh(stream) -> None:
        totals = stream.groupBy((F.col("n") % 2).alias("odd")).agg(
            F.sum("n").alias("total")
        )
        refresh_summary(totals, database, "totals", f"{tmp_path}/state")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        refresh(raise_error_on_four(numbers))
    refresh(numbers)
    assert_rows(scan_table(spark, database, "totals"), [(0, 12), (1, 9)])


def test_failed_refresh_preserves_previous_summary(spark, tmp_path, database):
    def refresh(**files: str) -> None:
        landing = write_tree(tmp_path / "landing", files)
        stream = raise_error_on_four(
            stream_csv(spark, landing, "n int", f"{tmp_path}/ledger")
        )
        refresh_summary(
            stream.groupBy("n").count(), database, "totals", f"{tmp_path}/state"
        )

    refresh(first="1\n")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        refresh(second="4\n")
    assert_rows(scan_table(spark, database, "totals"), [(1, 1)])


def test_stream_starts_with_empty_landing_directory(spark, tmp_path, database):
    (tmp_path / "landing").mkdir()
    for files in ({}, {"1.csv": "1\n"}):
        stream = stream_csv(
            spark,
            write_tree(tmp_path / "landing", files),
            "n int",
            f"{tmp_path}/ledger",
        )
        stream_append(stream, database, "numbers", f"{tmp_path}/state")
        assert scan_table(spark, database, "numbers").count() == len(files)


@pytest.mark.parametrize(
    "draft, intake",
    [
        (".a.csv.Xy12Ab", Intake()),
        ("a.csv.part", Intake([r".*\.part"])),
        ("a.csv", Intake(settle_seconds=600)),
    ],
)
def test_in_progress_upload_is_ingested_once_after_completion(
    spark, tmp_path, database, draft, intake
):
    def ingest(completed_file: str) -> list[int]:
        os.utime(landing / completed_file, (0, 0))
        stream = stream_csv(spark, str(landing), "n int", f"{tmp_path}/ledger", intake)
        stream_append(stream, database, "numbers", f"{tmp_path}/state")
        return sorted(row.n for row in scan_table(spark, database, "numbers").collect())

    write_tree(landing := tmp_path / "landing", {draft: "1\n2\n", ".late.csv": "9\n"})
    assert ingest(".late.csv") == [9]
    write_tree(landing, {draft: "1\n2\n3\n4\n"})
    (landing / draft).rename(landing / "a.csv")
    assert ingest("a.csv") == [1, 2, 3, 4, 9]
    assert not any(
        b".csv" in path.read_bytes()
        for path in (tmp_path / "state").rglob("*")
        if path.is_file()
    )


def test_ledger_deduplicates_across_globs_and_appends_only_new_files(spark, tmp_path):
    landing = write_tree(tmp_path / "in é+", {"a/1.csv": "1", "b/1.csv": "2"})
    ledger = tmp_path / "ledger"
    registered_counts = [
        register_new_files(spark, landing + pattern, str(ledger))
        for pattern in ("/a/*.csv", "", "/*", "/nothing*")
    ]
    assert registered_counts == [1, 1, 0, 0] and len(list(ledger.iterdir())) == 2


def test_checkpoint_without_ledger_raises_instead_of_reingesting(
    spark, tmp_path, database
):
    landing = write_tree(tmp_path / "in", {"a.csv": "2024,1,1,1,900,900,1000\n"})
    checkpoint_dir = tmp_path / "state"
    stream_flights(spark, landing, database, str(checkpoint_dir))
    (checkpoint_dir / LEDGER_DIR).rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="without its ledger"):
        stream_flights(spark, landing, database, str(checkpoint_dir))
    (tmp_path / "elsewhere").rename(checkpoint_dir / LEDGER_DIR)
    assert (
        stream_flights(spark, landing, database, str(checkpoint_dir)).raw.count() == 1
    )


def test_audit_reports_status_of_every_file(spark, tmp_path):
    landing = write_tree(
        tmp_path / "in", dict.fromkeys(["admitted", "changed", "gone"], "1")
    )
    register_new_files(spark, landing, ledger := f"{tmp_path}/ledger")
    (tmp_path / "in/gone").unlink()
    write_tree(
        tmp_path / "in", dict.fromkeys(["changed", "waiting", "unfinished"], "12")
    )
    audit = audit_ledger(spark, landing, ledger, Intake(["unfinished"]))
    assert_rows(audit.selectExpr("endswith(file, status)"), [(True,)] * 5)


def test_concurrent_runs_register_file_only_once(spark, tmp_path, monkeypatch):
    def list_files_after_concurrent_run(*args):
        monkeypatch.undo()
        assert register_new_files(spark, landing, f"{tmp_path}/ledger") == 1
        return sources.data_files(*args)

    landing = write_tree(tmp_path / "landing", {"1.csv": "1"})
    monkeypatch.setattr(sources, "data_files", list_files_after_concurrent_run)
    with pytest.raises(OSError, match="Cannot rename"):
        register_new_files(spark, landing, f"{tmp_path}/ledger")
    assert (
        AppendOnlyLog(spark, f"{tmp_path}/ledger", sources.LEDGER_SCHEMA).read().count()
        == 1
    )


def test_missing_file_fails_stream_unless_ignore_missing_files_is_set(
    spark, numbers, tmp_path, database
):
    (tmp_path / "landing/4.csv").unlink()
    with pytest.raises(StreamingQueryException, match="4.csv"):
        stream_append(numbers, database, "numbers", f"{tmp_path}/state")
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        lenient_stream = stream_csv(
            spark, f"{tmp_path}/landing", "n int", f"{tmp_path}/ledger"
        ).select("n")
    stream_append(lenient_stream, database, "numbers", f"{tmp_path}/state")
    assert_rows(scan_table(spark, database, "numbers"), [(n,) for n in (1, 2, 3, 5, 6)])


def test_stream_runs_share_python_worker_pool(spark, tmp_path, database):
    parent_pid_udf = F.udf(lambda _: os.getppid(), "int")
    for name in "first", "second":
        stream = stream_csv(
            spark,
            write_tree(tmp_path / "landing", {name: "1\n"}),
            "n int",
            f"{tmp_path}/ledger",
        )
        stream_append(
            stream.select(parent_pid_udf("n").alias("pool")),
            database,
            "pools",
            f"{tmp_path}/state",
        )
    assert_rows(
        scan_table(spark, database, "pools").groupBy("pool").count().select("count"),
        [(2,)],
    )
