"""Tests for spend alerts and daily totals. All email addresses and amounts are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lakewright.spend import alerts
from lakewright.spend.daily import LEDGER_TABLE, PARTIAL_TABLE, stream_daily_spend
from lakewright.sources.tables import scan_table
from tests.support import assert_rows, make_df, collect_rows

AS_OF = datetime(2026, 3, 1)
ANA, BO = "ana@example.org", "bo@example.org"


def make_usage_record(
    record_id: int,
    user: str | None,
    cost: str | None,
    days_before: float = 1,
    path=None,
    units="0",
) -> tuple:
    """Build one usage record for workspace 'w'."""
    return (
        record_id,
        user,
        "w",
        AS_OF - timedelta(days_before),
        AS_OF,
        path,
        Decimal(units),
        cost and Decimal(cost),
    )


@pytest.fixture
def usage(spark):
    window_end_record = make_usage_record(
        1, ANA, "2100.50", days_before=0, path="/b <%s>", units="4012.25"
    )
    ana_records = [
        window_end_record,
        window_end_record,
        make_usage_record(2, ANA, "-60", path="/a"),
        make_usage_record(3, ANA, None),
        make_usage_record(4, ANA, "9", 7),
    ]
    return make_df(
        spark,
        "usage_records",
        [
            *ana_records,
            make_usage_record(5, BO, "1000.00"),
            make_usage_record(6, None, "5000"),
        ],
    )


def test_overspenders_strictly_exceed_threshold_within_window(usage):
    expected = [
        (ANA, "w", Decimal("2040.50"), Decimal("4012.25"), 2, ["/a", "/b <%s>"])
    ]
    assert collect_rows(alerts.find_overspenders(usage, AS_OF)) == expected
    assert (
        alerts.find_overspenders(
            usage, AS_OF, alerts.AlertRule(threshold=Decimal("999.99"))
        ).count()
        == 2
    )


def test_notebook_cost_shares_sum_to_one(usage):
    shares = alerts.get_spend_by_notebook(usage, AS_OF).select(
        "notebook_path", "cost_share"
    )
    assert_rows(
        shares, [("/b <%s>", 2100.5 / 2040.5), ("/a", -60 / 2040.5), (None, 0.0)]
    )


def test_alert_lasts_seven_days_and_is_new_only_on_first_day(usage):
    history = alerts.backtest_alerts(usage).select("alert_date", "user_email", "is_new")
    assert_rows(history, [(date(2026, 3, day), ANA, day == 1) for day in range(1, 8)])


def test_queue_alerts_is_idempotent(usage, database):
    alerts.queue_alerts(usage, database, AS_OF)
    [message] = alerts.queue_alerts(usage, database, AS_OF).collect()
    assert message[:6] == (ANA, "w", "$2,040.50", "4,012.2", 2, "01 Mar 2026")
    assert "$2,040.50" in message.subject
    assert all(
        text in message.body
        for text in ("$2,040.50", "4,012.2", "01 Mar 2026", "/a\n", "/b <%s>")
    )
    assert alerts.queue_alerts(usage, database, AS_OF + timedelta(1)).count() == 2


def test_daily_totals_handle_late_records_duplicates_and_replays(
    spark, tmp_path, database
):
    def ingest(records: list[tuple], checkpoint_dir: str = "state"):
        make_df(spark, "usage_records", records).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        daily = stream_daily_spend(
            spark, f"{tmp_path}/landing", database, f"{tmp_path}/{checkpoint_dir}"
        )
        return daily.select("usage_date", "user_email", "records", "list_cost")

    first_batch = [
        make_usage_record(1, ANA, "1"),
        make_usage_record(1, ANA, "1"),
        make_usage_record(2, None, None),
        make_usage_record(3, BO, "7", days_before=2),
    ]
    unchanged_totals = [(date(2026, 2, 28), None, 1, 0), (date(2026, 2, 27), BO, 1, 7)]
    assert_rows(
        ingest(first_batch), [*unchanged_totals, (date(2026, 2, 28), ANA, 1, 1)]
    )

    final_totals = [
        *unchanged_totals,
        (date(2026, 2, 28), ANA, 2, -1),
        (date(2025, 3, 1), ANA, 1, 4),
    ]
    assert_rows(
        ingest(
            [
                first_batch[0],
                make_usage_record(4, ANA, "-2"),
                make_usage_record(5, ANA, "4", days_before=365),
            ]
        ),
        final_totals,
    )
    assert_rows(ingest([], checkpoint_dir="lost state"), final_totals)


def test_late_record_rewrites_one_file_and_replay_adds_no_rows(
    spark, tmp_path, database
):
    def ingest(ids: range, checkpoint_dir: str = "state") -> set[str]:
        make_df(
            spark, "usage_records", [make_usage_record(n, ANA, "1") for n in ids]
        ).write.parquet(f"{tmp_path}/in", "append")
        stream_daily_spend(
            spark, f"{tmp_path}/in", database, f"{tmp_path}/{checkpoint_dir}"
        )
        return set(scan_table(spark, database, PARTIAL_TABLE).inputFiles())

    files_before = ingest(range(200))
    files_after = ingest(range(200, 201))
    assert len(files_before) == len(files_after) > len(files_after - files_before) == 1
    ingest(range(100), checkpoint_dir="lost state")
    assert scan_table(spark, database, LEDGER_TABLE).count() == 201
