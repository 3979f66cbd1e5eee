"""Tests for cloned sessions with isolated configuration."""

from lakewright.session import clone_session
from lakewright.sources.tables import append_table, scan_table
from tests.support import settings

PARTITIONS = "spark.sql.shuffle.partitions"
TIME_ZONE = "spark.sql.session.timeZone"


def test_cloned_session_inherits_tables_and_config_without_modifying_parent(
    spark, database
):
    append_table(spark.range(2), database, "t")
    with settings(spark, {PARTITIONS: "50", TIME_ZONE: "Asia/Tokyo"}):
        cloned = clone_session(spark, {PARTITIONS: "1"})
        assert (cloned.conf.get(PARTITIONS), cloned.conf.get(TIME_ZONE)) == (
            "1",
            "Asia/Tokyo",
        )
        assert scan_table(cloned, database, "t").count() == 2
        assert spark.conf.get(PARTITIONS) == "50"
