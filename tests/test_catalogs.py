"""Tests for catalog inventory audits. All hosts, accounts and paths are synthetic."""

from lakewright.catalogs import endpoints, federation, integrations, successors
from lakewright.catalogs.inventory import export_inventory
from lakewright.datasets import load
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    read_json,
    collect_rows,
    write_tree,
)


def make_uri(account: str, endpoint: str = "dfs", path: str = "") -> str:
    return f"abfss://data@{account}.{endpoint}.store.example/{path}"


def make_inventory_df(spark, *tables: dict):
    """Build an inventory with table IDs starting at 1. Each row defaults to the Iceberg table ``remote.s.t``."""
    defaults = {
        "catalog_name": "remote",
        "schema_name": "s",
        "table_name": "t",
        "provider": "ICEBERG",
    }
    return make_df(
        spark,
        "catalog_tables",
        [defaults | {"table_id": n} | table for n, table in enumerate(tables, start=1)],
    )


def make_settings_df(spark, *entries: tuple):
    """Build settings for the 'remote' catalog from ``(kind, name, value, flag)`` tuples, with IDs starting at 1."""
    return make_df(
        spark,
        "catalog_settings",
        [(n, "remote", *entry) for n, entry in enumerate(entries, start=1)],
    )


def test_location_covers_prefix_if_either_starts_with_the_other(spark):
    uris = [
        make_uri("a", path="x"),
        make_uri("a", path="y"),
        make_uri("b"),
        make_uri("c", "blob"),
        "s3://bucket/x",
        None,
    ]
    tables = make_inventory_df(spark, *({"metadata_location": uri} for uri in uris))
    locations = {
        "longer": make_uri("a", path="deep"),
        "shorter": "abfss://data@a",
        None: make_uri("b"),
        "none": None,
    }
    coverage = endpoints.check_prefix_coverage(
        tables,
        make_settings_df(spark, *(("location", *pair) for pair in locations.items())),
    )
    expected = [
        (
            make_uri("a"),
            ["longer", "shorter"],
            "PASS",
            make_uri("a", "blob"),
            ["shorter"],
            "PASS",
        ),
        (make_uri("b"), [], "PASS", make_uri("b", "blob"), [], "WARN"),
        (make_uri("c", "blob"), [], "FAIL", None, None, None),
    ]
    assert_rows(coverage, expected)


def test_classifies_data_endpoint_from_metadata(spark):
    cases = {
        make_uri("a"): ("dfs", False),
        make_uri("a", "blob"): ("blob", True),
        make_uri("a") + make_uri("b", "blob"): ("mixed", True),
        "data/1.parquet": ("relative", False),
        None: ("unreadable", False),
    }
    tables = make_inventory_df(
        spark,
        *(
            {"metadata_location": make_uri("a"), "metadata_text": text}
            for text in cases
        ),
    )
    assert collect_rows(
        endpoints.classify_endpoints(tables), "data_endpoint", "affected"
    ) == list(cases.values())


def test_catalog_audit_result_depends_only_on_table_readability(spark, tmp_path):
    blob_tables = [
        {"metadata_location": make_uri(account, "blob")}
        for account in ("covered", "keyed", "bare")
    ]
    settings_df = make_settings_df(
        spark,
        ("connection", "first", "port -> 1, host -> first.example"),
        ("connection", "again", "host -> second.example"),
        ("location", "l", make_uri("covered", "blob")),
        *[("keyed_account", "keyed")] * 2,
    )
    system_table = {"schema_name": "information_schema", "read_error": "ignored"}
    summary = federation.build_audit_summary(
        make_inventory_df(spark, *blob_tables, system_table), settings_df
    )
    assert collect_rows(summary) == [
        ("remote", "first.example", 1, 3, 3, 3, 3, 1, 0, True)
    ]
    assert collect_rows(
        federation.build_audit_summary(make_inventory_df(spark), settings_df),
        "table_count",
        "passed",
    ) == [(0, False)]

    unreadable_df = make_inventory_df(
        spark, blob_tables[2] | {"read_error": "x" * 300}, system_table
    )
    assert federation.audit_federation(
        unreadable_df, settings_df, f"{tmp_path}/out"
    ).first()[-4:] == (1, 1, 1, False)
    assert [table["read_error"] for table in read_json(tmp_path / "out")] == ["x" * 200]


def test_reports_all_direct_read_ineligibility_reasons(spark):
    def make_table(location: str | None, **overrides) -> dict:
        return {
            "storage_location": location,
            "metadata_location": f"{location}/m.json",
        } | overrides

    cases = [
        (make_table("s3://b/ok/t"), []),
        (make_table("s3://b/okay"), ["not_authorized"]),
        (
            make_table("s3://b/ok/a b", provider="delta"),
            ["not_iceberg", "bad_characters"],
        ),
        (
            make_table("s3://b/ok", metadata_location=make_uri("a", "blob")),
            ["metadata_outside", "blob_endpoint"],
        ),
        (
            make_table(None),
            ["metadata_outside", "unsupported_scheme", "not_authorized"],
        ),
    ]
    settings_df = make_settings_df(
        spark,
        ("connection",),
        ("authorized_path", None, "s3://b/ok//"),
        ("authorized_path",),
    )
    tables = make_inventory_df(
        spark, *(table for table, _ in cases), {"catalog_name": "local"}
    )
    eligibility_df = federation.check_direct_read_eligibility(
        tables, settings_df
    ).orderBy("table_id")
    assert collect_rows(eligibility_df, "reasons", "eligible") == [
        (reasons, not reasons) for _, reasons in cases
    ]


def test_first_matching_rule_determines_setting_status(spark):
    cases = {
        ("integration", "i", "GLUE", "false"): "FAIL",
        ("integration", "i", "GLUE", "FALSE"): "WARN",
        ("integration", "i", "ICEBERG_REST", "true"): "PASS",
        ("integration", "i", None, None): "PASS",
        ("property", "ENABLED", "false"): "FAIL",
        ("property", "CATALOG_SOURCE", "GLUE"): "FAIL",
        ("property", "REST_AUTHENTICATION", "TYPE=BEARER"): "WARN",
        ("property", "REST_CONFIG", "https://h.example/other"): "FAIL",
        (
            "property",
            "REST_CONFIG",
            f"https://h.example/{integrations.REST_CATALOG_PATH}",
        ): "PASS",
        ("property", "REST_CONFIG", None): "PASS",
        ("volume", "v", None, "false"): "WARN",
    }
    audit_rows = integrations.audit_settings(
        make_settings_df(spark, *cases, ("location", "l"))
    ).collect()
    assert [row.status for row in audit_rows] == list(cases.values())
    assert all(bool(row.reason) == (row.status != "PASS") for row in audit_rows)


def test_sync_and_metadata_statuses_are_independent(spark):
    cases = {
        ("", "error", '{"status":"success"}'): ("FAIL_NO_SYNC", "PASS"),
        ("sync", "an invalid state", '{"status": "success"}'): (
            "FAIL_SYNC_ERROR",
            "FAIL",
        ),
        (" ", "ERROR", None): ("PASS", "FAIL"),
    }
    fields = ("catalog_sync_name", "auto_refresh_status", "metadata_info")
    tables = make_inventory_df(
        spark, *(dict(zip(fields, case)) for case in cases), {"provider": "delta"}
    )
    assert collect_rows(
        integrations.audit_table_sync(tables), "sync_status", "metadata_status"
    ) == list(cases.values())


def test_successors_are_matched_by_location_not_name(spark):
    legacy_rows = [
        ("hive_metastore", name, f"/{name}") for name in ("one", "two", "none")
    ]
    candidate_rows = [
        ("lake", "x", "/one"),
        ("lake", "x", "/one"),
        ("lake", "y", "/two"),
        ("lake", "Z", "/two"),
    ]
    rows = [*legacy_rows, *candidate_rows, ("lake", "none", "/none/")]
    tables = make_inventory_df(
        spark,
        *(
            dict(zip(("catalog_name", "table_name", "storage_location"), row))
            for row in rows
        ),
    )
    expected = [
        (["lake.s.x"], "matched"),
        (["lake.s.Z", "lake.s.y"], "ambiguous"),
        ([], "missing"),
    ]
    assert (
        collect_rows(
            successors.match_by_location(tables).orderBy("table_id"),
            "new_names",
            "status",
        )
        == expected
    )

    # (legacy table, manually mapped table) -> (location-based proposal, verification status of the manual mapping)
    cases = {
        ("gone", "x"): ((None, "unlisted"), "old_missing"),
        ("none", "none"): ((None, "missing"), "unconfirmed"),
        ("one", "typo"): (("lake.s.x", "matched"), "new_missing"),
        ("two", "z"): ((None, "ambiguous"), "confirmed"),
    }
    entries = [(1, f"hive_metastore.s.{old}", f"LAKE.s.{new}") for old, new in cases]
    mapping = make_df(
        spark, "workload_id int, old_name string, new_name string", entries
    )
    proposals = collect_rows(
        successors.propose_mapping(mapping, tables).orderBy("old_name"),
        "new_name",
        "status",
    )
    statuses = [
        row.status
        for row in successors.verify_mappings(mapping, tables)
        .orderBy("old_name")
        .collect()
    ]
    assert list(zip(proposals, statuses)) == list(cases.values())


def test_exported_inventory_includes_metadata_file_contents(spark, database, tmp_path):
    write_tree(tmp_path, {"present.json": '{"location": "x"}'})
    for table in ("present", "absent"):
        properties = f"TBLPROPERTIES (metadata_location = '{tmp_path}/{table}.json', previous_metadata_location = 'x')"
        spark.sql(
            f"CREATE TABLE {database}.{table} (id int) USING parquet {properties}"
        )
    spark.sql(f"CREATE VIEW {database}.view AS SELECT 1 AS id")

    export_inventory(spark, f"{tmp_path}/catalog_tables.parquet", schemas=database)
    exported = load(spark, str(tmp_path), "catalog_tables").select(
        "table_name", "metadata_text", "read_error"
    )
    assert_rows(
        exported,
        [
            ("present", '{"location": "x"}', None),
            ("absent", None, None),
            ("view", None, None),
        ],
    )


def test_prefix_coverage_uses_semi_join_to_avoid_row_explosion(spark, no_broadcast):
    prefixes = make_df(
        spark, "prefix string", [(make_uri(f"a{n}", "blob"),) for n in range(2000)]
    )
    locations = make_settings_df(
        spark, *(("location", f"l{n}", "abfss://") for n in range(2000))
    )
    covered = endpoints.find_covered_prefixes(prefixes, locations)
    assert "LeftSemi" in get_physical_plan(
        covered
    ) and "Inner" not in get_physical_plan(covered)
    assert covered.count() == 2000
