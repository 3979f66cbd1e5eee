"""Tests that WARC archives contain every page, are deterministic, and are valid only when complete. All pages are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lakewright.llm.shards import atomic_file
from lakewright.llm.warc import parse_records, read_warc, write_warc
from tests.llm.brute_force import build_warc_records
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_rows

PAGES = [
    *(
        (page_id, None if page_id == 4 else f"http://a.example/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ),
    (
        20,
        "http://a.example/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    *(
        (
            400 - n,
            f"http://b.example/{n}",
            generate_text(100 + (n if n % 3 else 0), 200),
        )
        for n in range(150)
    ),
]
SMALL_SIZE_OPTIONS = {"shard_bytes": 50_000, "file_bytes": 8_000}


def make_pages_df(spark, rows=PAGES):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def read_archives(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_payloads_are_deduplicated_and_round_trip(
    spark, tmp_path, no_broadcast, min_bytes
):
    write_warc(
        make_pages_df(spark),
        str(tmp_path / "w"),
        min_revisit_bytes=min_bytes,
        **SMALL_SIZE_OPTIONS,
    )
    records_df = read_warc(spark, str(tmp_path / "w"))
    summary_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows(summary_df, build_warc_records(PAGES, min_bytes))
    stored_payloads = set(
        collect_rows(records_df.filter("record_type = 'response'"), "payload")
    )
    assert stored_payloads == {((html or "").encode(),) for *_, html in PAGES}
    urls = dict(collect_rows(records_df, "page_id", "url"))
    assert (urls[4], urls[20]) == (
        None,
        "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
    )


def test_files_are_deterministic_sorted_and_size_limited_with_valid_revisit_references(
    spark, tmp_path
):
    manifest = write_warc(
        make_pages_df(spark), str(tmp_path / "a"), **SMALL_SIZE_OPTIONS
    ).collect()
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path / "b"),
        **SMALL_SIZE_OPTIONS,
    )
    files = read_archives(tmp_path / "a")
    assert files == read_archives(tmp_path / "b")
    assert len(files) == len(manifest) > len({entry.shard for entry in manifest}) > 1
    for entry in manifest:
        assert (entry.n_bytes, entry.sha256) == (
            len(files[entry.file]),
            hashlib.sha256(files[entry.file]).hexdigest(),
        )
        assert entry.n_bytes <= SMALL_SIZE_OPTIONS["file_bytes"] or entry.n_records == 1

    headers = [
        fields
        for fields, _ in parse_records(
            io.BytesIO(gzip.decompress(b"".join(files.values())))
        )
    ]
    page_ids = [int(fields["Page-ID"]) for fields in headers if "Page-ID" in fields]
    headers_by_record_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert page_ids == sorted(page_ids) and len(headers_by_record_id) == len(headers)
    for revisit in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        response = headers_by_record_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_read_ignores_files_not_in_manifest_and_fails_on_truncated_file(
    spark, tmp_path
):
    output_dir = tmp_path / "w"
    write_warc(make_pages_df(spark), str(output_dir))
    ((name, content),) = read_archives(output_dir).items()
    (output_dir / "stray.warc.gz").write_bytes(content)
    assert read_warc(spark, str(output_dir)).count() == len(PAGES)
    (output_dir / name).write_bytes(b"")
    with pytest.raises(PythonException, match="holds 0 of"):
        read_warc(spark, str(output_dir)).count()


def test_failed_atomic_write_leaves_no_file(tmp_path):
    with pytest.raises(ZeroDivisionError), atomic_file(
        tmp_path.as_uri(), "a.warc.gz"
    ) as stream:
        stream.write(b"half")
        assert not (tmp_path / "a.warc.gz").exists()
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_empty_input(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "w")).isEmpty()
    assert read_warc(spark, str(tmp_path / "w")).isEmpty()
