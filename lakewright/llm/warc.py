"""Read and write web pages as WARC 1.1 archives (ISO 28500), with byte-for-byte reproducible output.

Pages are range-partitioned into sorted shards. Each shard's task derives all headers and digests from the page itself,
compresses each record as a separate gzip member, and rolls over to a new file when the next record would not fit.
Files are written atomically, and the output folder is valid only once its manifest is committed.
"""

import base64
import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm import shards
from lakewright.llm.batches import map_rows
from lakewright.llm.corpus import NULL_ID_SENTINEL, ROW_KEY, row_key, text_bytes
from lakewright.llm.scratch import store
from lakewright.plans.skew import skew_join
from lakewright.sources.paths import as_uri, create_folder

MANIFEST_SCHEMA = (
    "shard int, file string, n_records bigint, n_bytes bigint, sha256 string"
)
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, refers_to bigint,
    payload_bytes bigint, payload_digest string, payload binary, file string
"""
FILE_BYTES = 128 * 1024 * 1024
GZIP_LEVEL = 4
# Approximate size of a record's headers, which count towards the shard size.
HEADER_BYTES = 512
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL_PLACEHOLDER = "about:invalid"


def write_warc(
    pages: DataFrame,
    target: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = shards.SHARD_BYTES,
    max_shards: int = shards.MAX_SHARDS,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder, by ascending id, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the ``response``, and
    the others are ``revisit`` records that reference it and omit the payload. Null ids sort first, ties are broken by
    a hash of URL and payload, and among duplicate rows the first copy is the response. Null html is written as an
    empty payload. Invalid URL characters are percent-encoded. Empty input produces an empty manifest.

    Files are limited to ``file_bytes`` unless a single record is larger. Every record is dated ``captured_at``. Each
    task writes about ``shard_bytes`` of pages. Raises ``ValueError`` if more than ``max_shards`` tasks are needed.
    """
    spark = pages.sparkSession
    create_folder(spark, target)
    folder = as_uri(spark, target)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    content_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    )
    keyed_df = content_df.select(
        *row_key("page_id", F.struct("url", "payload")), "url", "payload"
    )
    metadata_cols = F.length("payload").alias("size"), F.sha2("payload", 256).alias(
        "digest"
    )
    index_df = store(keyed_df.select(*ROW_KEY, "url", *metadata_cols), "page-index")
    bounds = shards.compute_shard_bounds(
        index_df, F.col("size") + HEADER_BYTES, shard_bytes, max_shards
    )

    # Each response reference sorts directly before its page, so payloads are shuffled once and never joined.
    refs_df = _find_duplicate_payload_responses(
        index_df.filter(F.col("size") >= min_revisit_bytes)
    )
    sorted_df = shards.range_partition_and_sort(
        keyed_df.unionByName(refs_df, allowMissingColumns=True),
        bounds,
        F.isnull("response"),
    )

    def write_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(sorted_rows, itemgetter(0)):
            yield from _write_rolling_files(
                _build_page_records(shard_rows, date), folder, shard, date, file_bytes
            )

    manifest_df = map_rows(
        sorted_df.select("shard", *ROW_KEY, "url", "payload", "response"),
        write_partition,
        MANIFEST_SCHEMA,
    )
    shards.commit_manifest(manifest_df, target)
    return shards.read_manifest(spark, target, MANIFEST_SCHEMA)


def read_warc(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read the page records, as ``RECORD_SCHEMA``, from the files listed in a folder's manifest.

    Size and digest always describe the full payload. For a revisit, ``payload`` is null and ``refers_to`` is the id of
    the response. If ``payloads`` is false, every ``payload`` is null. A corrupt or truncated file fails the read.
    """
    folder = as_uri(spark, path)

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, expected_count in files:
            record_count = 0
            with shards.open_file(folder, file_name) as stream, gzip.open(
                stream
            ) as decompressed:
                for headers, block in parse_records(decompressed):
                    if headers["WARC-Type"] != "warcinfo":
                        record_count += 1
                        yield *_parse_page_record(headers, block, payloads), file_name
            if record_count != expected_count:
                raise ValueError(
                    f"{file_name} holds {record_count} of its {expected_count} records"
                )

    manifest_df = shards.repartition_by_shard(
        shards.read_manifest(spark, path, MANIFEST_SCHEMA)
    )
    return map_rows(manifest_df.select("file", "n_records"), read_files, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in an uncompressed archive, verifying block digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or headers["WARC-Block-Digest"] != _digest(
            block
        ):
            raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _find_duplicate_payload_responses(index_df: DataFrame) -> DataFrame:
    """Map each row key with a duplicated payload to the ``response`` that stores that payload."""
    digests_df = index_df.groupBy("digest").agg(
        F.count("*").alias("n"), F.max(F.struct(*ROW_KEY, "url")).alias("response")
    )
    duplicates_df = store(digests_df.filter(F.col("n") > 1), "shared-payloads")
    return skew_join(
        index_df, duplicates_df, ["digest"], "inner", split_by="id_key"
    ).select(*ROW_KEY, "response")


def _build_page_records(rows: Iterator[tuple], date: str) -> Iterator[bytes]:
    for key, group in groupby(rows, itemgetter(1, 2)):
        response, copy_counter = None, count()
        for *_, url, payload, response_ref in group:
            if response_ref:
                response = response_ref
                continue
            identity = (*key, next(copy_counter))
            is_response = response is None or identity == _response_identity(response)
            yield _build_page_record(
                identity, url, payload, None if is_response else response, date
            )


def _build_page_record(
    identity: tuple,
    url: str | None,
    payload: bytes,
    refers_to: Mapping | None,
    date: str,
) -> bytes:
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": identity[0],
    }
    if refers_to is None:
        return _serialize_record(
            "response", identity, date, headers, http_headers + payload
        )
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(_response_identity(refers_to)),
        "WARC-Refers-To-Target-URI": _target_uri(refers_to["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": refers_to["id_key"],
    }
    return _serialize_record(
        "revisit", identity, date, headers | revisit_headers, http_headers
    )


def _parse_page_record(
    headers: Mapping[str, str], block: bytes, payloads: bool
) -> tuple:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    record_type = headers["WARC-Type"]
    url = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"]
    if record_type == "response" and digest != _digest(payload):
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    size = int(http_headers.rpartition(b"Content-Length: ")[2])
    output_payload = payload if payloads and record_type == "response" else None
    return (
        page_id,
        None if url == MISSING_URL_PLACEHOLDER else url,
        record_type,
        refers_to,
        size,
        digest.removeprefix("sha1:"),
        output_payload,
    )


def _write_rolling_files(
    records: Iterator[bytes], folder: str, shard: int, date: str, file_bytes: int
) -> Iterator[tuple]:
    """Write compressed records, rolling over at ``file_bytes``, and yield one manifest row per file."""
    record = next(records, None)
    file_counter = count()
    while record:
        file_name = f"pages-{shard:05d}-{next(file_counter):05d}.warc.gz"
        n_records = 0
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _serialize_record(
            "warcinfo",
            (file_name, _digest(record)),
            date,
            headers,
            b"format: WARC File Format 1.1\r\n",
        )
        with shards.atomic_file(folder, file_name) as stream:
            size, checksum = stream.write(warcinfo), hashlib.sha256(warcinfo)
            while record and (not n_records or size + len(record) <= file_bytes):
                size += stream.write(record)
                checksum.update(record)
                record, n_records = next(records, None), n_records + 1
        yield shard, file_name, n_records, size, checksum.hexdigest()


def _serialize_record(
    record_type: str, identity: tuple, date: str, headers: Mapping, block: bytes
) -> bytes:
    """Serialize a record as one gzip member without a timestamp, omitting any header whose value is a null id."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(identity),
        "WARC-Date": date,
        **headers,
    }
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in fields.items()
        if value != NULL_ID_SENTINEL
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", GZIP_LEVEL, wbits=31
    )


def _response_identity(response: Mapping) -> tuple:
    return response["id_key"], response["content_key"], 0


def _record_id(identity: tuple) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, identity))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else MISSING_URL_PLACEHOLDER


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
