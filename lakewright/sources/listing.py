"""Paginated recursive directory listing that limits each process to a page of entries, even for very large directories.

A listing has one ``(root, path, kind, size, modified)`` row per entry. ``path`` is relative to the ``root`` directory,
``modified`` is in Unix epoch seconds, and ``kind`` is one of:

* ``file``, or ``named file`` for a root that is itself a file;
* ``folder`` for a directory deferred to a later pass, which adds its entries to the listing;
* ``closed folder`` for a directory that cannot be listed.

Tasks paginate listings on local and mounted file systems. On remote storage they can only list a directory in full, and
only the Spark driver has a paginating client. In that case the driver lists the roots and tasks list the subdirectories.
"""

import os
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakewright.plans.paging import paginate
from lakewright.plans.workspace import materialize_with_metrics, new_temp_path
from lakewright.sources.files import scan_parquet
from lakewright.sources.paths import as_uri, connect, resolve_path

ENTRIES_PER_PAGE = 20_000
MAX_LISTINGS_PER_FOLDER = 64
# Non-retryable errors. Any other error fails the task, which Spark then retries.
PERMANENT_ERRORS = (
    PermissionError,
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
)

_ENTRY_SCHEMA = pa.schema(
    dict(
        root=pa.string(),
        path=pa.string(),
        kind=pa.string(),
        size=pa.int64(),
        modified=pa.float64(),
    )
)
Batches = Iterator[pa.RecordBatch]
# Yields (name, size, modification time) for each entry in a directory. Size and time are None for subdirectories.
DirectoryLister = Callable[[str], Iterator[tuple[str, int | None, float | None]]]


def list_recursive(
    spark: SparkSession, roots: Sequence[str], counted: Column | None = None
) -> tuple[DataFrame, int]:
    """Return all entries under ``roots`` and the number that match the ``counted`` condition.

    A tree with few directories that fits in one page needs no Spark job. Otherwise, each task lists a bounded number of
    directories per input row. The remaining subdirectories are repartitioned, so a skewed tree still uses all tasks.
    """
    is_folder = F.col("kind") == "folder"
    conditions = {
        "counted": F.lit(True) if counted is None else counted,
        "folders": is_folder,
    }
    listing, counts = _gathered(spark, _list_on_driver(spark, roots), conditions)
    listings, count = [listing], counts["counted"]
    while counts["folders"]:
        num_tasks = min(counts["folders"], spark.sparkContext.defaultParallelism)
        children = (
            listing.where(is_folder)
            .repartition(num_tasks, "root", "path")
            .mapInArrow(_list_folders, listing.schema)
        )
        listing, counts = materialize_with_metrics(
            children, **{name: F.count_if(cond) for name, cond in conditions.items()}
        )
        listings.append(listing)
        count += counts["counted"]
    return reduce(DataFrame.unionByName, listings), count


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Iterate over the rows of Arrow record batches as tuples."""
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _list_on_driver(spark: SparkSession, roots: Sequence[str]) -> Iterator[tuple]:
    """List the first roots on the driver: all direct children of remote roots, and up to one page in total for the rest."""
    capacity = ENTRIES_PER_PAGE
    for index, (uri, root) in enumerate(
        sorted({as_uri(spark, root): root for root in roots}.items())
    ):
        deferred = [(uri, "", "folder", None, None)]
        if index >= MAX_LISTINGS_PER_FOLDER:
            yield from deferred
        elif file_entry := _get_single_file_entry(uri):
            yield file_entry
        elif not _tasks_can_page(connect(uri)[0]):
            yield from _walk_folders(
                partial(_list_hadoop_entries, spark, root), uri, "", folders=1
            )
        else:
            entries = list(
                islice(_walk_folders(_make_lister(uri), uri, ""), capacity + 1)
            )
            yield from entries if len(entries) <= capacity else deferred
            capacity = max(capacity - len(entries), 0)


def _gathered(
    spark: SparkSession, entries: Iterator[tuple], conditions: dict[str, Column]
) -> tuple[DataFrame, dict]:
    """Return the entries as a DataFrame, with a count per condition. Multi-page listings spill to shared storage."""
    pages = (
        spark.createDataFrame(pa.table(_to_record_batch(page)))
        for page in paginate(entries, ENTRIES_PER_PAGE)
    )
    first_pages = list(islice(pages, 2)) or [
        spark.createDataFrame(_ENTRY_SCHEMA.empty_table())
    ]
    if len(first_pages) == 1:
        return first_pages[0], {
            name: len(first_pages[0].where(cond).select("kind").collect())
            for name, cond in conditions.items()
        }
    spill_dir = new_temp_path(spark, "listing")
    for page in chain(first_pages, pages):
        page.coalesce(1).write.parquet(spill_dir, "append")
    listing = scan_parquet(spark, spill_dir, from_arrow_schema(_ENTRY_SCHEMA))
    return (
        listing,
        listing.agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        .first()
        .asDict(),
    )


def _to_record_batch(entries: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(_ENTRY_SCHEMA)))


def _list_folders(batches: Batches) -> Batches:
    get_lister = cache(_make_lister)

    def list_entries(root: str, path: str) -> Iterable[tuple]:
        return (
            [file]
            if not path and (file := _get_single_file_entry(root))
            else _walk_folders(get_lister(root), root, path)
        )

    entries = (
        entry
        for root, path, *_ in iter_rows(batches)
        for entry in list_entries(root, path)
    )
    return map(_to_record_batch, paginate(entries, ENTRIES_PER_PAGE))


def _get_single_file_entry(root: str) -> tuple | None:
    file_system, base = connect(root)
    if (info := file_system.get_file_info(base)).is_file:
        return (
            posixpath.dirname(root),
            info.base_name,
            "named file",
            info.size,
            info.mtime.timestamp(),
        )
    return None


def _walk_folders(
    lister: DirectoryLister,
    root: str,
    start: str,
    folders: int = MAX_LISTINGS_PER_FOLDER,
) -> Iterator[tuple]:
    """Walk up to ``folders`` directories breadth-first from ``start``, yielding files and unvisited subdirectories."""
    queue, enqueued_count = deque([start]), 1
    while queue:
        folder = queue.popleft()
        try:
            for name, size, modified in lister(folder):
                if size is None and enqueued_count < folders:
                    queue.append(posixpath.join(folder, name))
                    enqueued_count += 1
                else:
                    yield root, posixpath.join(folder, name), (
                        "folder" if size is None else "file"
                    ), size, modified
        except PERMANENT_ERRORS:
            yield root, folder, "closed folder", None, None


def _tasks_can_page(file_system: fs.FileSystem) -> bool:
    return isinstance(file_system, fs.LocalFileSystem)


def _make_lister(root: str) -> DirectoryLister:
    file_system, base = connect(root)
    return (
        partial(_list_local_entries, base)
        if _tasks_can_page(file_system)
        else partial(_list_arrow_entries, file_system, base)
    )


def _list_local_entries(base: str, folder: str) -> Iterator[tuple]:
    with os.scandir(posixpath.join(base, folder)) as entries:
        for entry in entries:
            try:
                if entry.is_dir():
                    yield entry.name, None, None
                elif entry.is_file():
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime
            except FileNotFoundError:
                # An upload was renamed to its final name during the listing.
                continue


def _list_arrow_entries(
    file_system: fs.FileSystem, base: str, folder: str
) -> Iterator[tuple]:
    for info in file_system.get_file_info(
        fs.FileSelector(posixpath.join(base, folder))
    ):
        if info.type == fs.FileType.Directory:
            yield info.base_name, None, None
        elif info.is_file:
            yield info.base_name, info.size, info.mtime.timestamp()


def _list_hadoop_entries(
    spark: SparkSession, root: str, folder: str
) -> Iterator[tuple]:
    file_system, path = resolve_path(spark, posixpath.join(root, folder))
    statuses = file_system.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        size_and_mtime = (
            (None, None)
            if status.isDirectory()
            else (status.getLen(), status.getModificationTime() / 1000)
        )
        yield status.getPath().getName(), *size_and_mtime
