"""Readers for externally delivered files, including hidden ones. A path may be a file, a directory or a glob pattern.

Spark's file sources silently skip files and directories whose names start with an underscore or a dot. To avoid losing
data, the landing path is listed first, and executors copy each hidden file to a visible staging path that is read
instead. All other files are read in place, and large ones are split across tasks as usual. Only files matching
``MARKER_FILE_PATTERNS`` or ``IN_PROGRESS_FILE_PATTERNS`` are excluded.
"""

import logging
import re
import shutil
from collections.abc import Collection, Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakewright.functions.casts import to_data_type
from lakewright.functions.delimited import split_csv_line
from lakewright.functions.logic import first_match
from lakewright.plans.parallelism import task_count
from lakewright.plans.workspace import (
    materialize,
    materialize_with_metrics,
    new_temp_path,
)
from lakewright.sources.files import NO_LOCAL_CHECKSUM_OPTIONS
from lakewright.sources.listing import Batches, list_recursive, iter_rows
from lakewright.sources.paths import as_uri, connect, glob_paths
from lakewright.sources.tables import quoted
from lakewright.sources.trees import text_batches, whole_file

# Non-data files created by writers: commit markers and logs, checksums, and temporary files.
MARKER_FILE_PATTERNS = (
    r"_SUCCESS",
    r"_spark_metadata",
    r"_(common_)?metadata",
    r"_(started|committed)_\d+",
    r"_temporary",
    r"\.spark-staging-[^/]*",
    r"\.DS_Store",
    r"\.[^/]*\.(crc|tmp)",
    r"[^/]*\._COPYING_",
)
# In-progress uploads that are renamed on completion. rsync adds a leading dot and a random six-character suffix.
IN_PROGRESS_FILE_PATTERNS = (
    r"\.[^/]+\.[^/.]+\.(?!snappy|ndjson|[0-9]{6})[A-Za-z0-9]{6}",
)
COPY_DIR_PREFIX = "visible-copy-of-"
COPY_FILE_PREFIX = "v"
# Lines containing only spaces and control characters are treated as blank.
NON_BLANK_PATTERN = r"[^\x00-\x20]"

_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_(?!(common_)?metadata[^/]*/)[^/=]*(/|\z))"

log = logging.getLogger(__name__)


def scan_landing_files(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str
) -> DataFrame:
    """Read files in JSON Lines, Parquet or another Spark format, failing on any malformed record.

    Subdirectories are read recursively, and those named ``column=value`` become partition columns.
    """

    def load(paths: list[str], **options: bool) -> DataFrame:
        return spark.read.load(
            paths,
            fmt,
            to_data_type(schema),
            mode="FAILFAST",
            **NO_LOCAL_CHECKSUM_OPTIONS,
            **options,
        )

    files, hidden_count = data_files(spark, path, counted=_is_hidden())
    partition_dir = F.regexp_extract("path", r"\A(?:[^/]+=[^/]*/)*", 0)
    if not files.filter(partition_dir != "").take(1):
        return load(
            _stage_hidden_files(path, files, hidden_count), recursiveFileLookup=True
        )
    target_path = F.concat(
        partition_dir,
        F.sha1(listed_file_path()),
        F.lit("-"),
        F.substring_index("path", "/", -1),
    )
    return reduce(
        DataFrame.unionByName,
        (
            load([root])
            for root in _stage_hidden_files(path, files, hidden_count, target_path)
        ),
    )


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read headerless CSV files and parse them with :func:`parse_csv_lines`."""
    return parse_csv_lines(
        to_csv_lines(
            spark.read.text(prepare_scan_paths(spark, path), recursiveFileLookup=True)
        ),
        schema,
    )


def parse_csv_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse non-blank ``(source_file, csv_line)`` rows into the fields of ``schema``, followed by ``source_file``.

    Empty, missing or unparseable fields become null, and extra fields are ignored. Malformed lines never raise an error.
    """
    fields = to_data_type(schema).fields
    # Use a generator so the split runs once; a plain column expression would be inlined into every downstream filter.
    split_fields = F.explode(
        F.array(split_csv_line(F.col("csv_line"), len(fields)))
    ).alias("fields")
    cast_exprs = (
        f"try_cast(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(fields)
    )
    records = lines.filter(F.col("csv_line").rlike(NON_BLANK_PATTERN)).select(
        split_fields, "source_file"
    )
    return records.selectExpr(*cast_exprs, "source_file")


def scan_csv_with_header(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV files with a header row using an explicit schema. ``options`` are passed to Spark's CSV reader."""
    reader = spark.read.options(escape='"', header=True, recursiveFileLookup=True)
    return reader.csv(prepare_scan_paths(spark, path), schema, **options)


def scan_csv_inferred(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from the values.

    ``text_columns`` are read as strings even if every value looks numeric, so '007' keeps its leading zeros.
    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = spark.read.options(
        escape='"', header=True, multiLine=multiline, recursiveFileLookup=True
    )
    paths = prepare_scan_paths(spark, path)
    inferred_schema = reader.csv(paths, inferSchema=True).schema
    fields = [
        StructField(f.name, StringType()) if f.name in text_columns else f
        for f in inferred_schema
    ]
    return reader.csv(paths, StructType(fields))


def read_lines_directly(spark: SparkSession, path: str) -> DataFrame:
    """Read every line as ``(source_file, csv_line)``, bypassing :func:`prepare_scan_paths` in order to cross-check it.

    The files that Spark actually scans are reconciled with the listing. Skipped files are read from
    staged copies, and non-data files are excluded. Large files are split across tasks.
    """
    listed_files = data_files(spark, path)[0].select(
        "root", "path", listed_file_path().alias("file")
    )
    text_df = spark.read.text(path, recursiveFileLookup=True).select(
        "value", "_metadata", "_metadata.file_path"
    )
    scanned_files = (
        text_df.select("file_path")
        .distinct()
        .withColumn("file", _normalize_uri(F.col("file_path")))
    )
    is_skipped = F.isnull("file_path")
    is_unlisted = F.isnull("path")
    mismatches = listed_files.join(scanned_files, "file", "full").filter(
        is_skipped | is_unlisted
    )
    files, counts = materialize_with_metrics(
        mismatches, skipped=F.count_if(is_skipped), surplus=F.count_if(is_unlisted)
    )
    if counts["surplus"]:
        text_df = text_df.join(
            materialize(files.filter(is_unlisted).select("file_path")),
            "file_path",
            "anti",
        )
    if not counts["skipped"]:
        return to_csv_lines(text_df)
    staging_dir = _copy_to_staging(files.filter(is_skipped), counts["skipped"])
    return to_csv_lines(text_df).unionByName(
        to_csv_lines(spark.read.text(staging_dir, recursiveFileLookup=True))
    )


def to_csv_lines(text_df: DataFrame) -> DataFrame:
    """Project a batch or streaming read of text files to ``(source_file, csv_line)``."""
    return text_df.select(
        file_name().alias("source_file"), F.col("value").alias("csv_line")
    )


def file_name() -> Column:
    """Return the base name of each row's source file, resolving staged copies to their original name."""
    name = F.col("_metadata.file_name")
    is_copy = F.col("_metadata.file_path").contains(f"/{COPY_DIR_PREFIX}")
    decoded = _percent_decode(name)
    return F.when(
        is_copy, F.substr(decoded, F.lit(len(COPY_FILE_PREFIX) + 1))
    ).otherwise(decoded)


def data_files(
    spark: SparkSession,
    path: str,
    unfinished: Sequence[str] = IN_PROGRESS_FILE_PATTERNS,
    counted: Column | bool = True,
) -> tuple[DataFrame, int]:
    """Return the listing of data files under ``path`` and the number that match the ``counted`` condition.

    A glob pattern may have no matches yet, but a literal path must exist. A directory that cannot be listed fails the read.
    """
    if not (roots := glob_paths(spark, path)) and not re.search(r"[*?\[{]", path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    is_excluded = matches_name_patterns([*MARKER_FILE_PATTERNS, *unfinished])
    listing_error = F.raise_error(
        F.format_string("The folder %s/%s cannot be listed", "root", "path")
    )
    is_data = first_match(
        [(is_excluded, False), (F.col("kind") == "closed folder", listing_error)],
        F.col("kind") != "folder",
    )
    entries, count = list_recursive(spark, roots, is_data & counted)
    for (in_progress_path,) in (
        entries.filter(is_excluded & ~matches_name_patterns(MARKER_FILE_PATTERNS))
        .select("path")
        .take(1)
    ):
        log.warning(
            "Leaving out the unfinished uploads in %s, such as %s",
            path,
            in_progress_path,
        )
    return entries.filter(is_data), count


def listed_file_path() -> Column:
    """Return the normalized full path of a listing entry, independent of the root it was found under."""
    return F.concat_ws("/", F.rtrim(_normalize_uri(F.col("root")), F.lit("/")), "path")


def prepare_scan_paths(spark: SparkSession, path: str) -> list[str]:
    """Stage any hidden files and return the paths Spark must read to cover every data file under ``path``."""
    return _stage_hidden_files(path, *data_files(spark, path, counted=_is_hidden()))


def matches_name_patterns(patterns: Sequence[str]) -> Column:
    """Return whether any component of an entry's relative path fully matches one of the regular expressions."""
    return F.col("path").rlike(rf"(\A|/)({'|'.join(patterns)})(/|\z)")


def _is_hidden() -> Column:
    return F.col("path").rlike(_HIDDEN_PATH_PATTERN)


def _stage_hidden_files(
    path: str, files: DataFrame, hidden_count: int, target_path: Column | None = None
) -> list[str]:
    return (
        [path, _copy_to_staging(files.filter(_is_hidden()), hidden_count, target_path)]
        if hidden_count
        else [path]
    )


def _copy_to_staging(
    files: DataFrame, file_count: int, target_path: Column | None = None
) -> str:
    """Copy each file to ``target_path`` within a new staging directory, and return that directory.

    The default target path lets :func:`file_name` recover the original file name.
    """
    spark = files.sparkSession
    name = F.substring_index("path", "/", -1)
    if target_path is None:
        target_path = F.concat(
            F.lit(COPY_DIR_PREFIX),
            F.sha1(listed_file_path()),
            F.lit(f"/{COPY_FILE_PREFIX}"),
            name,
        )
    staging_dir = new_temp_path(spark, "copies")
    to_copy = files.select("root", "path", target_path.alias("place")).repartition(
        min(file_count, task_count(spark)), "path"
    )
    copied = to_copy.mapInArrow(
        partial(_copy_files, as_uri(spark, staging_dir)), "path string"
    )
    copied.write.save(format="noop", mode="append")
    return staging_dir


def _percent_decode(encoded: Column) -> Column:
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)


def _normalize_uri(uri: Column) -> Column:
    """Strip the scheme from a URI and percent-decode its host and path."""
    return _percent_decode(F.regexp_replace(uri, r"\A[^:/]+:(//)?", ""))


def _copy_files(copies: str, batches: Batches) -> Batches:
    cached_connect = cache(connect)
    target_fs, target_base = connect(copies)

    def copy_file(root: str, path: str, target_path: str) -> tuple:
        (source_fs, source_base), target = (
            cached_connect(root),
            f"{target_base}/{target_path}",
        )
        target_fs.create_dir(target.rpartition("/")[0])
        with source_fs.open_input_file(f"{source_base}/{path}") as source, whole_file(
            target_fs, target
        ) as stream:
            shutil.copyfileobj(source, stream)
        return (path,)

    return text_batches((copy_file(*row) for row in iter_rows(batches)), ["path"])
