"""Corpus table loading, row keys, and column expressions for words and shingles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.datasets import dataset_path
from lakewright.llm.scratch import store
from lakewright.sources.files import scan_parquet

# Ids may be null or duplicated, so rows are keyed by their id plus a content hash.
ROW_KEY = ["id_key", "content_key"]
NULL_ID_SENTINEL = -(2**63)
# Above this many trusted ids, use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_IDS = 2_000_000


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` from a data directory."""
    return scan_parquet(spark, dataset_path(data_dir, name))


def row_key(
    id_col: Column | str = "doc_id", content_col: Column | str = "text"
) -> list[Column]:
    """Return the ``ROW_KEY`` columns. They are never null and sort by id, with null ids first."""
    id_key = F.coalesce(id_col, F.lit(NULL_ID_SENTINEL)).cast("bigint")
    return [id_key.alias("id_key"), F.xxhash64(content_col).alias("content_key")]


def id_from_row_key() -> Column:
    """Recover the original, nullable id from a row key."""
    return F.nullif(F.col("id_key"), F.lit(NULL_ID_SENTINEL))


def filter_by_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``how="semi"``) or drop (``how="anti"``) the documents that match a materialized table of row keys."""
    id_key, content_key = row_key(documents["doc_id"], documents["text"])
    return documents.join(
        keys, (id_key == keys["id_key"]) & (content_key == keys["content_key"]), how
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def split_on_whitespace(text: Column) -> Column:
    """Split the text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def shingle_at(words: Column, start: Column, width: int) -> Column:
    """Join up to ``width`` words with spaces, beginning at the zero-based index ``start``."""
    return F.array_join(F.slice(words, start + 1, width), " ")


def add_trusted_flag(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, trusted)`` per row. A document is trusted if any label for its id has ``quality`` 1."""
    trusted_ids = store(
        labels.filter(F.col("quality") == 1).select("doc_id").distinct(), "trusted-ids"
    )
    trusted_flags = trusted_ids.withColumn("trusted", F.lit(True)).hint(
        "broadcast" if trusted_ids.count() <= MAX_BROADCAST_IDS else "merge"
    )
    return (
        documents.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .fillna({"trusted": False})
    )
