"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mask secrets, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. All but the last preserve their input columns, so a stage can also be run on its own. Every stage
follows the :mod:`lakewright.llm` conventions for nulls, duplicate rows and extra columns. Empty input yields no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.byte_bpe import encode_documents
from lakewright.llm.corpus import load, add_trusted_flag
from lakewright.llm.decontamination import drop_contaminated
from lakewright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from lakewright.llm.quality_rules import drop_low_quality, fit_log_ratios
from lakewright.llm.queries import BYTE_RANKS_FILE
from lakewright.llm.scratch import store_with_cleanup
from lakewright.llm.secrets import (
    fit_randomness_model,
    build_training_samples,
    redact_secrets,
)
from lakewright.llm.tokens import tokenizer_file

MASK = "[SECRET]"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or dissimilar to those labelled as trusted."""
    return drop_low_quality(
        docs,
        fit_log_ratios(
            add_trusted_flag(docs, load(spark, sf_dir, "labels")), F.col("trusted")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Null and empty texts are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``MASK`` and update an integer ``n_chars`` on masked rows. Other values are unchanged."""
    masked = redact_secrets(
        docs, fit_randomness_model(build_training_samples(docs)), MASK
    )
    if (dtype := dict(docs.dtypes).get("n_chars")) not in ("int", "bigint"):
        return masked
    length = F.when(
        F.col("text").contains(MASK), F.length("text").cast(dtype)
    ).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)``: the token ids and a SHA-256 digest of the decoded bytes.

    Every row is encoded; null or empty text produces no token ids.
    """
    encoded = encode_documents(docs, tokenizer_file(BYTE_RANKS_FILE), round_trip=True)
    return encoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each output as Parquet in the shared directory.

    Once a stage's output is written, its intermediate data and the previous stage's output are deleted.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return load(spark, sf_dir, "documents")
        name, stage = PIPELINE_STAGES[num_stages - 1]
        return store_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(PIPELINE_STAGES))
