"""Predefined queries that apply each operator to a full table in a data directory.

When an operator's output is as large as the corpus, its query returns per-document sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.logic import is_true
from lakewright.llm.byte_bpe import encode_documents
from lakewright.llm.conversations import repair_conversations
from lakewright.llm.corpus import load, add_trusted_flag
from lakewright.llm.cross_entropy import cross_entropy_difference
from lakewright.llm.decontamination import flag_contamination
from lakewright.llm.discriminant import (
    extract_document_features,
    fit_discriminant,
    score_documents,
)
from lakewright.llm.infilling import fill_in_middle, restore_text
from lakewright.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from lakewright.llm.packing import tokenize_into_pieces, pack_pieces
from lakewright.llm.quality_rules import assess_quality, fit_log_ratios
from lakewright.llm.repeats import maximal_repeats, remove_repeats
from lakewright.llm.scratch import store
from lakewright.llm.secrets import (
    SECRET_PATTERNS,
    fit_randomness_model,
    build_training_samples,
    scan_secrets,
)
from lakewright.llm.token_planes import read_token_planes, write_token_planes
from lakewright.llm.tokens import tokenizer_file
from lakewright.llm.warc import read_warc, write_warc
from lakewright.plans.workspace import new_temp_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
END_OF_PACKED_DOCUMENT_ID = 1
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def token_plane_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token id planes, then read back each document's offset, token count and checksum."""
    documents = load(spark, data_dir, "documents")
    output_dir = new_temp_path(spark, "token-planes")
    write_token_planes(
        documents,
        output_dir,
        tokenizer_file(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return read_token_planes(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference; lower means closer to the trusted set than to the corpus."""
    documents = add_trusted_flag(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    return cross_entropy_difference(documents, F.col("trusted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those matching known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    documents = load(spark, data_dir, "documents")
    return scan_secrets(
        documents, fit_randomness_model(build_training_samples(documents))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(words=3, threshold=0.85)
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    documents = load(spark, data_dir, "documents")
    encoded = encode_documents(
        documents, tokenizer_file(BYTE_RANKS_FILE), packed=True, round_trip=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, excluding the ``held_out`` fold (20%) from training.

    A document counts once per distinct label. A document with a null id has no label and is not held out.
    """
    is_held_out = is_true(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0)
    features = store(
        extract_document_features(load(spark, data_dir, "documents")),
        "document-statistics",
    )
    train_labels = (
        load(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = fit_discriminant(
        features.join(store(train_labels.distinct(), "labels"), "doc_id")
    )
    scores = score_documents(features, model)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result, using documents labelled good as the target set."""
    documents = load(spark, data_dir, "documents")
    with_trusted_flag = add_trusted_flag(documents, load(spark, data_dir, "labels"))
    return assess_quality(
        documents, fit_log_ratios(with_trusted_flag, F.col("trusted"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains a benchmark item and report which item matched."""
    return flag_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes, returning each document's removed byte count and a digest of the rest."""
    return remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least 200 bytes, with its length and occurrence count."""
    return maximal_repeats(load(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each page's record."""
    output_dir = new_temp_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences, returning each piece's offset in its document and its sequence."""
    documents = load(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        documents,
        tokenizer_file(WORD_TOKENIZER_FILE),
        END_OF_PACKED_DOCUMENT_ID,
        by_word=True,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to each document, returning its form, segment lengths, and output and restored digests."""
    output = F.col("output")
    return fill_in_middle(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restore_text(output, F.col("form")), 256).alias("restored_sha256"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations after minimum-cost repair, each with the edit that produced it."""
    return repair_conversations(load(spark, data_dir, "conversations")).turns()
