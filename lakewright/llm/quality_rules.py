"""Quality filtering based on text statistics and on similarity to trusted text relative to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. A trusted target set and the raw corpus each define a
multinomial over the buckets, and a document's score is its mean log-likelihood ratio per n-gram, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023). A fixed threshold replaces their resampling
step, so identical texts always get the same result.

All checks are column expressions, evaluated row by row without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.collections import typed_literal
from lakewright.functions.logic import is_true, let, make_struct
from lakewright.llm.corpus import shingle_at, sanitize_text, split_on_whitespace
from lakewright.llm.scratch import store

BUCKET_BITS = 17
PRIOR_COUNT = 0.5
MIN_DEVIATIONS = 3.0
# Drop a document if its average n-gram is about 10% less likely in trusted text than in the corpus.
MIN_SCORE = -0.1

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20


def fit_log_ratios(
    texts: DataFrame,
    trusted: Column,
    raw: Column | bool = True,
    min_deviations: float = MIN_DEVIATIONS,
) -> list[float]:
    """Return each bucket's log probability ratio between the ``trusted`` rows and the ``raw`` rows.

    A row may be in both sets. All n-grams are counted, and one value per bucket is collected to the driver. Raw counts
    are scaled to the trusted total, then both are smoothed with ``PRIOR_COUNT``. Counts within ``min_deviations``
    standard deviations of sampling noise are treated as equal; otherwise a small target set would penalize good
    documents just for being absent from it. If either set has no words, all ratios are 0.
    """
    source_flags = is_true(trusted).cast("int").alias("trusted"), is_true(
        F.lit(raw)
    ).cast("int").alias("raw")
    unigram_hash = F.xxhash64("word")
    previous_word = F.get("words", F.col("at") - 1)
    bigram_hash = F.when(
        F.col("at") > 0,
        _combine_hashes(F.xxhash64(previous_word), unigram_hash, BUCKET_BITS),
    )
    counts = (
        texts.select(*source_flags, split_on_whitespace(sanitize_text()).alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .filter(F.col("at") >= 0)
        .select(
            "trusted",
            "raw",
            F.explode(
                F.array(_get_hash_bucket(unigram_hash), _get_hash_bucket(bigram_hash))
            ).alias("bucket"),
        )
        .filter(F.col("bucket") >= 0)
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))
        .transform(store, "n-gram-counts")
    )
    scale = counts.agg(F.try_divide(F.sum("trusted"), F.sum("raw"))).first()[0]
    observed = F.col("trusted")
    expected = F.col("raw") * F.lit(scale)
    significant_buckets = counts.filter(
        F.abs(observed - expected)
        > min_deviations * F.sqrt(F.greatest(observed, expected))
    )
    ratio_entry = F.struct(
        "bucket", F.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    )
    log_ratios = significant_buckets.agg(
        F.map_from_entries(F.collect_list(ratio_entry))
    ).first()[0]
    return [log_ratios.get(bucket, 0.0) for bucket in range(2**BUCKET_BITS)]


def assess_quality(
    documents: DataFrame, log_ratios: Sequence[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and the following quality metrics for each row:

    * ``n_words`` and ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them;
    * ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by a five-word window that occurs more than once in the text;
    * ``base_failed``: whether the text has fewer than 10 words or more than 20% of them are in such repeats;
    * ``kept``: whether the base rules passed and ``score``, the mean log ratio, is at least ``min_score``.

    A null or empty text gets zero for every metric and fails.
    """
    return _apply_quality_checks(
        documents, F.col("doc_id"), log_ratios, min_score
    ).withColumnRenamed("carried", "doc_id")


def drop_low_quality(
    documents: DataFrame, log_ratios: Sequence[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    return (
        _apply_quality_checks(documents, F.struct("*"), log_ratios, min_score)
        .filter("kept")
        .select("carried.*")
    )


def _apply_quality_checks(
    documents: DataFrame,
    passthrough: Column,
    log_ratios: Sequence[float],
    min_score: float,
) -> DataFrame:
    text, words, unigrams, bigrams, lines = map(
        F.col, ("text", "words", "singles", "pairs", "lines")
    )
    ratio_lookup = typed_literal(
        [round(ratio, 4) for ratio in log_ratios], "array<double>"
    )
    log_ratio_sum = F.aggregate(
        F.concat(unigrams, bigrams),
        F.lit(0.0),
        lambda acc, ngram: acc + ratio_lookup[_get_hash_bucket(ngram)],
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    with_metrics = (
        documents.select(passthrough.alias("carried"), sanitize_text().alias("text"))
        .withColumns(
            {
                "words": split_on_whitespace(text),
                "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            }
        )
        .withColumn("singles", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(
            "pairs", _combine_hashes_at_distance(unigrams, unigrams, 1, BUCKET_BITS)
        )
        .withColumn(
            "windows",
            _combine_hashes_at_distance(bigrams, bigrams, REPEAT_WIDTH - 2, 7),
        )
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn(
            "score", log_ratio_sum / F.greatest(2 * F.size(words) - 1, F.lit(1))
        )
    )
    n_words, score = F.col("n_words"), F.col("score")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    result = F.struct(
        *counts,
        base_failed.alias("base_failed"),
        (~base_failed & (score >= min_score)).alias("kept"),
        score
    )
    # The generator blocks predicate pushdown, so each expression runs once instead of being copied into a later filter.
    return with_metrics.select("carried", F.inline(F.array(result)))


def _get_hash_bucket(ngram_hash: Column) -> Column:
    return ngram_hash.bitwiseAND(2**BUCKET_BITS - 1)


def _combine_hashes(left: Column, right: Column, shift: int) -> Column:
    """Combine two hashes into one order-sensitive hash."""
    return F.shiftrightunsigned(left, shift).bitwiseXOR(right)


def _combine_hashes_at_distance(
    left_hashes: Column, right_hashes: Column, distance: int, shift: int
) -> Column:
    """Combine ``left_hashes[i]`` with ``right_hashes[i + distance]`` for every ``i`` where the latter exists."""
    count = F.greatest(F.size(right_hashes) - distance, F.lit(0))
    aligned = F.slice(left_hashes, 1, count), F.slice(right_hashes, distance + 1, count)
    return F.zip_with(*aligned, lambda left, right: _combine_hashes(left, right, shift))


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Sorting the items must order them by ``key``."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(words: Column, window_hashes: Column) -> Column:
    """Count the words in repeated windows. Hashes of the first and last bigram find candidates; words verify them."""
    packed_windows = F.transform(
        window_hashes,
        lambda window_hash, pos: F.shiftleft(window_hash, 32).bitwiseOR(pos),
    )
    candidates = _filter_duplicates_by_key(
        packed_windows, lambda packed: F.shiftright(packed, 32)
    )
    candidate_starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(2**32 - 1).cast("int")
    )
    candidate_shingles = F.transform(
        candidate_starts,
        lambda pos: make_struct(words=shingle_at(words, pos, REPEAT_WIDTH), at=pos),
    )

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = F.transform(
            starts,
            lambda pos, i: F.least(F.get(starts, i + 1) - pos, F.lit(REPEAT_WIDTH)),
        )
        return F.aggregate(covered_lengths, F.lit(0), lambda acc, length: acc + length)

    repeat_starts = F.sort_array(
        _filter_duplicates_by_key(candidate_shingles, lambda shingle: shingle["words"])[
            "at"
        ]
    )
    return F.when(
        _count_duplicates(window_hashes) > 0, let(repeat_starts, count_covered_words)
    ).otherwise(0)
