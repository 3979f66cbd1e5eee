"""Detect benchmark items in documents, ignoring case and punctuation and tolerating a few changed words.

1. Each item is assigned a window size close to its own length from ``WINDOW_CONFIGS``. Every window of that size in the
   item and in the documents is fingerprinted with a 64-bit SimHash of its words.
2. Each fingerprint is split into four blocks. Two fingerprints within Hamming distance ``radius`` differ in at most
   ``radius // 4`` bits of some block. The index therefore holds all such variants of each item block, and an equi-join
   on blocks finds every pair within the radius (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
   Hashing", 2012).
3. Around each candidate pair, the passage at every position is compared with the item exactly, using running sums.

Without a ``radius``, an inverted index of the items' shingles replaces the first two steps. It has no false negatives,
so it is the baseline for measuring their recall. It also suits very large benchmarks, whose fingerprints would cause
too many block collisions.

The implementation uses only DataFrame operations.
"""

from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.collections import typed_literal
from lakewright.functions.logic import let, make_struct
from lakewright.llm.corpus import (
    ROW_KEY,
    filter_by_key,
    row_key,
    shingle_at,
    sanitize_text,
)
from lakewright.llm.scratch import store, store_with_cleanup
from lakewright.plans.skew import many_to_many_join, merge_join, skew_join


class WindowConfig(NamedTuple):
    """Sliding windows of ``size`` words, with a stride of ``step`` in documents and a stride of 1 in items.

    The size is odd, so the majority vote on a bit is never tied. With ``context``, a short word is hashed together with
    the preceding word. Otherwise articles and prepositions would make unrelated windows look similar.
    """

    size: int
    step: int = 1
    context: bool = True

    @property
    def min_words(self) -> int:
        """Minimum length at which an unmodified item shares a window with its document at any alignment."""
        return self.size + self.step - 1 + self.context


# Each item uses the last config it is long enough for. Each config in use costs one pass over the corpus. For a larger
# window, Spark would generate a method too long for the JVM to compile, which is ten times slower.
WINDOW_CONFIGS = (
    WindowConfig(1, context=False),
    *map(WindowConfig, (1, 3, 5, 7, 11)),
    WindowConfig(17, 2),
    WindowConfig(25, 3),
    WindowConfig(33, 4),
)
SHORT_WORD_LENGTH = 3
HAMMING_RADIUS = 11
BLOCKS, BLOCK_BITS = 4, 16
SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.5
# Each index entry is four numbers. Larger indexes use a shuffle join instead of a broadcast join.
MAX_BROADCAST_ENTRIES = 2_000_000
# Maximum number of key ranges to broadcast (three numbers each), regardless of the number of candidate documents.
KEY_RANGES = 1_000_000
# A region covers the passages of ``length`` words (the item's length) that start in ``[first, first + length)``.
REGION_KEY = [*ROW_KEY, "item", "length", "first"]


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int | None = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return ``similarity`` and ``first_word`` per document row key and matching item of ``benchmark(item_id, text)``.

    Words are runs of letters and digits. The similarity is the weighted Jaccard index between the shingle sets of the
    item and of the best-matching passage of the same length; ties go to the earliest passage. An item shingle's weight
    is 1 over the number of items containing it, so shared templates count for little. Other shingles have weight 1.

    An unmodified item is always found, and an edited one is found if any of its windows stays within ``radius``. With
    ``radius=None``, every passage that reaches ``min_similarity`` is found. Items with identical words are deduplicated
    to their smallest id, and items without words match nothing.
    """
    tokenized = benchmark.select("item_id", _normalize_words().alias("words")).filter(
        F.size("words") > 0
    )
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = store(
        deduplicated.withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    item_shingles = store(
        _compute_shingle_weights(items, shingle_words), "benchmark-shingles"
    )

    def find_regions() -> DataFrame:
        if radius is None:
            return _find_regions_by_shingles(
                documents,
                item_shingles,
                shingle_words,
                min_similarity,
                max_broadcast_entries,
            )
        return _find_regions_by_fingerprints(
            documents, items, radius, max_broadcast_entries
        )

    scored = _compute_passage_similarity(
        documents,
        store_with_cleanup(find_regions, "benchmark-candidates"),
        item_shingles,
        shingle_words,
    )
    best = F.max(
        make_struct(similarity=F.col("similarity"), earliness=-F.col("first_word"))
    ).alias("best")
    matches = (
        scored.groupBy(*ROW_KEY, "item", "item_id")
        .agg(best)
        .filter(F.col("best.similarity") >= min_similarity)
    )
    columns = (
        *ROW_KEY,
        "item_id",
        "best.similarity",
        (-F.col("best.earliness")).alias("first_word"),
    )
    return store(matches.select(*columns), "benchmark-matches")


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, similarity)`` per row; see :func:`find_benchmark_matches`.

    The last two columns describe the most similar item, with ties broken by smallest id. They are null and 0 for a
    clean document, including one without text.
    """
    best_item_id = F.min(
        make_struct(distance=-F.col("similarity"), item_id=F.col("item_id"))
    )["item_id"]
    match_summary = (
        find_benchmark_matches(documents, benchmark, **options)
        .groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    joined = documents.select("doc_id", *row_key()).join(
        store(match_summary, "contaminated"), ROW_KEY, "left"
    )
    return joined.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which :func:`find_benchmark_matches` finds an item, preserving all columns."""
    return filter_by_key(
        documents, find_benchmark_matches(documents, benchmark, **options), "anti"
    )


def compute_window_fingerprints(
    hashed: DataFrame, size: int, step: int = 1
) -> DataFrame:
    """Return ``(..., at, fingerprint)`` for every ``step``-th window of ``size`` elements of the ``hashes`` array.

    A fingerprint is the bitwise majority of the window's hashes. The 64 counters are bit-sliced: each column holds one
    binary digit of all of them, and adders reduce columns of equal weight until one per weight remains. This takes
    five operations per hash rather than two per bit.
    """
    passthrough_cols = [*hashed.drop("hashes").columns, "at"]
    last_start = F.size("hashes") - size
    windows = hashed.filter(last_start >= 0).withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_start, F.lit(step)))
    )
    digits = [
        [
            F.coalesce(F.get("hashes", F.col("at") + offset), F.lit(0))
            for offset in range(size)
        ]
    ]
    while any(len(columns) > 1 for columns in digits):
        names = [
            [f"digit_{bit_pos}_{n}" for n in range(len(columns))]
            for bit_pos, columns in enumerate(digits)
        ]
        windows = windows.select(
            *passthrough_cols,
            *(c.alias(name) for c, name in zip(sum(digits, []), sum(names, []))),
        )
        digits = _apply_adder_layer(
            [list(map(F.col, digit_names)) for digit_names in names]
        )[: size.bit_length()]
    return windows.select(
        *passthrough_cols,
        _bits_with_min_count(sum(digits, []), size // 2 + 1).alias("fingerprint"),
    )


def join_within_hamming_radius(
    windows: DataFrame, item_windows: DataFrame, radius: int, max_broadcast_entries: int
) -> DataFrame:
    """Join rows whose ``fingerprint`` and ``wanted`` differ in at most ``radius`` bits, once per matching block."""
    flipped_bits = (
        bits
        for n in range(radius // BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n)
    )
    flip_masks = [sum(1 << bit for bit in bits) for bits in flipped_bits]
    index = (
        item_windows.withColumn("block", F.explode(_split_fingerprint_blocks("wanted")))
        .withColumn("change", F.explode(typed_literal(flip_masks, "array<int>")))
        .select(
            *item_windows.columns,
            F.col("block").bitwiseXOR(F.col("change")).alias("block"),
        )
    )
    probes = windows.withColumn(
        "block", F.explode(_split_fingerprint_blocks("fingerprint"))
    )
    if item_windows.count() * BLOCKS * len(flip_masks) <= max_broadcast_entries:
        pairs = probes.join(F.broadcast(index), "block")
    else:
        pairs = many_to_many_join(probes, index, ["block"])
    return pairs.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("wanted"))) <= radius
    ).drop("block")


def _normalize_words() -> Column:
    """Split the text into upper-case words. Unlike lower-casing, this also makes the German sharp s match 'SS'."""
    return F.regexp_extract_all(
        F.upper(sanitize_text()), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def _compute_word_hashes(words: Column, context: bool) -> Column:
    def hash_all(word_array: Column) -> Column:
        def hash_word(word: Column, pos: Column) -> Column:
            return F.xxhash64(
                word,
                F.when(
                    F.lit(context) & (F.length(word) <= SHORT_WORD_LENGTH),
                    F.get(word_array, pos - 1),
                ),
            )

        return F.transform(word_array, hash_word)

    return let(words, hash_all).alias("hashes")


def _apply_adder_layer(digits: list[list[Column]]) -> list[list[Column]]:
    """Apply one layer of adders, each reducing up to three columns of equal weight to a sum and a carry column."""
    outputs = [[] for _ in range(len(digits) + 1)]
    lower_digits_reduced = True
    for bit_pos, columns in enumerate(digits):
        pending = list(columns)
        while len(pending) >= 3:
            a, b, c, *pending = pending
            outputs[bit_pos].append(a.bitwiseXOR(b).bitwiseXOR(c))
            outputs[bit_pos + 1].append(
                a.bitwiseAND(b).bitwiseOR(a.bitwiseXOR(b).bitwiseAND(c))
            )
        if len(columns) == 2 and lower_digits_reduced:
            a, b, *pending = pending
            outputs[bit_pos].append(a.bitwiseXOR(b))
            outputs[bit_pos + 1].append(a.bitwiseAND(b))
        outputs[bit_pos] += pending
        lower_digits_reduced &= len(columns) == 1
    return [columns for columns in outputs if columns]


def _bits_with_min_count(digits: list[Column], min_count: int) -> Column:
    """Return a mask of the bits whose counter is at least ``min_count``. ``digits`` is least significant first."""
    mask = F.lit(-1).cast("bigint")
    for bit_pos, digit in enumerate(digits):
        mask = (
            digit.bitwiseAND(mask)
            if min_count >> bit_pos & 1
            else digit.bitwiseOR(mask)
        )
    return F.lit(0).cast("bigint") if min_count >> len(digits) else mask


def _split_fingerprint_blocks(fingerprint: str) -> Column:
    """Split a fingerprint into blocks, each tagged with its block index in the high bits."""
    blocks = (
        f"({fingerprint} >>> {n * BLOCK_BITS}) & {2**BLOCK_BITS - 1} | {n << BLOCK_BITS}"
        for n in range(BLOCKS)
    )
    return F.array(*map(F.expr, blocks))


def _get_region_start(start: Column) -> Column:
    """Return the ``first`` position of the region containing the passage that begins at ``start``."""
    return start - F.pmod(start, F.col("length"))


def _find_regions_by_shingles(
    documents: DataFrame,
    item_shingles: DataFrame,
    width: int,
    min_similarity: float,
    max_broadcast_entries: int,
) -> DataFrame:
    """Return the ``REGION_KEY`` of every region with a passage reaching ``min_similarity``, with few false positives.

    Such a passage contains at least that fraction of the item's weight. The index omits the item's most frequent
    shingles, up to a third of that fraction, so that a template does not pair a document with every item using it. The
    indexed shingles then make up at least two thirds of it; requiring only half leaves a margin for rounding error.
    """

    def hash_shingle(words: Column, pos: Column, size: int) -> Column:
        return F.xxhash64(*(F.get(words, pos + offset) for offset in range(size)))

    most_frequent_first = Window.partitionBy("item").orderBy("weight", "shingle")
    entries = (
        item_shingles.withColumn(
            "share", F.col("weight").cast("double") / F.col("total")
        )
        .withColumn("so_far", F.sum("share").over(most_frequent_first))
        .filter(F.col("so_far") >= min_similarity / 3)
        .select(
            hash_shingle(F.split("shingle", " "), F.lit(0), width).alias("key"),
            "item",
            "length",
            "share",
        )
    )
    index = store(entries, "benchmark-index")
    shingle_size = F.least("length", F.lit(width))
    pos = F.col("at")
    counts_by_size = dict(index.groupBy(shingle_size).count().collect())
    keys = F.array(
        *(hash_shingle(F.col("words"), pos, size) for size in counts_by_size or [width])
    )
    probes = (
        documents.select(*row_key(), _normalize_words().alias("words"))
        .withColumn(
            "at",
            F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))),
        )
        .select(*ROW_KEY, "at", F.explode(keys).alias("key"))
    )
    if sum(counts_by_size.values()) <= max_broadcast_entries:
        hits = probes.join(F.broadcast(index), "key")
    else:
        hits = many_to_many_join(probes, index, ["key"])
    region_starts = F.sequence(
        _get_region_start(pos + shingle_size - F.col("length")),
        _get_region_start(pos),
        "length",
    )
    regions = (
        hits.withColumn("first", F.explode(region_starts))
        .groupBy(*REGION_KEY)
        .agg(F.sum("share").alias("share"))
    )
    return regions.filter(F.col("share") >= min_similarity / 2).select(*REGION_KEY)


def _find_regions_by_fingerprints(
    documents: DataFrame, items: DataFrame, radius: int, max_broadcast_entries: int
) -> DataFrame:
    """Return the ``REGION_KEY`` of each region where a pair of windows within ``radius`` implies an item starts."""
    length = F.size("words")
    config_index = (
        F.size(
            F.filter(
                F.lit([config.min_words for config in WINDOW_CONFIGS]),
                lambda min_words: min_words <= length,
            )
        )
        - 1
    )
    used_indices = [
        idx for (idx,) in items.select(config_index).distinct().collect()
    ] or [0]
    hashes_by_context = {
        context: store(
            documents.select(
                *row_key(), _compute_word_hashes(_normalize_words(), context)
            ),
            "word-hashes",
        )
        for context in {WINDOW_CONFIGS[idx].context for idx in used_indices}
    }

    def find_hits(idx: int) -> DataFrame:
        config = WINDOW_CONFIGS[idx]
        item_windows = _select_item_fingerprints(
            items.filter(config_index == idx), config
        )
        windows = compute_window_fingerprints(
            hashes_by_context[config.context], config.size, config.step
        )
        hits = join_within_hamming_radius(
            windows, item_windows, radius, max_broadcast_entries
        )
        region_start = _get_region_start(F.col("at") - F.col("offset"))
        return store(
            hits.withColumn("first", region_start).select(*REGION_KEY), "window-hits"
        )

    return reduce(DataFrame.unionByName, map(find_hits, used_indices)).distinct()


def _select_item_fingerprints(items: DataFrame, kind: WindowConfig) -> DataFrame:
    """Materialize ``(item, length, offset, wanted)`` for the most distinctive windows of each item.

    For each possible alignment of a document's windows with the item, keep the windows shared by the fewest items, so
    that a template does not pair a document with every item using it.
    """
    hashed = items.select(
        "item",
        F.size("words").alias("length"),
        _compute_word_hashes(F.col("words"), kind.context),
    )
    windows = store(
        compute_window_fingerprints(hashed, kind.size).toDF(
            "item", "length", "offset", "wanted"
        ),
        "item-windows",
    )
    item_counts = windows.groupBy("wanted").agg(F.count_distinct("item").alias("items"))
    by_alignment = Window.partitionBy("item", F.col("offset") % kind.step)
    min_items = F.min(
        F.when(F.col("offset") >= int(kind.context), F.col("items"))
    ).over(by_alignment)
    ranked = skew_join(
        windows, item_counts, ["wanted"], "inner", split_by="item"
    ).withColumn("fewest", min_items)
    return store(
        ranked.filter(F.col("items") <= F.col("fewest")).select(*windows.columns),
        "item-fingerprints",
    )


def _build_shingles(words: Column, width: Column | int) -> Column:
    """Return the shingles in order. Fewer than ``width`` words form a single shingle."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.transform(starts, lambda pos: shingle_at(words, pos, width))


def _compute_shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Return one row per item and distinct ``shingle``, with its ``weight`` and the item's ``total`` weight.

    Weights are decimals, so subtracting one from a running sum leaves no rounding error.
    """
    shingle = F.explode(F.array_distinct(_build_shingles(F.col("words"), width))).alias(
        "shingle"
    )
    postings = items.select("item", "item_id", F.size("words").alias("length"), shingle)
    weights = postings.groupBy("shingle").agg(
        F.expr("cast(1.000 / count(*) AS decimal(25, 24))").alias("weight")
    )
    total = F.sum("weight").over(Window.partitionBy("item")).cast("double")
    return skew_join(
        postings, weights, ["shingle"], "inner", split_by="item"
    ).withColumn("total", total)


def _filter_candidate_texts(documents: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the row key and ``text`` of every document that may contain a region, without shuffling any text.

    The number of regions grows with the corpus, so their content keys are split into ``KEY_RANGES`` buckets and only
    each bucket's min and max are broadcast. A false positive passes only if its key falls within its bucket's range.
    """
    key = F.col("content_key")
    bucket = F.pmod(key, KEY_RANGES)
    ranges = regions.groupBy(bucket.alias("bucket")).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    in_range = (bucket == F.col("bucket")) & key.between(F.col("low"), F.col("high"))
    return documents.select(*row_key(), "text").join(
        F.broadcast(ranges), in_range, "semi"
    )


def _compute_passage_similarity(
    documents: DataFrame, regions: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Compute the ``similarity`` to the item at each ``first_word`` in a region where the value changes.

    A shingle occurrence counts toward the passages that contain it and no earlier duplicate. Their start positions form
    a contiguous range, so it is added to the running sums once and subtracted once.
    """

    def slice_region(words: Column, region: Column) -> Column:
        begin = F.greatest(region["first"], F.lit(0))
        end = region["first"] + 2 * region["length"] - 1
        return region.withField("words", F.slice(words, begin + 1, end - begin))

    doc_regions = regions.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("item", "length", "first")).alias("stretches")
    )
    texts = merge_join(
        _filter_candidate_texts(documents, regions), doc_regions, ROW_KEY
    ).dropDuplicates(ROW_KEY)
    slices = let(
        _normalize_words(),
        lambda words: F.transform(
            "stretches", lambda region: slice_region(words, region)
        ),
    )
    passages = store(texts.select(*ROW_KEY, F.inline(slices)), "benchmark-passages")

    shingle_size = F.least("length", F.lit(width))
    pos = F.col("at")
    exploded = F.posexplode(_build_shingles(F.col("words"), shingle_size)).alias(
        "at", "shingle"
    )
    shingles = passages.select(*REGION_KEY, exploded).withColumn(
        "at", pos + F.greatest("first", F.lit(0))
    )
    joined = skew_join(
        shingles,
        item_shingles.drop("length"),
        ["item", "shingle"],
        "left",
        split_by="id_key",
    )

    by_region = Window.partitionBy(*REGION_KEY)
    after_previous = F.lag("at").over(by_region.orderBy("shingle", "at")) + 1
    is_duplicate = F.lag("shingle").over(by_region.orderBy("shingle", "at")) == F.col(
        "shingle"
    )
    range_start = F.greatest(
        "first",
        pos + shingle_size - F.col("length"),
        F.when(is_duplicate, after_previous),
    )
    shared_weight = F.col("weight")
    unmatched_weight = F.isnull("weight").cast("int")
    add_event = make_struct(
        start=F.col("since"), shared=shared_weight, other=unmatched_weight
    )
    remove_event = make_struct(
        start=pos + 1, shared=-shared_weight, other=-unmatched_weight
    )
    deltas = joined.withColumn("since", range_start).select(
        *REGION_KEY, "item_id", "total", F.inline(F.array(add_event, remove_event))
    )

    running_window = by_region.orderBy("start")
    union_weight = F.max("total").over(running_window) + F.sum("other").over(
        running_window
    )
    scored = deltas.filter(F.col("start") < F.col("first") + F.col("length")).select(
        *ROW_KEY,
        "item",
        F.max("item_id").over(running_window).alias("item_id"),
        F.greatest("start", F.lit(0)).alias("first_word"),
        (F.sum("shared").over(running_window).cast("double") / union_weight).alias(
            "similarity"
        ),
    )
    return scored.filter(F.col("similarity") > 0)
