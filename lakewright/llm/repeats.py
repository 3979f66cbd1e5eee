"""Find or remove long byte strings that occur more than once in a corpus (exact substring deduplication).

The suffixes of all texts are bucketed so that those with a long common prefix share a bucket, and each bucket's
suffix array is scanned for maximal repeats; see :mod:`lakewright.llm.suffix_arrays` for terminology. Three
optimizations reduce the cost without missing any repeat:

* Anchors are counted first, so text that occurs only once is never shuffled as segments.
* Identical segments are deduplicated and sorted once with a weight, regardless of how many copies a passage has.
* A bucket with too many distinct segments is split on a longer substring that its windows must share, up to the
  whole window.

A maximal repeat may be much longer than a segment. It starts with an *opening* (a left-diverse window: repeated, but
not always preceded by the same byte) and ends with a *fork* (a right-diverse window: not always followed by the same
byte). Texts that share an opening can diverge only at forks, so a suffix is identified by its *route*: the next byte
at each fork, until the suffix is unique. Suffix arrays over routes then represent repeats of any length as intervals,
which are expanded into occurrences only in the final step.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.batches import (
    to_list_array,
    map_rows,
    map_slices,
    lengths_to_offsets,
)
from lakewright.llm.corpus import (
    NULL_ID_SENTINEL,
    ROW_KEY,
    id_from_row_key,
    row_key,
    text_bytes,
)
from lakewright.llm.scratch import store, store_with_cleanup
from lakewright.llm.suffix_arrays import (
    LEFT_DIVERSE,
    Segment,
    SuffixArray,
    find_anchored_segments,
)
from lakewright.plans.parallelism import task_count
from lakewright.plans.skew import merge_join, skew_join

MIN_REPEAT_LENGTH = 200
# Maximum total size of the suffixes that a task sorts at once.
BUCKET_BYTES = 64 * 1024 * 1024
PARTS_PER_SPLIT = 16
# Per-route memory overhead during sorting, in addition to the route's own bytes.
ROUTE_BYTES = 512
# A fork is packed as start * FORK_UNIT + next byte, using ALONE if no other occurrence has the same next byte.
FORK_UNIT, ALONE = 512, 256
# A span is packed as start * SPAN_UNIT + end.
SPAN_UNIT = 2**32


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all occurrences of every repeat from the UTF-8 texts, returning ``(doc_id, n_bytes, spans, kept)`` per row.

    A repeat is a substring of at least ``min_length`` bytes that also occurs at another position in any text, possibly
    overlapping. ``spans`` lists the maximal removed ranges as ``(start, end)``. ``kept`` concatenates the remaining
    bytes, which may split a multi-byte character. Texts shorter than ``min_length`` bytes are unchanged, and duplicate
    rows count as repeats of each other.

    A repeat longer than a segment is removed as the overlapping pieces found in its buckets.
    """
    texts = documents.select(*row_key(), text_bytes().alias("text"))
    segments = _build_segments(texts, min_length, min_length, bucket_bytes)
    segment_spans = _scan_buckets(
        segments, min_length, _covered_spans, "segment binary, span bigint"
    )
    joined = skew_join(
        segments.select(*ROW_KEY, "segment", "starts"),
        segment_spans,
        ["segment"],
        "inner",
        split_by="id_key",
    )
    absolute_spans = F.flatten(
        F.collect_set(
            F.transform("starts", lambda start: F.col("span") + start * (SPAN_UNIT + 1))
        )
    )
    spans = store(
        joined.groupBy(*ROW_KEY).agg(absolute_spans.alias("spans")), "repeated-spans"
    )
    schema = "id_key bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    deduplicated = map_slices(
        merge_join(texts, spans, ROW_KEY, "left"), _remove_spans, schema
    )
    return deduplicated.select(
        id_from_row_key().alias("doc_id"), "n_bytes", "spans", "kept"
    )


def maximal_repeats(
    documents: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``(repeat_id, length, n_occurrences, doc_id, start)`` for every occurrence of every maximal repeat.

    A repeat of at least ``min_length`` bytes is maximal if its occurrences are neither all preceded nor all followed
    by the same byte; text boundaries count as unique bytes. ``repeat_id`` is a digest of the repeat's bytes. The
    occurrences cover exactly the bytes that :func:`remove_repeats` removes, but repeats can nest, so there may be far
    more occurrences than spans: a periodic text has quadratically many.

    Individual occurrences are therefore never materialized or shuffled. They are streamed from the final stage.
    """
    texts = documents.select(*row_key(), text_bytes().alias("text"))
    boundaries = store_with_cleanup(
        lambda: _collect_repeat_boundaries(texts, min_length, bucket_bytes),
        "openings-and-forks",
    )
    routes, tasks = _partition_routes(boundaries, bucket_bytes)
    scanned = _scan_routes(routes, tasks)
    repeats = _label_maximal_repeats(
        scanned.filter(F.isnull("places")).drop("places"), texts, boundaries, min_length
    )
    locations = scanned.filter(F.isnotnull("places")).select("part", "places")
    intervals = merge_join(
        repeats.repartition(tasks, "part"), locations.repartition(tasks, "part"), "part"
    )
    occurrences = F.inline(F.slice("places", F.col("first") + 1, F.col("n")))
    return intervals.select("repeat_id", "length", "n_occurrences", occurrences)


def _build_segments(
    texts: DataFrame, min_length: int, lookahead: int, bucket_bytes: int
) -> DataFrame:
    """Return one row per text and distinct segment whose anchor occurs more than once.

    A segment's content extends ``lookahead`` bytes from the start of its last window.
    """
    if min_length < 1:
        raise ValueError("A repeat has at least one byte")

    def extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_key, content_key, text, unique_anchor_indices in rows:
            anchored_segments = find_anchored_segments(text, min_length)
            anchors, anchor_indices = np.unique(
                anchored_segments[0], return_inverse=True
            )
            is_repeated = np.ones(len(anchors), bool)
            is_repeated[unique_anchor_indices or []] = False
            starts_by_segment = defaultdict(list)
            for bucket, start, lead, width in anchored_segments[
                :, is_repeated[anchor_indices]
            ].T.tolist():
                before = text[max(start - 1, 0) : start]
                content = text[start : start + width - 1 + lookahead]
                starts_by_segment[bucket, lead, width, before, content].append(start)
            yield from (
                (id_key, content_key, *segment, starts)
                for segment, starts in starts_by_segment.items()
            )

    schema = """
        id_key bigint, content_key bigint,
        bucket bigint, lead int, width int, before binary, content binary, starts array<bigint>
    """
    eligible_texts = texts.filter(F.length("text") >= min_length)
    with_unique_anchors = merge_join(
        eligible_texts,
        _find_unique_anchors(eligible_texts, min_length),
        ROW_KEY,
        "left",
    )
    segments, finalized, band = (
        _materialize_with_digest(
            map_rows(with_unique_anchors, extract_segments, schema)
        ),
        [],
        min_length,
    )
    while (
        band > 1
        and not (oversized := _find_oversized_buckets(segments, bucket_bytes)).isEmpty()
    ):
        band = math.ceil(band / PARTS_PER_SPLIT)
        within_limit, to_split = (
            skew_join(segments, oversized, ["bucket"], how, split_by="id_key")
            for how in ("anti", "semi")
        )
        finalized.append(within_limit)
        segments = _materialize_with_digest(
            _split_segments(to_split, band, min_length, lookahead)
        )
    return reduce(DataFrame.unionByName, finalized, segments)


def _find_unique_anchors(texts: DataFrame, min_length: int) -> DataFrame:
    """Return, per row key, the indices into its sorted distinct anchors of those that occur only once in the corpus.

    An anchor that occurs once belongs to a single text, so the aggregation can carry that text's key and the counts
    do not need to be joined back.
    """

    def count_anchors(part: pa.RecordBatch) -> list:
        per_text = [
            np.unique(find_anchored_segments(text, min_length)[0], return_counts=True)
            for text in part["text"].to_pylist()
        ]
        offsets = lengths_to_offsets([len(anchors) for anchors, _ in per_text])
        return [
            part["id_key"],
            part["content_key"],
            *(
                to_list_array(np.concatenate(arrays), offsets)
                for arrays in zip(*per_text)
            ),
        ]

    schema = "id_key bigint, content_key bigint, anchor array<bigint>, n array<bigint>"
    anchor_counts = map_slices(texts, count_anchors, schema)
    exploded = anchor_counts.select(
        *ROW_KEY, F.posexplode(F.arrays_zip("anchor", "n")).alias("number", "use")
    )
    source_columns = (F.min(name).alias(name) for name in (*ROW_KEY, "number"))
    unique_anchors = (
        exploded.groupBy("use.anchor")
        .agg(F.sum("use.n").alias("n"), *source_columns)
        .filter(F.col("n") == 1)
    )
    by_text = (
        unique_anchors.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("number").alias("lonely"))
    )
    return store(by_text, "lonely-anchors")


def _materialize_with_digest(segments: DataFrame) -> DataFrame:
    """Materialize segments with their ``size`` and a 128-bit ``segment`` digest shared by identical segments."""
    header = F.concat_ws(
        " ", "bucket", "lead", "width", F.hex("before"), F.lit("")
    ).cast("binary")
    digest = F.unhex(F.substring(F.sha2(F.concat(header, "content"), 256), 1, 32))
    return store(
        segments.withColumns(
            {"segment": digest, "size": F.length("content").cast("bigint")}
        ),
        "segments",
    )


def _find_oversized_buckets(segments: DataFrame, bucket_bytes: int) -> DataFrame:
    """Return the buckets whose suffixes exceed ``bucket_bytes``.

    A bucket with a single distinct segment is never oversized, since only its first suffix is sorted.
    """
    distinct = segments.select(
        "bucket", "segment", (F.col("width") * F.col("size")).alias("bytes")
    ).distinct()
    sizes = distinct.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.sum("bytes") > bucket_bytes)).alias("crowded")
    )
    return store(sizes.filter("crowded").select("bucket"), "crowded-buckets")


def _split_segments(
    segments: DataFrame, band: int, min_length: int, lookahead: int
) -> DataFrame:
    """Split segments wherever their windows' distance from the anchor crosses a multiple of ``band``.

    Identical windows have the same distance, so they fall into the same band. The windows of a band overlap in all but
    ``band - 1`` bytes, and that overlap is hashed into their new bucket key.
    """
    lead, width, content, first, last = map(
        F.col, ("lead", "width", "content", "first", "last")
    )
    bands = F.sequence(F.floor((lead - width + 1) / band), F.floor(lead / band))
    overlap_start = (lead - F.col("band") * band).cast("int")
    overlap = F.substring(content, overlap_start + 1, min_length - band + 1)
    window_bounds = {
        "first": F.greatest(overlap_start - band + 1, F.lit(0)),
        "last": F.least(overlap_start, width - 1),
    }
    subsegments = segments.withColumn("band", F.explode(bands)).withColumns(
        window_bounds
    )
    return subsegments.select(
        *ROW_KEY,
        F.xxhash64("bucket", "band", overlap).alias("bucket"),
        (lead - first).alias("lead"),
        (last - first + 1).alias("width"),
        F.when(first > 0, F.substring(content, first, 1))
        .otherwise(F.col("before"))
        .alias("before"),
        F.substring(content, first + 1, last - first + lookahead).alias("content"),
        F.transform("starts", lambda start: start + first).alias("starts"),
    )


def _scan_buckets(
    segments: DataFrame,
    min_length: int,
    scan_fn: Callable[[SuffixArray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Build a suffix array for each bucket and materialize the rows that ``scan_fn`` returns for it."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield from scan_fn(
                SuffixArray([Segment(*row[1:]) for row in bucket_rows], min_length)
            )

    by_bucket = (
        _aggregate_distinct_segments(segments)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return store(map_rows(by_bucket, scan_partition, schema), "repeats")


def _aggregate_distinct_segments(segments: DataFrame) -> DataFrame:
    """Return the ``bucket`` and ``Segment`` fields of each distinct segment, weighted by its occurrence count."""
    weight = F.sum(F.size("starts")).alias("weight")
    return segments.groupBy(
        "bucket", "segment", "lead", "width", "before", "content"
    ).agg(weight)


def _collect_repeat_boundaries(
    texts: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``openings`` sorted by window, ``forks`` sorted by position, and ``copies`` per row key with a repeat."""

    def collect_absolute(
        name: str, shift_fn: Callable[[Column, Column], Column]
    ) -> Column:
        shifted = F.flatten(
            F.transform(
                "starts",
                lambda start: F.transform(
                    name, lambda boundary: shift_fn(boundary, start)
                ),
            )
        )
        return F.sort_array(F.flatten(F.collect_list(shifted))).alias(name)

    segments = _build_segments(texts, min_length, min_length + 1, bucket_bytes)
    schema = """
        segment binary, openings array<struct<window: binary, start: bigint, before: binary>>, forks array<bigint>
    """
    boundaries = _scan_buckets(
        segments, min_length, partial(_find_segment_boundaries, min_length), schema
    )
    joined = skew_join(
        segments.select(*ROW_KEY, "segment", "starts"),
        boundaries,
        ["segment"],
        "inner",
        split_by="id_key",
    )
    distinct = (
        joined.drop("segment")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "starts", "openings", "forks")
        .count()
    )
    return distinct.groupBy(*ROW_KEY).agg(
        collect_absolute(
            "openings",
            lambda opening, start: opening.withField("start", opening["start"] + start),
        ),
        collect_absolute("forks", lambda fork, start: fork + start * FORK_UNIT),
        F.max("count").alias("copies"),
    )


def _find_segment_boundaries(min_length: int, array: SuffixArray) -> Iterator[tuple]:
    """Return the openings and forks of each segment that has any. Forks are the openings of the reversed texts."""
    boundaries = defaultdict(lambda: ([], []))
    for window, occurrences in array.openings(min_length):
        window_digest = xxhash.xxh3_128_digest(window)
        for segment, offset, before in occurrences:
            boundaries[segment.name][0].append((window_digest, offset, before))
    reversed_array = SuffixArray(
        [segment.mirrored(min_length) for segment in array.segments], min_length
    )
    for _, occurrences in reversed_array.openings(min_length):
        next_byte_counts = Counter()
        for segment, _, after in occurrences:
            next_byte_counts[after] += segment.weight
        for segment, offset, after in occurrences:
            branch = (
                after[0]
                if after != LEFT_DIVERSE and next_byte_counts[after] > 1
                else ALONE
            )
            boundaries[segment.name][1].append(
                (segment.width - 1 - offset) * FORK_UNIT + branch
            )
    return (
        (digest, *segment_boundaries)
        for digest, segment_boundaries in boundaries.items()
    )


def _partition_routes(
    boundaries: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Split the routes of all openings into parts of about ``bucket_bytes``, and return them with the task count.

    Each row holds routes of one text and window as ranges into a shared ``ways`` buffer of branch bytes, because the
    routes of a periodic text overlap. A part contains routes of a single window, and is ``whole`` if it has them all.
    """

    def build_routes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for id_key, content_key, openings, forks, copies in rows:
            windows, starts, before = zip(*map(dict.values, openings))
            fork_positions, branches = np.divmod(forks, FORK_UNIT)
            branch_bytes = branches.astype(np.uint8).tobytes()
            terminal_forks = np.flatnonzero(branches == ALONE)
            first_forks = np.searchsorted(fork_positions, starts)
            last_forks = terminal_forks[np.searchsorted(terminal_forks, first_forks)]
            sizes = last_forks - first_forks + ROUTE_BYTES
            chunk_ids = np.cumsum(sizes) // math.ceil(bucket_bytes / PARTS_PER_SPLIT)
            routes = zip(
                windows,
                chunk_ids.tolist(),
                sizes.tolist(),
                zip(starts, before, first_forks.tolist(), last_forks.tolist()),
            )
            for (window, chunk_id), group in groupby(routes, itemgetter(0, 1)):
                *_, chunk_sizes, chunk_routes = map(list, zip(*group))
                row = (
                    window,
                    sum(chunk_sizes),
                    id_key,
                    content_key,
                    chunk_routes,
                    branch_bytes[chunk_routes[0][2] : chunk_routes[-1][3]],
                )
                yield from (
                    (*row, chunk_id * copies + copy_index)
                    for copy_index in range(copies)
                )

    schema = """
        window binary, bytes bigint, id_key bigint, content_key bigint,
        routes array<struct<start: bigint, before: binary, first_fork: int, last_fork: int>>, ways binary, number bigint
    """
    routes = store(map_rows(boundaries, build_routes, schema), "routes")
    part_counts = routes.groupBy("window").agg(
        F.ceil(F.sum("bytes") / bucket_bytes).alias("parts")
    )
    oversized = store(part_counts.filter(F.col("parts") > 1), "crowded-openings")
    salt = F.coalesce(F.pmod(F.xxhash64(*ROW_KEY, "number"), "parts"), F.lit(0))
    part_columns = F.concat("window", salt.cast("string").cast("binary")).alias(
        "part"
    ), F.isnull("parts").alias("whole")
    salted = skew_join(routes, oversized, ["window"], "left", split_by="id_key").select(
        *part_columns, *ROW_KEY, "routes", "ways"
    )
    total_bytes = routes.agg(F.sum("bytes")).first()[0] or 0
    return salted, max(task_count(boundaries.sparkSession), total_bytes // BUCKET_BYTES)


def _scan_routes(routes: DataFrame, tasks: int) -> DataFrame:
    """Return, per part, one row with its ``places`` sorted by route and one row per suffix array interval.

    An interval covers ``n`` places starting at index ``first``, and identifies one of its occurrences by row key,
    ``start`` and last ``fork``. A whole part emits its maximal repeats. Any other part emits every route prefix, since
    a prefix may turn out to be a maximal repeat once combined with the other parts.
    """

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (part, is_whole), part_rows in groupby(rows, itemgetter(0, 1)):
            origins, segments = [], []
            for _, _, id_key, content_key, chunk_routes, branch_bytes in part_rows:
                base_fork = chunk_routes[0]["first_fork"]
                for start, before, first, last in map(dict.values, chunk_routes):
                    origins.append((id_key, content_key, start, first))
                    # A placeholder byte represents the prefix up to the first fork, which all routes of a window share.
                    segments.append(
                        Segment(
                            part,
                            0,
                            1,
                            before,
                            b"." + branch_bytes[first - base_fork : last - base_fork],
                            1,
                        )
                    )
            array = SuffixArray(segments, 1)
            origins = [origins[segment_index] for _, segment_index, _ in array.suffixes]
            yield part, [
                (None if key == NULL_ID_SENTINEL else key, start)
                for key, _, start, _ in origins
            ], *[None] * 8
            for candidate, after in (
                ((repeat, LEFT_DIVERSE) for repeat in array.repeats())
                if is_whole
                else array.prefixes()
            ):
                if candidate.before == LEFT_DIVERSE or not is_whole:
                    *location, fork = origins[candidate.first]
                    interval = (
                        candidate.first,
                        candidate.occurrences,
                        candidate.before,
                        after,
                    )
                    yield part, None, *location, fork + candidate.length - 1, *interval

    schema = """
        part binary, places array<struct<doc_id: bigint, start: bigint>>,
        id_key bigint, content_key bigint, start bigint, fork int, first int, n int, before binary, after binary
    """
    return store(
        map_rows(
            routes.repartition(tasks, "part").sortWithinPartitions("part"),
            scan_partition,
            schema,
        ),
        "intervals",
    )


def _label_maximal_repeats(
    intervals: DataFrame, texts: DataFrame, boundaries: DataFrame, min_length: int
) -> DataFrame:
    """Return the intervals of maximal repeats, each with its ``repeat_id``, ``length`` and ``n_occurrences``.

    Intervals with identical bytes belong to the same repeat, which is maximal if they are neither all preceded nor all
    followed by the same byte. Each text and its forks are sorted ahead of their intervals, which avoids copying them
    onto every interval row.
    """

    def assign_repeat_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        text = forks = None
        for new_text, new_forks, start, fork, *interval in rows:
            if new_text is not None:
                text = memoryview(new_text)
            elif new_forks is not None:
                forks = new_forks
            else:
                end = forks[fork] // FORK_UNIT + min_length
                yield xxhash.xxh3_128_hexdigest(text[start:end]), end - start, *interval

    def is_diverse(side: str) -> Column:
        return (F.min(side).over(by_repeat) < F.max(side).over(by_repeat)) | (
            F.min(side).over(by_repeat) == F.lit(LEFT_DIVERSE)
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(
        union_by_name, [texts, boundaries.select(*ROW_KEY, "forks"), intervals]
    )
    ordered = combined.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, "start")
    projected = ordered.select(
        "text", "forks", "start", "fork", "part", "first", "n", "before", "after"
    )
    schema = "repeat_id string, length bigint, part binary, first int, n int, before binary, after binary"
    labeled = store(map_rows(projected, assign_repeat_ids, schema), "named-intervals")
    by_repeat = Window.partitionBy("repeat_id")
    repeat_stats = {
        "n_occurrences": F.sum("n").over(by_repeat),
        "maximal": is_diverse("before") & is_diverse("after"),
    }
    repeats = labeled.withColumns(repeat_stats).filter(
        F.col("maximal") & (F.col("n_occurrences") > 1)
    )
    return store(repeats.drop("before", "after", "maximal"), "maximal-repeats")


def _covered_spans(array: SuffixArray) -> Iterator[tuple]:
    """Yield the span covered by repeats in each segment. When intervals nest, the inner one is the longer repeat."""
    max_lengths = [0] * len(array.suffixes)
    for repeat in reversed(array.repeats()):
        max_lengths[repeat.first : repeat.last + 1] = [repeat.length] * (
            repeat.last - repeat.first + 1
        )
    occurrences = sorted(
        (index, start, start + length)
        for (_, index, start), length in zip(array.suffixes, max_lengths)
        if length
    )
    for index, group in groupby(occurrences, itemgetter(0)):
        # Every window of a segment contains its anchor, so the windows overlap and form a single span.
        _, starts, ends = zip(*group)
        yield array.segments[index].name, starts[0] * SPAN_UNIT + max(ends)


def _remove_spans(part: pa.RecordBatch) -> list:
    sizes, removed_spans, remaining_texts = [], [], []
    for text, spans in zip(part["text"].to_pylist(), part["spans"]):
        starts, ends = _merged(spans.values.to_numpy()) if spans.is_valid else ([], [])
        sizes.append(len(text))
        removed_spans.append(list(zip(starts, ends)))
        remaining_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    return [part["id_key"], sizes, removed_spans, remaining_texts]


def _merged(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return the resulting starts and ends."""
    starts, ends = np.divmod(np.sort(spans), SPAN_UNIT)
    running_max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > running_max_ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        running_max_ends[np.append(has_gap, True)].tolist(),
    )
