"""Candidate generation for dense clusters of similar documents, such as templated pages, without an all-pairs join.

Nodes are indexed by *keys*, and nodes from different components are compared when they share one. The initial keys are
a node's rarest shingles, as in an exact prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Documents that merely share a passage are never paired by these keys.

A key is *hot* if it would need too many comparisons per node. Its nodes are then re-indexed by progressively longer LSH
bands from additional MinHash signatures. Longer bands are more selective, and enough of them are used that a linked
pair shares none with probability below ``MISS_PROBABILITY``. Once more bands would cost more than the comparisons they
save, the remaining comparisons are run directly.

Candidate pairs are then filtered with small bitmaps, which remove nearly all false positives before text is shuffled.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.batches import to_list_array, map_slices, splitmix64
from lakewright.llm.scratch import store
from lakewright.llm.sketches import (
    SimilarityConfig,
    lsh_band_keys,
    hashed_shingles,
    parity_bitmaps,
    minhash_signatures,
)
from lakewright.plans.skew import many_to_many_join, merge_join, skew_join

MISS_PROBABILITY = 1e-7
MAX_LOAD = 16
# Indexing a node under one more key costs about as much as this many comparisons.
COMPARISONS_PER_KEY = 4
BINS_PER_SKETCH = 160


def find_candidate_links(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize candidate pairs ``(a, b)`` covering the cross-component links among ``(node, component, text)``."""
    sets = store(_build_shingle_sets(nodes, similarity), "unsettled-sets")
    is_hot = F.col("load") > MAX_LOAD
    to_pair = []
    entries = prefix_index = _add_key_loads(_build_prefix_index(sets, similarity))
    hot_nodes = (
        prefix_index.filter(is_hot).groupBy("node").agg(F.sum("load").alias("meetings"))
    )
    for bins in count(2 * similarity.band_bins, similarity.band_bins):
        to_pair.append(entries.filter(~is_hot))
        if entries.filter(is_hot).isEmpty():
            break
        hot_nodes = store(
            merge_join(hot_nodes, entries.filter(is_hot), "node", "semi"), "crowd"
        )
        bands = math.ceil(-math.log(MISS_PROBABILITY) / similarity.threshold**bins)
        if hot_nodes.agg(F.avg("meetings")).first()[0] <= COMPARISONS_PER_KEY * bands:
            to_pair.append(
                merge_join(prefix_index.filter(is_hot), hot_nodes, "node", "semi")
            )
            break
        entries = _add_key_loads(
            _build_lsh_band_index(
                merge_join(nodes, hot_nodes, "node", "semi"), similarity, bins, bands
            )
        )
    pairs = store(
        _generate_candidate_pairs(reduce(DataFrame.unionByName, to_pair)).distinct(),
        "crowd-pairs",
    )
    return store(_with_near_bitmaps(pairs, sets, similarity), "crowd-candidates")


def _build_shingle_sets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = hashed_shingles(batch["text"], similarity.words)
        bitmaps, bitmap_offsets = parity_bitmaps(shingles, offsets)
        arrays = to_list_array(shingles.view(np.int64), offsets), to_list_array(
            bitmaps.view(np.int64), bitmap_offsets
        )
        return [batch["node"], batch["component"], np.diff(offsets), *arrays]

    schema = "node bigint, component bigint, size bigint, shingles array<bigint>, bitmap array<bigint>"
    return map_slices(nodes, shingle_batch, schema)


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, component, size, key, reach, leads)`` for shingles that could be a linked pair's first match.

    Each set's shingles are ordered rarest first. The overlap of two sets is bounded by either set's suffix from their
    first common shingle, so each shingle has a ``reach``: the size of the largest set it could be the first match with.
    ``leads`` is true if the reach is at least the size of its own set, which must hold in the smaller set of a pair.
    """
    numer, denom = similarity.ratio
    postings = sets.select(
        "node", "component", "size", F.explode("shingles").alias("key")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("n"), F.min("size").alias("smallest"), spans_components
    )
    shared_keys = store(key_stats.filter("crosses"), "common-shingles")
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
        .cast("bigint")
    )
    reach = (F.floor(suffix_length * (numer + denom) / numer) - F.col("size")).alias(
        "reach"
    )
    with_reach = skew_join(
        postings, shared_keys, ["key"], "inner", split_by="node"
    ).select(*postings.columns, "smallest", reach)
    prefixes = with_reach.filter(
        (denom * F.col("reach") >= numer * F.col("size"))
        & (F.col("reach") >= F.col("smallest"))
    )
    return prefixes.drop("smallest").withColumn(
        "leads", F.col("reach") >= F.col("size")
    )


def _build_lsh_band_index(
    nodes: DataFrame, similarity: SimilarityConfig, bins: int, bands: int
) -> DataFrame:
    """Like :func:`_build_prefix_index`, but keyed by ``bands`` bands of ``bins`` bins from independent sketches."""
    numer, denom = similarity.ratio
    bands_per_sketch = max(BINS_PER_SKETCH // bins, 1)
    seeds = range(bins << 32, (bins << 32) + math.ceil(bands / bands_per_sketch))

    def compute_band_keys(batch: pa.RecordBatch) -> list:
        shingles, offsets = hashed_shingles(batch["text"], similarity.words)
        sketches = (
            minhash_signatures(
                splitmix64(shingles, seed), offsets, bins * bands_per_sketch
            )
            for seed in seeds
        )
        keys = np.hstack(
            [lsh_band_keys(sketch, bands_per_sketch) for sketch in sketches]
        )[:, :bands].ravel()
        return [
            batch["node"],
            batch["component"],
            np.diff(offsets),
            to_list_array(keys, np.arange(len(offsets)) * bands),
        ]

    banded = map_slices(
        nodes,
        compute_band_keys,
        "node bigint, component bigint, size bigint, key array<bigint>",
    )
    reach = F.call_function("div", F.col("size") * denom, F.lit(numer))
    return banded.withColumn("key", F.explode("key")).withColumns(
        {"reach": reach, "leads": F.lit(True)}
    )


def _add_key_loads(entries: DataFrame) -> DataFrame:
    """Materialize the entries of keys that need comparisons, adding each key's ``load`` (comparisons per entry).

    Two entries with the same key are compared if either has ``leads`` set, unless both belong to the key's ``major``
    component, the one with the most entries.
    """
    entries = store(entries, "crowd-entries")
    counts = entries.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.count_if("leads").alias("leading")
    )
    largest = F.max(F.struct("n", "leading", "component")).alias("largest")
    key_stats = counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("leading").alias("leading"), largest
    )
    n_minor, n_minor_leading = (
        F.col(name) - F.col("largest")[name] for name in ("n", "leading")
    )
    load = n_minor_leading + F.col("largest.leading") / F.col("n") * (
        n_minor - n_minor_leading
    )
    key_loads = key_stats.filter(load > 0).select(
        "key", load.alias("load"), F.col("largest.component").alias("major")
    )
    joined = skew_join(
        entries, store(key_loads, "crowd-keys"), ["key"], "inner", split_by="node"
    )
    return store(
        joined.withColumn("major", F.col("component") == F.col("major")), "crowd-loads"
    )


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Self-join entries on their key and return the pairs ``(a, b)`` with different components and compatible sizes.

    A leading entry of the major component probes only the non-leading entries of other components; their leading
    entries find it with their own probes.
    """
    node_info = F.struct("node", "component", "size", "reach")
    leads = F.col("leads")
    major = F.col("major")
    probes = entries.filter(leads).select("key", major, node_info.alias("one"))
    targets_for_minors = entries.select(
        "key", F.lit(False).alias("major"), node_info.alias("other")
    )
    targets = targets_for_minors.union(
        entries.filter(~leads & ~major).select("key", F.lit(True), node_info)
    )
    left, right = F.col("one"), F.col("other")
    is_candidate = (
        (left["size"] <= right["reach"])
        & (right["size"] <= left["reach"])
        & (left["component"] != right["component"])
    )
    pairs = many_to_many_join(probes, targets, ["key", "major"]).filter(is_candidate)
    return pairs.select(
        F.least("one.node", "other.node").alias("a"),
        F.greatest("one.node", "other.node").alias("b"),
    )


def _with_near_bitmaps(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose bitmap Hamming distance is within the largest symmetric difference their set sizes allow."""
    numer, denom = similarity.ratio
    joined = pairs
    for side, other_side in ("ab", "ba"):
        side_sets = sets.select(
            F.col("node").alias(side), F.struct("size", "bitmap").alias(f"set_{side}")
        )
        joined = skew_join(
            joined,
            side_sets,
            [side],
            "inner",
            split_by=other_side,
            key_source=lambda: pairs,
        )
    short_bitmap = F.least("set_a", "set_b")["bitmap"]
    long_bitmap = F.greatest("set_a", "set_b")["bitmap"]

    def xor_chunk(acc: Column, start: Column) -> Column:
        return F.zip_with(
            acc, F.slice("long", start, F.size("short")), lambda x, y: x.bitwiseXOR(y)
        )

    xor_bitmap = F.aggregate(
        F.sequence(F.lit(1), F.size("long"), F.size("short")), F.col("short"), xor_chunk
    )
    distance = F.aggregate(
        xor_bitmap, F.lit(0).cast("bigint"), lambda acc, word: acc + F.bit_count(word)
    )
    is_near = distance * (denom + numer) <= (
        F.col("set_a.size") + F.col("set_b.size")
    ) * (denom - numer)
    return (
        joined.withColumns({"short": short_bitmap, "long": long_bitmap})
        .filter(is_near)
        .select("a", "b")
    )
