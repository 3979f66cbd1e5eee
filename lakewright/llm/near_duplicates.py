"""Near-duplicate detection using MinHash, LSH banding, exact verification and connected components.

Duplicate groups can be very large, so no step generates all pairs within a bucket.

1. Documents with the same shingle set are collapsed into one *node*.
2. Nodes whose MinHash signatures match in a band share a bucket. Each is verified against the bucket's most central
   member (the *leader*), which connects a group of near-duplicates in linear time.
3. A bucket is resolved if its non-leader members now belong to one component. Among the members of unresolved buckets,
   :mod:`lakewright.llm.crowds` finds the remaining candidate edges between components, which are also verified.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.batches import to_list_array, map_rows, map_slices
from lakewright.llm.corpus import ROW_KEY, id_from_row_key, row_key, sanitize_text
from lakewright.llm.crowds import find_candidate_links
from lakewright.llm.scratch import store
from lakewright.llm.sketches import (
    SimilarityConfig,
    lsh_band_keys,
    exact_shingles,
    hashed_shingles,
    minhash_signatures,
)
from lakewright.operators.graphs import connected_components
from lakewright.plans.skew import merge_join, skew_join


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, n_shingles, component_id, kept)`` per row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size forms
    one shingle; a text with no words has no shingles and matches nothing. ``component_id`` is the smallest id in the
    row's connected component, including its own, and rows with that id are marked ``kept``. A row with a null id is
    matched like any other, but is kept only if every id in its component is null.
    """
    return _assign_groups(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per component of :func:`group_near_duplicates`, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, and identical rows are kept only once.
    """
    retained_keys = store(
        _assign_groups(documents, similarity).filter("chosen").select(*ROW_KEY),
        "chosen-documents",
    )
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    rows = documents.select(*row_key(), F.struct("*").alias("row")).withColumn(
        "copy", row_number
    )
    return merge_join(
        rows.filter(F.col("copy") == 1), retained_keys, ROW_KEY, "semi"
    ).select("row.*")


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed = documents.select(*row_key(), sanitize_text().alias("text"))
    sort_key = F.struct(F.isnull(id_from_row_key()).alias("has_no_id"), *ROW_KEY)
    sketches = store(_compute_sketches(keyed, similarity), "sketches")
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    shingle_sets = by_digest.agg(
        F.min(sort_key).alias("first"), F.first("buckets").alias("buckets")
    )
    nodes = store(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    node_components = store(
        _add_component(
            nodes.drop("buckets"), _find_connected_components(keyed, nodes, similarity)
        ),
        "components",
    )
    canonical_keys = store(
        node_components.groupBy("component").agg(F.min("first").alias("first")),
        "component-firsts",
    )
    digest_lookup = skew_join(
        node_components.drop("first"),
        canonical_keys,
        ["component"],
        "inner",
        split_by="node",
    ).select("digest", "first")
    rows = skew_join(
        sketches.drop("buckets"), digest_lookup, ["digest"], "left", split_by="id_key"
    )
    canonical_key = F.coalesce("first", sort_key)
    return rows.select(
        *ROW_KEY,
        id_from_row_key().alias("doc_id"),
        "n_shingles",
        F.when(~canonical_key["has_no_id"], canonical_key["id_key"]).alias(
            "component_id"
        ),
        (canonical_key["id_key"] == F.col("id_key")).alias("kept"),
        (canonical_key == sort_key).alias("chosen"),
    )


def _compute_sketches(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, offsets = hashed_shingles(batch["text"], similarity.words)
        signatures = minhash_signatures(
            shingles, offsets, similarity.bands * similarity.band_bins
        )
        buckets = to_list_array(
            lsh_band_keys(signatures, similarity.bands).ravel(),
            np.arange(len(offsets)) * similarity.bands,
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return [
            batch["id_key"],
            batch["content_key"],
            np.diff(offsets),
            digests,
            buckets,
        ]

    schema = "id_key bigint, content_key bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_slices(keyed, sketch_batch, schema)


def _find_connected_components(
    keyed: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for each node that is connected to a node with a smaller id."""
    followers = store(_pair_with_bucket_leaders(nodes), "bucket-followers")
    leader_pairs = followers.select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")
    ).distinct()
    pairs = store(leader_pairs, "leader-pairs")
    candidates = nodes.join(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
        "node",
        "semi",
    )
    with_text = merge_join(
        keyed, candidates.select("node", "first.id_key", "first.content_key"), ROW_KEY
    )
    texts = store(
        with_text.select("node", "text").dropDuplicates(["node"]), "candidate-texts"
    )
    components = connected_components(_verified(pairs, texts, similarity))

    members = store(
        _add_component(followers.select("bucket", "node"), components), "bucket-members"
    )
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved_members = skew_join(
        members,
        store(unresolved_buckets, "mixed-buckets"),
        ["bucket"],
        "semi",
        split_by="node",
    )
    unresolved_texts = _add_component(
        texts.join(unresolved_members.select("node"), "node", "semi"), components
    )
    extra_edges = store(
        _verified(
            find_candidate_links(unresolved_texts, similarity), texts, similarity
        ),
        "further-links",
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components))
    )


def _add_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, leader)`` per non-leader member. The leader is the member with the most LSH collisions."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = store(
        members.groupBy("bucket").count().filter(F.col("count") > 1), "bucket-sizes"
    )
    colliding_members = skew_join(
        members, bucket_sizes, ["bucket"], "inner", split_by="node"
    )
    centrality = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    with_centrality = store(
        colliding_members.select("bucket", "node", centrality.alias("centrality")),
        "shared-buckets",
    )
    leaders = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("leader")
    )
    with_leader = skew_join(
        with_centrality, leaders, ["bucket"], "inner", split_by="node"
    )
    return with_leader.filter(F.col("node") != F.col("leader")).select(
        "bucket", "node", "leader"
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose exact Jaccard similarity, over unhashed shingles, meets the threshold."""
    numerator, denominator = similarity.ratio

    def verify_pairs(rows):
        get_shingles = lru_cache(4)(lambda text: exact_shingles(text, similarity.words))
        for a, b, text_a, text_b in rows:
            set_a = get_shingles(text_a)
            set_b = get_shingles(text_b)
            intersection_size = len(set_a & set_b)
            if denominator * intersection_size >= numerator * (
                len(set_a) + len(set_b) - intersection_size
            ):
                yield a, b

    rows = pairs
    for join_key, other_key in ("ba", "ab"):
        node_texts = texts.select(
            F.col("node").alias(join_key),
            F.col("text").cast("binary").alias(f"text_{join_key}"),
        )
        rows = skew_join(
            rows,
            node_texts,
            [join_key],
            "inner",
            split_by=other_key,
            key_source=lambda: pairs,
        )
    return map_rows(
        rows.select("a", "b", "text_a", "text_b"), verify_pairs, "a bigint, b bigint"
    )
