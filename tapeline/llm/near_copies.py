"""Cluster near-duplicate documents using LSH banding on DartMinHash signatures of weighted word shingles.

1. Texts with identical shingles are collapsed into a single node.
2. Nodes whose signatures match on a band share an LSH bucket.
3. Each node is compared with one leader, the most central node in its buckets, so a bucket of a million near-duplicates
   costs a million comparisons. Nodes that do not match their leader select new leaders among themselves.
4. If a bucket still spans several clusters, its members' rarest shingles identify the remaining candidates, which are
   also compared (``class_links``). No edge within a bucket is lost, and no bucket is expanded into all of its pairs.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from tapeline.llm import arrays, corpus
from tapeline.llm.class_links import (
    find_components,
    merge_similar_components,
    with_component,
)
from tapeline.llm.corpus import ROW_KEY
from tapeline.llm.darts import compute_dart_minhash
from tapeline.llm.shingles import shingle
from tapeline.llm.words import CHUNK_BYTES, chunks
from tapeline.operators.joins import broadcast_if_small

_CONTENT = ["content_high", "content_low"]
_SIGNATURE_SCHEMA = "doc_id long, text_hash long, content_high long, content_low long, buckets array<long>"
_SIGNATURES_AT_ONCE = 256
# Leader selection repeats while any leader matches at least this many nodes. Affects performance only.
_CROWD = 32


def cluster_near_duplicates(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return each row's key, ``class_id`` (the minimum ``doc_id`` in its cluster), ``class_size`` and ``kept``.

    Two documents share an edge if the weighted Jaccard similarity of their shingle counts is at least ``threshold``;
    clusters are the connected components. With the default bands, the probability that a pair shares no bucket is 3e-6
    at similarity 0.8 and 7e-9 at 0.85. Words are split on whitespace, and ASCII letters are lowercased.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank texts form one
    cluster. ``kept`` flags the row with the lowest ID, with nulls last. Different texts with the same ID are
    distinguished by their hashes, and exact duplicate rows all get the same flag.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and the sizes must be positive"
        )
    texts_df = corpus.select_keyed_texts(docs_df)
    signatures_df = texts_df.mapInArrow(
        partial(
            _compute_signatures, size=shingle_words, bands=bands, band_size=band_size
        ),
        _SIGNATURE_SCHEMA,
    )
    signatures_df = corpus.materialize_rows(signatures_df)
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    nodes_df = signatures_df.groupBy(*_CONTENT).agg(
        F.min(sort_key).alias("first"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes_df = corpus.materialize_rows(
        nodes_df.withColumn("node", monotonically_increasing_id())
    )
    components_df = corpus.materialize_step(
        _cluster_nodes, nodes_df, texts_df, shingle_words, threshold
    )

    nodes_df = with_component(nodes_df.drop("buckets"), components_df)
    cluster_stats_df = nodes_df.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    return signatures_df.join(
        corpus.join_summary(nodes_df, cluster_stats_df, "component"), _CONTENT
    ).select(
        *ROW_KEY,
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        col("keeper").eqNullSafe(sort_key).alias("kept"),
    )


def drop_near_duplicates(docs_df: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster, passing ``options`` to ``cluster_near_duplicates``. Exact ties are broken arbitrarily."""
    clusters_df = cluster_near_duplicates(docs_df, **options).filter(
        col("class_size") > 1
    )
    duplicate_keys_df = corpus.materialize_rows(
        clusters_df.groupBy(*ROW_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    unique_df = corpus.drop_rows(docs_df, duplicate_keys_df)
    retained_keys_df = duplicate_keys_df.filter("kept")
    if retained_keys_df.isEmpty():
        return unique_df
    return unique_df.union(
        corpus.keep_rows(docs_df, retained_keys_df).dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], size: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, CHUNK_BYTES, _SIGNATURES_AT_ONCE):
        hashes, counts, offsets = shingle(chunk["text"], size)
        signatures = compute_dart_minhash(
            hashes, counts, offsets, bands * band_size
        ).reshape(-1, band_size, bands)
        buckets = arrays.mix64(np.arange(bands))
        for band_row in range(band_size):
            buckets = arrays.chain(buckets, signatures[:, band_row])
        content_hashes = [
            arrays.row_sums(arrays.chain(hashes, sign * counts).view(np.int64), offsets)
            for sign in (1, -1)
        ]
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ROW_KEY},
                **dict(zip(_CONTENT, content_hashes)),
                "buckets": arrays.to_list_array(
                    buckets.view(np.int64).ravel(), bands * np.arange(len(offsets))
                ),
            }
        )


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        hashes, offsets = shingle(chunk["text"], size).occurrences()
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "shingles": arrays.to_list_array(hashes.view(np.int64), offsets),
            }
        )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the connected ``component`` of every node with at least one edge."""
    members_df = corpus.materialize_rows(_find_bucket_members(nodes))
    candidates_df = broadcast_if_small(
        nodes.join(members_df.select("node").distinct(), "node").select(
            "node", "first.*"
        )
    )
    # Deduplicate by node so that duplicate rows do not each produce a shingle set.
    candidate_texts_df = corpus.apply_annotations(
        texts, candidates_df, lambda annotation: {"node": annotation["node"]}
    ).dropna(subset="node")
    candidate_texts_df = candidate_texts_df.select("node", "text").dropDuplicates(
        ["node"]
    )
    shingles_df = corpus.materialize_rows(
        candidate_texts_df.mapInArrow(
            partial(_build_shingle_sets, size=shingle_words),
            "node long, shingles array<long>",
        )
    )

    components_df = find_components(
        _link_to_leaders(members_df, shingles_df, threshold)
    )
    unresolved_df = shingles_df.join(
        broadcast_if_small(
            corpus.materialize_rows(_find_unresolved_nodes(members_df, components_df))
        ),
        "node",
    )
    return merge_similar_components(components_df, unresolved_df, threshold)


def _find_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. ``centrality`` is a node's total collision count across its buckets."""
    memberships_df = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets_df = (
        memberships_df.groupBy("bucket")
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    centrality = F.sum("others").over(Window.partitionBy("node")).alias("centrality")
    return corpus.join_summary(memberships_df, shared_buckets_df, "bucket").select(
        "bucket", "node", centrality
    )


def _link_to_leaders(
    members_df: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return verified edges from nodes to their bucket leaders."""
    edge_dfs = []
    while True:
        leaders_df = members_df.groupBy("bucket").agg(
            F.max(struct("centrality", "node")).alias("leader")
        )
        candidate_leaders_df = corpus.join_summary(members_df, leaders_df, "bucket")
        pairs_df = candidate_leaders_df.groupBy("node").agg(
            F.max("leader")["node"].alias("other")
        )
        edge_dfs.append(
            _confirm(pairs_df.filter(col("node") != col("other")), sets, threshold)
        )
        if (
            edge_dfs[-1]
            .groupBy("other")
            .count()
            .filter(col("count") >= _CROWD)
            .isEmpty()
        ):
            return reduce(DataFrame.union, edge_dfs)
        matched_nodes_df = (
            edge_dfs[-1]
            .select(explode(array("node", "other")).alias("node"))
            .distinct()
        )
        members_df = corpus.materialize_rows(
            members_df.join(matched_nodes_df, "node", "left_anti")
        )


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose Jaccard similarity meets the threshold. Spark handles join skew from popular leaders."""
    other_shingles_df = sets.select(
        col("node").alias("other"), col("shingles").alias("theirs")
    )
    total_size = F.size("shingles") + F.size("theirs")
    similarity = corpus.let(
        F.size(array_intersect("shingles", "theirs")),
        lambda overlap: overlap / (total_size - overlap),
    )
    joined_df = pairs.join(sets, "node").join(other_shingles_df, "other")
    return corpus.materialize_rows(
        joined_df.filter(similarity >= threshold).select("node", "other")
    )


def _find_unresolved_nodes(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the nodes in buckets that span more than one component."""
    labelled_df = with_component(members_df, components_df)
    mixed_buckets_df = (
        labelled_df.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        corpus.join_summary(labelled_df, mixed_buckets_df, "bucket")
        .select("node")
        .distinct()
    )
