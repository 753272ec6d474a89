"""Find all missing edges between components of similar sets without enumerating pairs of sets.

Prefix filtering (Xiao et al., 2008) selects the few sets that could still match a set in another component. These
candidates are partitioned into tiles of bounded size. Each pair of tiles with overlapping prefixes is compared by
matrix multiplication in a single task, which emits only the edges between components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tapeline.llm import arrays, corpus
from tapeline.operators.graph import connected_components

# Target number of shingles per tile. Counting each set as at least 256 caps a tile at about 1,024 sets.
_TILE_SHINGLES, _LEAST_WEIGHT = 2**18, 256
_COLUMNS_AT_ONCE = 1024


def find_components(node_pairs: DataFrame) -> DataFrame:
    """Return the connected ``component`` of every ``node`` in an undirected edge list."""
    edges = node_pairs.toDF("node", "neighbour")
    symmetric_edges = edges.union(edges.select("neighbour", "node")).withColumn(
        "graph", lit(0)
    )
    return connected_components(symmetric_edges).select("node", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def merge_similar_components(
    components: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Merge components containing ``sets`` (node, shingles) whose Jaccard similarity is at least ``threshold``.

    When a group spans several tiles, the first pass only compares pairs that include a group's first tile. This finds
    most of the possible merges, leaving only a few unmatched sets for the full comparison.
    """
    prefixes = corpus.materialize_rows(_build_prefix_index(sets, threshold))
    for is_first_pass in (True, False):
        entries = with_component(prefixes, components)
        tiles = corpus.materialize_rows(_assign_tiles(entries))
        pairs = corpus.materialize_rows(
            _find_candidate_tile_pairs(
                entries.join(tiles.select("node", "tile"), "node")
            )
        )
        is_deferred = (col("one.slice") > 0) & (col("two.slice") > 0) & is_first_pass
        edges = corpus.materialize_rows(
            _compare(pairs.filter(~is_deferred), tiles.join(sets, "node"), threshold)
        )
        if not edges.isEmpty():
            merged = find_components(edges)
            relabeled = with_component(
                components.toDF("member", "node"), merged
            ).select("member", "component")
            components = merged.union(relabeled).distinct()
        if pairs.filter(is_deferred).isEmpty():
            break
    return components


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index the shingles of each set that could be the rarest one it shares with a similar set.

    With shingles ordered by ascending frequency, the overlap of two sets cannot exceed the length of either suffix
    starting at their first shared shingle. Similar sets must overlap by at least ``t / (1 + t)`` of their combined
    size. Together these bounds give ``reach``: the maximum size of a set that can match at that shingle.
    """
    min_overlap_ratio = threshold / (1 + threshold) * (1 - 1e-9)
    entries = sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    shared = corpus.join_summary(
        entries, entries.groupBy("shingle").count().filter(col("count") > 1), "shingle"
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = shared.select(
        "shingle",
        "node",
        "size",
        (suffix_length / min_overlap_ratio - col("size")).alias("reach"),
    )
    prefixes = ranked.filter(col("reach") >= threshold * col("size"))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
        count("*").alias("company"),
    )
    is_candidate = (
        (col("company") > 1)
        & (col("least") <= col("reach"))
        & (col("size") <= col("most"))
    )
    return (
        corpus.join_summary(prefixes, shingle_stats, "shingle")
        .filter(is_candidate)
        .drop("least", "most")
    )


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign each node a ``tile`` by its most frequent prefix shingle, tiling that shingle's main component separately."""
    nodes = entries.groupBy("node", "component", "size").agg(
        F.max(struct("company", "shingle"))["shingle"].alias("cell"),
        F.max("reach").alias("reach"),
    )
    main_components = nodes.groupBy("cell").agg(
        F.max(struct(col("reach") / col("size"), "component")).alias("main")
    )
    group_key = xxhash64("cell", col("component") == col("main.component")).alias(
        "crowd"
    )
    nodes = corpus.join_summary(nodes, main_components, "cell").select(
        "node", "component", "size", group_key
    )
    num_slices = ceil(
        F.sum(greatest("size", lit(_LEAST_WEIGHT))) / _TILE_SHINGLES
    ).alias("slices")
    tile = struct("crowd", pmod(xxhash64("node"), "slices").alias("slice")).alias(
        "tile"
    )
    return corpus.join_summary(
        nodes, nodes.groupBy("crowd").agg(num_slices), "crowd"
    ).select("node", "component", tile)


def _find_candidate_tile_pairs(entries: DataFrame) -> DataFrame:
    """Return tile pairs (``one``, ``two``) where different components share a shingle and pass the size filter."""
    tile_stats = entries.groupBy("shingle", "tile").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole_class"
        ),
    )
    joined = (
        tile_stats.alias("a")
        .join(tile_stats.alias("b"), "shingle")
        .filter("a.tile <= b.tile")
    )
    candidates = joined.filter(
        "a.size <= b.reach AND b.size <= a.reach AND (a.sole_class = b.sole_class) IS NOT TRUE"
    )
    return candidates.selectExpr("a.tile AS one", "b.tile AS two").distinct()


def _compare(pairs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    pair_members = pairs.withColumn(
        "tile", explode(array_distinct(array("one", "two")))
    ).join(members, "tile")
    side_flags = [(col("tile") == col(side)).alias(side) for side in ("one", "two")]
    grouped = pair_members.select(
        xxhash64("one", "two").alias("pair"), *side_flags, "component", "shingles"
    ).groupBy("pair")
    return grouped.applyInArrow(
        lambda table: _link_similar_components(table, threshold),
        "component long, other long",
    )


def _link_similar_components(table: pa.Table, threshold: float) -> pa.Table:
    """Union components with similar sets across a tile pair, mapping each non-root to its smallest connected ID."""
    sets = table["shingles"].combine_chunks()
    is_left = table["one"].to_numpy()
    is_right = table["two"].to_numpy()
    sizes = sets.value_lengths().to_numpy()
    overlap = _count_shared_shingles(
        arrays.parent_row_indices(sizes),
        arrays.factorize_keys(sets.flatten().to_numpy())[1],
        is_left,
        is_right,
    )
    left_idx, right_idx = np.nonzero(
        overlap / (sizes[is_left, None] + sizes[is_right] - overlap) >= threshold
    )

    component_ids, labels = arrays.factorize_keys(table["component"].to_numpy())
    edges = np.stack([labels[is_left][left_idx], labels[is_right][right_idx]])
    root = np.arange(len(component_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    return pa.table({"component": component_ids, "other": component_ids[root]}).filter(
        component_ids != component_ids[root]
    )


def _count_shared_shingles(
    row: np.ndarray, shingle: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right rows. Counts are only exact for two different rows."""
    is_shared = (
        (np.bincount(shingle) > 1)
        & (np.bincount(shingle, is_left[row]) > 0)
        & (np.bincount(shingle, is_right[row]) > 0)
    )
    row = row[is_shared[shingle]]
    shingle = shingle[is_shared[shingle]]
    chunk_ids, column = np.divmod((np.cumsum(is_shared) - 1)[shingle], _COLUMNS_AT_ONCE)
    overlap = np.zeros((is_left.sum(), is_right.sum()))
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros((len(is_left), _COLUMNS_AT_ONCE), np.float32)
        incidence[row[chunk_ids == chunk_id], column[chunk_ids == chunk_id]] = 1
        overlap += incidence[is_left] @ incidence[is_right].T
    return overlap
