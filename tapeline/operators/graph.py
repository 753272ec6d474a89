"""Connected components of many graphs at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least

from tapeline.sources.storage import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``(graph, node, component)`` from ``(graph, node, neighbour)`` edges listed in both directions.

    Each component is labeled with its minimum node id. In each iteration, a node adopts the minimum label among its
    neighbours and propagates it to its parent (the node its current label points to). It also inherits its parent's
    label (pointer jumping), which halves long chains.
    """
    return materialize_result(lambda: _propagate_min_labels(edges))


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    keys = ["graph", "node"]
    initial_label = least(col("node"), F.min("neighbour"))
    labels = materialize(edges.groupBy(*keys).agg(initial_label.alias("component")))
    while True:
        neighbour_labels = labels.select(
            "graph", col("node").alias("neighbour"), col("component").alias("offer")
        )
        min_labels = (
            edges.join(neighbour_labels, ["graph", "neighbour"])
            .groupBy(*keys)
            .agg(F.min("offer").alias("offer"))
        )
        updates = materialize(
            labels.join(min_labels, keys).filter(col("offer") < col("component"))
        )
        if updates.isEmpty():
            return labels
        propagated = updates.select(
            "graph", explode(array("node", "component")).alias("node"), "offer"
        )
        inherited = labels.withColumnRenamed("component", "neighbour").join(
            neighbour_labels, ["graph", "neighbour"]
        )
        candidates = propagated.union(inherited.select(*keys, "offer"))
        labels = materialize(
            candidates.groupBy(*keys).agg(F.min("offer").alias("component"))
        )
