"""Connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from floorpulse.operators.skew import join_lookup, with_group_aggregates
from floorpulse.sources.storage import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the ``a``-``b`` edges to ``root``, its component's minimum.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations
    grows with the logarithm of a component's size rather than with its diameter.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    current_edges = checkpointed(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        symmetric_edges = current_edges.select(
            stack(lit(2), node, root, root, node).alias("node", "root")
        )
        large_star = (
            with_group_aggregates(symmetric_edges, ["node"], least=(F.min, "root"))
            .filter(root > node)
            .select(root.alias("node"), least(node, min_neighbour).alias("root"))
        )
        small_star = (
            with_group_aggregates(
                checkpointed(large_star.distinct()), ["node"], least=(F.min, "root")
            )
            .select(
                when(root == min_neighbour, node).otherwise(root).alias("node"),
                min_neighbour.alias("root"),
            )
            .distinct()
        )
        current_edges = checkpointed(small_star)
    return current_edges


def label_components(
    machine_nodes: DataFrame, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Add the minimum ``machine_id`` and the machine count of each machine's component.

    ``machine_nodes`` has one row per machine with the graph ``node`` that represents it.
    """
    machine_roots = checkpointed(
        join_lookup(
            machine_nodes, connected_components(edges), ["node"], "left"
        ).withColumns({"root": coalesce("root", "node"), "one": lit(1)})
    )
    aggregates = {label_col: (F.min, "machine_id"), size_col: (F.sum, "one")}
    return with_group_aggregates(machine_roots, ["root"], **aggregates).drop(
        "node", "root", "one"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    is_invalid_leaf = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_invalid_leaf.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
