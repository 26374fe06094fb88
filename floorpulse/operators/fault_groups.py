"""Group machines that repeatedly report the same error at the same time and location.

An *occasion* is a (location, error code, time window) key. Two machines are linked when they share
at least two. One outage can put a whole site into an occasion, so machine pairs are never
materialized as rows. Single-machine occasions cannot produce links and are filtered out. Machines
with identical remaining occasions are collapsed into one weighted *node*, so site-wide outages
take linear work.

Nodes are sorted by site and packed into *blocks* of bounded size. A *tile* is a pair of blocks and
their shared occasions. One task computes a tile's edges using bitsets and returns one row per
node: its number of linked machines in that tile, and the root of its local component.
"""

import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from floorpulse.functions.epochs import slot
from floorpulse.functions.readings import has_error, present
from floorpulse.operators.graph import label_components
from floorpulse.operators.skew import join_lookup, with_group_aggregates
from floorpulse.schema import WINDOW_SECONDS
from floorpulse.sources.storage import checkpointed

# Pickle this module by value so executors can run the tile UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OCCASION = ["location", "error_code", "window"]
# Minimum size a node contributes to its block, which bounds the length of the bitsets.
_LEAST_SIZE = 64


def shared_fault_groups(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS, block_size: int = 2**18
) -> DataFrame:
    """Return the occasion count, direct link count and fault group of each machine with errors.

    A fault group is a connected component of linked machines. ``block_size`` is the target total
    of occasions across a block's nodes. It controls task size and does not affect the result.
    """
    faults = checkpointed(
        readings.where(present("machine_id", "location", "timestamp") & has_error())
        .withColumn("window", slot("timestamp", window_seconds))
        .select("machine_id", *_OCCASION)
        .distinct()
        .withColumn("visit", monotonically_increasing_id())
    )
    keyed_faults = with_group_aggregates(
        faults, _OCCASION, occasion=(F.min, "visit"), last=(F.max, "visit")
    )
    shared_faults = checkpointed(
        keyed_faults.where("occasion < last").select(
            "machine_id", "location", "occasion"
        )
    )
    histories = checkpointed(_build_fault_histories(shared_faults))
    nodes = checkpointed(_assign_node_blocks(histories, block_size))
    tile_edges = checkpointed(
        _spread_over_tiles(shared_faults.join(nodes, "machine_id"))
        .groupBy("low", "high")
        .applyInPandas(_find_tile_edges, "node long, partners long, root long")
    )
    partner_counts = tile_edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    link_counts = nodes.join(partner_counts, "node", "left").select(
        "history",
        "node",
        (zeroifnull("partners") + col("weight") - 1).alias("link_count"),
    )
    machine_nodes = (
        faults.groupBy("machine_id")
        .agg(
            count("*").alias("occasion_count"), (-1 - F.min("visit")).alias("lone_node")
        )
        .join(join_lookup(histories, link_counts, ["history"]), "machine_id", "left")
        .select(
            "machine_id",
            "occasion_count",
            zeroifnull("link_count").alias("link_count"),
            coalesce("node", "lone_node").alias("node"),
        )
    )
    edges = tile_edges.select(col("node").alias("a"), col("root").alias("b"))
    return label_components(machine_nodes, edges, "fault_group", "group_size")


def _build_fault_histories(shared_faults: DataFrame) -> DataFrame:
    """Return machines with at least two shared occasions and a 128-bit hash of those occasions."""
    hash_parts = [bit_xor(xxhash64(lit(seed), "occasion")) for seed in (1, 2)]
    return (
        shared_faults.groupBy("machine_id")
        .agg(
            count("*").alias("n_shared"),
            mode("location", True).alias("site"),
            struct(*hash_parts).alias("history"),
        )
        .where("n_shared > 1")
    )


def _assign_node_blocks(histories: DataFrame, block_size: int) -> DataFrame:
    """Assign each distinct history a ``node`` and ``block`` ID, both increasing in site order."""
    node_size = greatest("n_shared", lit(_LEAST_SIZE))
    partition_window = Window.partitionBy("range").orderBy("node")
    offset = F.sum(node_size).over(partition_window) - node_size
    min_aggs = [F.min(name).alias(name) for name in ("machine_id", "n_shared", "site")]
    return (
        histories.groupBy("history")
        .agg(count("*").alias("weight"), *min_aggs)
        .orderBy("site", "machine_id")
        .withColumns(
            {"node": monotonically_increasing_id(), "range": spark_partition_id()}
        )
        .withColumn(
            "block", col("range").cast("long") * 2**32 + slot(offset, block_size)
        )
    )


def _spread_over_tiles(visits: DataFrame) -> DataFrame:
    """Replicate each (node, occasion) row per block that has another node with that occasion."""
    block = col("block")
    other_block = col("other")
    occasion_blocks = (
        visits.groupBy("occasion", block)
        .agg(count("*").alias("crowd"))
        .withColumn("blocks", collect_list(block).over(Window.partitionBy("occasion")))
    )
    return (
        visits.join(occasion_blocks, ["occasion", "block"])
        .withColumn("other", explode("blocks"))
        .where((other_block != block) | (col("crowd") > 1))
        .select(
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
            (block < other_block).alias("is_low"),
            "node",
            "weight",
            "occasion",
        )
    )


def _find_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
    """Return the linked nodes of a tile. In a two-block tile, only cross-block edges count."""
    node_indices, nodes = pd.factorize(tile["node"], sort=True)
    node_occasions = list(zip(node_indices.tolist(), tile["occasion"].tolist()))
    occasion_masks = defaultdict(int)
    for index, occasion in node_occasions:
        occasion_masks[occasion] |= 1 << index
    seen = [0] * len(nodes)
    adjacency = [0] * len(nodes)
    for index, occasion in node_occasions:
        adjacency[index] |= seen[index] & occasion_masks[occasion]
        seen[index] |= occasion_masks[occasion]

    low_node_count = tile["node"][tile["is_low"]].nunique()
    low_block_mask = (1 << low_node_count) - 1

    def get_candidate_mask(index: int) -> int:
        if not low_node_count:
            return ~(1 << index)
        return ~low_block_mask if index < low_node_count else low_block_mask

    weight_masks = defaultdict(int)
    for index, weight in dict(
        zip(node_indices.tolist(), tile["weight"].tolist())
    ).items():
        weight_masks[weight] |= 1 << index

    def count_machines(node_mask: int) -> int:
        return sum(
            weight * (node_mask & mask).bit_count()
            for weight, mask in weight_masks.items()
        )

    partner_counts = [
        count_machines(mask & get_candidate_mask(index))
        for index, mask in enumerate(adjacency)
    ]
    edges = pd.DataFrame(
        {
            "node": nodes,
            "partners": partner_counts,
            "root": nodes[_find_component_roots(adjacency)],
        }
    )
    return edges[edges["partners"] > 0]


def _find_component_roots(adjacency: list[int]) -> list[int]:
    """Return the lowest index in each node's component, given one adjacency bitset per node."""
    roots = list(range(len(adjacency)))
    unvisited = (1 << len(adjacency)) - 1
    for root in range(len(adjacency)):
        frontier = unvisited & (1 << root)
        while frontier:
            index = frontier.bit_length() - 1
            roots[index] = root
            unvisited ^= 1 << index
            frontier = (frontier | adjacency[index]) & unvisited
    return roots
