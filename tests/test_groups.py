"""Tests for proximity clusters and fault groups against a brute-force pairwise reference."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from floorpulse.functions.geo import EARTH_RADIUS_M
from floorpulse.operators import fault_groups
from floorpulse.operators.fault_groups import shared_fault_groups
from floorpulse.operators.graph import connected_components
from floorpulse.operators.places import proximity_clusters
from tests.builders import make_reading, make_readings_df
from tests.comparing import assert_same_rows, collect_sorted_rows

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


def get_connected_components(nodes, edges):
    """Map each node to the minimum node ID and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        node: (min(component), len(component)) for node, component in components.items()
    }


def great_circle_distance_m(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(400, 700)),
        (800, 800),
        (999, 400),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = get_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        collect_sorted_rows(actual, "node", "root"),
        [(node, root) for node, (root, _) in expected.items() if node != root],
    )


def test_proximity_clusters_with_dense_groups_near_distance_threshold(spark):
    rng = random.Random(4)

    def make_diagonal_positions(east, north):
        """Return 60 machine positions on a diagonal, so their bounding box is a loose fit."""
        offsets = [rng.uniform(0, 15) for _ in range(60)]
        return [(north + offset, east - offset) for offset in offsets]

    positions_m = [(rng.uniform(0, 500), rng.uniform(3000, 3500)) for _ in range(80)]
    for east, gap_m in [(0, 49.999), (1000, 50.5)]:
        shift = gap_m / math.sqrt(2)
        positions_m += make_diagonal_positions(east, 100) + make_diagonal_positions(
            east + shift, 100 + shift
        )
    coordinates = [
        (north * DEGREES_PER_METRE, east * DEGREES_PER_METRE)
        for north, east in positions_m
    ]
    coordinates += [(5.0, 5.0)] * 40 + [(10.0, 179.9999), (10.0, -179.9999)]
    coordinates += [(89.9999, 0.0), (89.9999, 180.0)]
    positions = {f"M-{index}": lat_lon for index, lat_lon in enumerate(coordinates)}

    edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if great_circle_distance_m(positions[a], positions[b]) <= 50
    ]
    rows = [(machine, *lat_lon) for machine, lat_lon in positions.items()]
    actual = proximity_clusters(
        spark.createDataFrame(rows, ["machine_id", "lat", "lon"])
    )
    assert_same_rows(
        collect_sorted_rows(actual, "machine_id", "cluster_id", "cluster_size"),
        [
            (machine, *cluster)
            for machine, cluster in get_connected_components(positions, edges).items()
        ],
    )


@pytest.mark.parametrize("block_size", [5000, 2**18], ids=["many blocks", "one block"])
def test_fault_groups_with_site_wide_outages(spark, block_size):
    rng = random.Random(8)
    fault_windows = {
        f"M-{index}": {
            *rng.sample(range(10, 90), rng.choice([0, 1, 1, 2, 4])),
            *rng.choice([[0], [0], [1, 2], [3], [100 + index]]),
        }
        for index in range(800)
    }
    rows = [
        make_reading(300 * window + second, machine, error_code="E1")
        for machine, windows in fault_windows.items()
        for window in windows
        for second in (0, 299)
    ]
    edges = [
        (a, b)
        for a, b in combinations(fault_windows, 2)
        if len(fault_windows[a] & fault_windows[b]) >= 2
    ]
    edge_counts = Counter(machine for edge in edges for machine in edge)
    assert_same_rows(
        collect_sorted_rows(
            shared_fault_groups(make_readings_df(spark, rows), block_size=block_size)
        ),
        [
            (machine, len(fault_windows[machine]), edge_counts[machine], *group)
            for machine, group in get_connected_components(fault_windows, edges).items()
        ],
    )


def test_machines_sharing_only_outages_are_collapsed_before_tiling(spark, monkeypatch):
    rows = [
        make_reading(300 * window, f"M-{index}", error_code="E1")
        for index in range(2000)
        for window in (0, 1, 2 + index)
    ]
    tiling_inputs = []
    original = fault_groups._spread_over_tiles
    monkeypatch.setattr(
        fault_groups,
        "_spread_over_tiles",
        lambda df: tiling_inputs.append(df) or original(df),
    )
    groups = shared_fault_groups(make_readings_df(spark, rows), block_size=640)
    assert (
        collect_sorted_rows(groups.drop("machine_id"))
        == [(3, 1999, "M-0", 2000)] * 2000
    )
    assert tiling_inputs[0].count() == 2
