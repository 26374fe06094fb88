"""Geospatial analysis of GPS fixes: position jumps, median positions and proximity clusters."""

import json
import math
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    from_json,
    greatest,
    lit,
    shiftright,
    sqrt,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from floorpulse.functions import geo
from floorpulse.functions.epochs import DAY, slot
from floorpulse.functions.readings import present, unpivot_values
from floorpulse.operators.graph import label_components
from floorpulse.operators.sequences import (
    exact_percentiles,
    to_machine_time_series,
    with_previous_row,
)
from floorpulse.operators.skew import top_n_per_group
from floorpulse.sources.storage import checkpointed

_AXES = ("x", "y", "z")
# Distinct coordinates are sorted in blocks of 1e-6 degrees, with 20,000 blocks per parent block.
_DEGREE_BLOCK_WIDTHS = (1e-6, 20_000)
# Cells with at most this many distinct points are compared exhaustively.
_MAX_CELL_SAMPLE_POINTS = 32


def find_position_jumps(
    readings: DataFrame, min_distance_m: float = 500.0
) -> DataFrame:
    """Return GPS fixes more than ``min_distance_m`` from the same machine's previous fix."""
    lat = geo.get_coordinate("lat")
    lon = geo.get_coordinate("lon")
    fixes = to_machine_time_series(
        readings,
        geo.is_valid_gps_fix(lat, lon),
        fix=struct(lat.alias("lat"), lon.alias("lon")),
    ).select("machine_id", "second", "fix.*")
    distance = geo.haversine_distance_m(
        *map(col, ("previous.lat", "previous.lon", "lat", "lon"))
    )
    jumps = with_previous_row(
        fixes,
        ["machine_id"],
        order=["second"],
        columns=["second", "lat", "lon"],
        blocks=[slot("second", DAY)],
        keep=distance > min_distance_m,
    )
    return jumps.select(
        "machine_id",
        timestamp_seconds("second").alias("to_time"),
        timestamp_seconds("previous.second").alias("from_time"),
        "lat",
        "lon",
        distance.alias("distance_m"),
        (distance / (col("second") - col("previous.second"))).alias("speed_mps"),
    )


def median_positions(readings: DataFrame) -> DataFrame:
    """Return each machine's exact median ``lat`` and ``lon`` (lower median for even counts)."""
    coordinates = {axis: geo.get_coordinate(axis) for axis in ("lat", "lon")}
    keys = ("machine_id", "axis")
    histogram = (
        readings.filter(present("machine_id") & geo.is_valid_gps_fix(**coordinates))
        .select("machine_id", unpivot_values(coordinates).alias("axis", "degrees"))
        .groupBy(*keys, "degrees")
        .count()
    )
    axis, median = col("axis"), col("median")
    return (
        exact_percentiles(
            histogram, keys, "degrees", _DEGREE_BLOCK_WIDTHS, {"median": 50}
        )
        .groupBy("machine_id")
        .agg(*[F.max(when(axis == name, median)).alias(name) for name in coordinates])
    )


def proximity_clusters(positions: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Group machines by single-linkage clustering with a distance threshold of ``radius_m``.

    Points are bucketed into a 3D grid whose cell diagonal is the radius, so machines in one cell
    are linked without a distance check. Cells are the graph's nodes, with at most 124 neighbours.
    """
    max_distance = geo.arc_to_chord_m(radius_m)
    cell_width = max_distance / math.sqrt(3) * (1 - 1e-6)
    points = checkpointed(
        positions.withColumns(geo.to_cartesian_m(col("lat"), col("lon")))
    )
    machine_nodes = points.select(
        *positions.columns, _cell_key(cell_width).alias("node")
    )
    edges = _find_linked_cells(
        points.select(*_AXES).distinct(), cell_width, max_distance
    )
    return label_components(machine_nodes, edges, "cluster_id", "cluster_size")


def _find_linked_cells(
    points: DataFrame, cell_width: float, max_distance: float
) -> DataFrame:
    """Return neighbouring cells ``a`` and ``b`` with a pair of points within ``max_distance``.

    Cell pairs are pruned by bounding box, then tested on a sample of each cell's points. For small
    cells the sample contains every point. Unresolved dense pairs are subdivided into cells half as
    wide and retested, so the result is exact without an all-pairs comparison of dense cells.
    """
    cells = _summarize_cells(points, cell_width).withColumn("key", col("cell"))
    candidate_pairs = _neighbouring_cells(cells)
    edge_dfs = []
    for level in count(1):
        classified = _classify_cell_pairs(candidate_pairs, cells, max_distance)
        edge_dfs.append(classified.filter("linked").select("a", "b"))
        candidate_pairs = classified.filter("crowded").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if candidate_pairs.isEmpty():
            break
        parent = struct(
            *[shiftright(col("cell")[axis], 1).alias(axis) for axis in _AXES]
        )
        cells = _summarize_cells(points, cell_width / 2**level).withColumn(
            "key", parent
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell ``a`` with the 62 cells ``b`` that sort after it within two steps per axis."""
    offsets = [
        dict(zip(_AXES, offset))
        for offset in product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    offset_array = from_json(
        lit(json.dumps(offsets)), "array<struct<x:bigint,y:bigint,z:bigint>>"
    )
    neighbour = struct(
        *[(col("a")[axis] + col("step")[axis]).alias(axis) for axis in _AXES]
    )
    return cells.select(
        col("cell").alias("a"), explode(offset_array).alias("step")
    ).select(
        "a", neighbour.alias("b"), col("a").alias("key_a"), neighbour.alias("key_b")
    )


def _classify_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Join each pair to its cells by key, prune by bounding box and flag the remaining pairs.

    ``linked`` means two sampled points are within ``max_distance``. ``crowded`` means either cell
    has more points than its sample holds.
    """
    pairs = pairs.select("a", "b", "key_a", "key_b")
    for side in "ab":
        pairs = pairs.join(
            cells.toDF(*[f"{name}_{side}" for name in cells.columns]), f"key_{side}"
        )
    return checkpointed(
        pairs.filter(_box_distance() <= max_distance).select(
            "a",
            "b",
            col("cell_a").alias("key_a"),
            col("cell_b").alias("key_b"),
            _any_pair_within(max_distance).alias("linked"),
            (greatest("size_a", "size_b") > _MAX_CELL_SAMPLE_POINTS).alias("crowded"),
        )
    )


def _summarize_cells(points: DataFrame, cell_width: float) -> DataFrame:
    """Return each cell's point count, bounding box and a sample of up to 32 points."""
    cell_points = points.withColumn("cell", _cell_key(cell_width))
    bounding_boxes = cell_points.groupBy("cell").agg(
        F.count("*").alias("size"),
        struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
    )
    samples = (
        top_n_per_group(
            cell_points, ["cell"], [xxhash64(*_AXES)], _MAX_CELL_SAMPLE_POINTS, "rank"
        )
        .groupBy("cell")
        .agg(collect_list(struct(*_AXES)).alias("points"))
    )
    return checkpointed(bounding_boxes.join(samples, "cell"))


def _cell_key(cell_width: float) -> Column:
    return struct(*[slot(axis, cell_width).alias(axis) for axis in _AXES])


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _box_distance() -> Column:
    def get_axis_gap(axis: str) -> Column:
        a_above = col("low_a")[axis] - col("high_b")[axis]
        b_above = col("low_b")[axis] - col("high_a")[axis]
        return greatest(a_above, b_above, lit(0.0))

    return _euclidean_norm([get_axis_gap(axis) for axis in _AXES])


def _any_pair_within(max_distance: float) -> Column:
    def is_within_distance(a: Column, b: Column) -> Column:
        return _euclidean_norm([a[axis] - b[axis] for axis in _AXES]) <= max_distance

    return exists(
        "points_a", lambda a: exists("points_b", lambda b: is_within_distance(a, b))
    )
