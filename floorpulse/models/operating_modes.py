"""Fleet operating modes: k-means clusters of five-minute sensor averages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

from floorpulse.functions.epochs import floor_to_interval
from floorpulse.functions.readings import in_range, present
from floorpulse.schema import NORMAL_RANGES, WINDOW_SECONDS
from floorpulse.session import get_fixed_partition_count

# Maps each feature column to the sensor column it averages.
MODE_SENSORS = {
    "avg_temperature": "temperature",
    "avg_vibration": "vibration",
    "avg_power": "power_consumption_kw",
    "avg_current": "motor_current_amps",
}

Centroid = dict[str, float]

_WINDOW_KEY_COLUMNS = ("machine_id", "window_start")
_SENSOR_RANGE_WIDTHS = {
    name: NORMAL_RANGES[sensor][1] - NORMAL_RANGES[sensor][0]
    for name, sensor in MODE_SENSORS.items()
}


def aggregate_sensor_windows(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Average the sensors per machine and window, using readings where all are in range."""
    return (
        readings.filter(
            present("machine_id", "timestamp") & in_range(*MODE_SENSORS.values())
        )
        .groupBy(
            "machine_id",
            floor_to_interval("timestamp", window_seconds).alias("window_start"),
        )
        .agg(*[avg(sensor).alias(name) for name, sensor in MODE_SENSORS.items()])
    )


def fit_modes(windows: DataFrame, num_modes: int = 4, seed: int = 0) -> list[Centroid]:
    """Cluster range-scaled features and return centroids in sensor units, by ascending power."""
    distinct_rows = windows.select(*MODE_SENSORS).distinct().take(num_modes + 1)
    if len(distinct_rows) <= num_modes:
        centroids = [row.asDict() for row in distinct_rows]
    else:
        centroids = _fit_k_means(windows, num_modes, seed)
    return sorted(
        centroids, key=lambda centroid: (centroid["avg_power"], *centroid.values())
    )


def with_mode(windows: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as ``operating_mode``, and its scaled ``squared_distance``."""

    def build_candidate(index: int, centroid: Centroid) -> Column:
        deltas = [
            (col(name) - centroid[name]) / width
            for name, width in _SENSOR_RANGE_WIDTHS.items()
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        return struct(squared_distance.alias("distance"), lit(index).alias("number"))

    candidates = array(
        *[build_candidate(index, centroid) for index, centroid in enumerate(centroids)]
    )
    nearest = array_min(candidates.cast("array<struct<distance:double,number:int>>"))
    return windows.withColumns(
        {"operating_mode": nearest["number"], "squared_distance": nearest["distance"]}
    )


def _fit_k_means(windows: DataFrame, num_modes: int, seed: int) -> list[Centroid]:
    # Initial centroids are sampled by position, so a seeded fit needs a fixed row order to be reproducible.
    num_partitions = get_fixed_partition_count(windows.sparkSession)
    ordered = windows.repartition(
        num_partitions, *_WINDOW_KEY_COLUMNS
    ).sortWithinPartitions(*_WINDOW_KEY_COLUMNS)
    scaled = array_to_vector(
        array(*[col(name) / width for name, width in _SENSOR_RANGE_WIDTHS.items()])
    )
    kmeans = KMeans(k=num_modes, seed=seed, initSteps=num_modes, tol=1e-3)
    return [
        {
            name: float(value) * width
            for (name, width), value in zip(_SENSOR_RANGE_WIDTHS.items(), centroid)
        }
        for centroid in kmeans.fit(
            ordered.select(scaled.alias("features"))
        ).clusterCenters()
    ]
