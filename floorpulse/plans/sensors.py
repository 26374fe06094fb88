"""Sensor queries: time series, outlier detection, drift and summary statistics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.operators import outliers, signals, summaries
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive
from floorpulse.schema import CONDITION_SENSORS, MAIN_SENSORS
from floorpulse.sources.storage import new_run_folder, materialize_parquet

_TEMPERATURES = sql.points("temperature", sql.normal("temperature"))
_PLACED = f"""(
    SELECT *, {sql.epoch_to_date("timestamp")} AS day FROM sensor_readings
    WHERE machine_id IS NOT NULL AND location IS NOT NULL AND timestamp IS NOT NULL)"""


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each machine's temperature to a one-minute grid, interpolating only short gaps.

    A common grid makes machines that report at different times comparable.
    """
    return signals.resample(read_archive(spark, data_dir))


RESAMPLE_TEMPERATURE_SQL = f"""
    WITH steps AS (
        SELECT *, lead(t) OVER w AS next_t, lead(value) OVER w - value AS rise
        FROM {_TEMPERATURES} WINDOW w AS (PARTITION BY machine_id ORDER BY t))
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS grid_time, value AS temperature, false AS interpolated
    FROM steps WHERE t % 60 = 0
    UNION ALL
    SELECT machine_id, {sql.epoch_to_timestamp("g")}, value + rise * (g - t) / (next_t - t), true
    FROM (SELECT *, unnest(range(t + 1, next_t)) AS g FROM steps WHERE next_t - t <= 600)
    WHERE g % 60 = 0"""


def smooth_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each machine's vibration with an exponential moving average (ten-minute half-life).

    Weights decay by elapsed time, not per reading, so irregular sampling doesn't bias the average.
    """
    return signals.exponential_moving_average(read_archive(spark, data_dir))


def downsample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample vibration to the first, last, min and max points per machine and hour (M4).

    This keeps spikes visible on a dashboard with only a few points.
    """
    return signals.downsample_m4(read_archive(spark, data_dir))


DOWNSAMPLE_FOR_CHARTS_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS event_time, value AS vibration,
           row_number() OVER (w ORDER BY t) = 1 AS is_first,
           row_number() OVER (w ORDER BY t DESC) = 1 AS is_last,
           row_number() OVER (w ORDER BY value, t) = 1 AS is_min,
           row_number() OVER (w ORDER BY value DESC, t) = 1 AS is_max
    FROM {sql.points("vibration", "isfinite(vibration)")}
    WINDOW w AS (PARTITION BY machine_id, floor(t / 3600))
    QUALIFY is_first OR is_last OR is_min OR is_max"""


def vibration_pattern_search(
    spark: SparkSession,
    data_dir: str,
    signature: Sequence[float] = (0, 0, 1, 1, 1, 0, 0),
) -> DataFrame:
    """Find vibration subsequences that match a fault signature.

    ``signature`` has one value per two-minute interval. Matching is invariant to offset and scale.
    """
    return signals.find_pattern(read_archive(spark, data_dir), signature)


VIBRATION_PATTERN_SEARCH_SQL = f"""
    WITH slots AS (
        SELECT machine_id, {sql.floor_epoch("t", 120)} AS slot, max(value) AS peak
        FROM {sql.points("vibration", sql.normal("vibration"))} GROUP BY ALL)
    SELECT machine_id, {sql.epoch_to_timestamp("slot - 120 * place")} AS started_at,
           corr(peak, shape) AS similarity, max(peak) AS peak_vibration
    FROM (SELECT *, unnest(range(7)) AS place, unnest([0, 0, 1, 1, 1, 0, 0]) AS shape FROM slots)
    GROUP BY ALL HAVING count(*) = 7 AND min(peak) < max(peak) AND similarity >= 0.9"""


def hottest_machines_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest machines per location and day.

    Sentinel values and other out-of-range temperatures are excluded.
    """
    return outliers.hottest_machines(read_archive(spark, data_dir))


HOTTEST_MACHINES_DAILY_SQL = f"""
    SELECT location, day,
           CAST(row_number() OVER (PARTITION BY location, day
                                   ORDER BY max(temperature) DESC, machine_id) AS INT) AS heat_rank,
           machine_id, max(temperature) AS max_temperature,
           {sql.epoch_to_timestamp("first(timestamp ORDER BY temperature DESC, timestamp)")} AS peak_at,
           avg(temperature) AS avg_temperature, count(*) AS reading_count
    FROM {_PLACED} WHERE {sql.normal("temperature")}
    GROUP BY location, day, machine_id QUALIFY heat_rank <= 5"""


def rolling_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature anomalies by z-score against each machine's previous 30 minutes.

    Returns points with ``|z| > 3``. The baseline needs at least ten points and enough variance.
    """
    return outliers.rolling_anomalies(read_archive(spark, data_dir))


ROLLING_TEMPERATURE_ANOMALIES_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS event_time, value AS temperature,
           count(*) OVER w AS baseline_count, avg(value) OVER w AS baseline_mean,
           stddev_samp(value) OVER w AS baseline_stddev,
           (value - baseline_mean) / baseline_stddev AS z_score
    FROM {_TEMPERATURES}
    WINDOW w AS (PARTITION BY machine_id ORDER BY t RANGE BETWEEN 1800 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_count >= 10 AND baseline_stddev >= 0.1 AND abs(z_score) > 3"""


def peer_vibration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each machine's daily median vibration against its peers at the same location.

    The median is robust to spikes, so an outlier indicates a deviation sustained over the day.
    """
    return outliers.peer_outliers(read_archive(spark, data_dir))


PEER_VIBRATION_OUTLIERS_SQL = f"""
    WITH machines AS (
        SELECT location, day, machine_id, {sql.lower_median("vibration")} AS machine_median
        FROM {_PLACED} WHERE status = 'active' AND {sql.normal("vibration")} GROUP BY ALL),
    centres AS (
        SELECT location, day, {sql.lower_median("machine_median")} AS peer_median, count(*) AS peers
        FROM machines GROUP BY ALL),
    spreads AS (
        SELECT location, day, {sql.lower_median("abs(machine_median - peer_median)")} AS peer_spread
        FROM machines JOIN centres USING (location, day) GROUP BY ALL)
    SELECT * EXCLUDE (peers),
           CASE WHEN peers >= 3 AND peer_spread > 0
                THEN (machine_median - peer_median) / (1.4826 * peer_spread) END AS score,
           coalesce(abs(score) > 3.5, false) AS is_outlier
    FROM machines JOIN centres USING (location, day) JOIN spreads USING (location, day)"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations for each machine.

    A sensor that no longer correlates with the others may have failed.
    """
    return outliers.sensor_correlations(read_archive(spark, data_dir))


SENSOR_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT machine_id, '{a}' AS sensor_a, '{b}' AS sensor_b, count(x) AS pair_count,
           CASE WHEN count(x) >= 30 AND min(x) < max(x) AND min(y) < max(y)
                THEN corr(x, y) END AS correlation
    FROM (SELECT machine_id, if({sql.normal(a, b)}, {a}, NULL) AS x, if(x IS NULL, NULL, {b}) AS y
          FROM sensor_readings)
    WHERE machine_id IS NOT NULL GROUP BY machine_id"""
    for a, b in combinations(sorted(CONDITION_SENSORS), 2)
)


def sensor_distribution_drift(
    spark: SparkSession, data_dir: str, later_from: str = "2025-03-07"
) -> DataFrame:
    """Measure distribution drift per machine and sensor, before and after ``later_from``.

    ``drift`` is the Kolmogorov-Smirnov statistic, from 0 for identical distributions to 1 for
    disjoint ones. A high value suggests the sensor is out of calibration.
    """
    return outliers.distribution_drift(
        read_archive(spark, data_dir), to_epoch_seconds(later_from)
    )


_SENSOR_VALUES = " UNION ALL ".join(
    f"SELECT *, '{name}' AS sensor, {name} AS x FROM sensor_readings WHERE {sql.normal(name)}"
    for name in MAIN_SENSORS
)
SENSOR_DISTRIBUTION_DRIFT_SQL = f"""
    WITH counted AS (
        SELECT machine_id, sensor, timestamp >= epoch(TIMESTAMP '2025-03-07') AS is_later,
               count(*) FILTER (NOT is_later) OVER w AS earlier_count,
               count(*) FILTER (is_later) OVER w AS later_count,
               count(*) FILTER (NOT is_later) OVER (w ORDER BY x) AS earlier_below,
               count(*) FILTER (is_later) OVER (w ORDER BY x) AS later_below
        FROM ({_SENSOR_VALUES}) WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY machine_id, sensor))
    SELECT machine_id, sensor, earlier_count, later_count,
           max(abs(earlier_below / earlier_count - later_below / later_count)) AS drift
    FROM counted WHERE earlier_count > 0 AND later_count > 0 GROUP BY ALL"""


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail percentiles per location and day, and fleet-wide.

    Each estimate has a rank error of at most 0.5%.
    """
    return summaries.sensor_quantiles(read_archive(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per location and day, and estimate distinct counts from the sketches.

    Messages, machines and operators that appear on multiple days or at multiple locations are
    counted once in the rollups.
    """
    sketches_df = summaries.build_distinct_sketches(read_archive(spark, data_dir))
    return summaries.estimate_distinct_counts(
        materialize_parquet(sketches_df, new_run_folder(spark, "distinct-sketches"))
    )


def sample_readings_per_machine(
    spark: SparkSession, data_dir: str, size: int = 30, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of messages, with the same size for each machine.

    Intended for manual inspection. Use ``weight`` to extrapolate results to all messages.
    """
    return summaries.sample_per_machine(read_archive(spark, data_dir), size, seed)
