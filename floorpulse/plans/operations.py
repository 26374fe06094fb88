"""Site operations queries: machine status, energy, production and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.jobs.location_history import LocationHistory
from floorpulse.operators import places, production, usage
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive
from floorpulse.sources.storage import new_run_folder

_STATUS_POINTS = sql.points("status", "status IS NOT NULL")
_IS_FIX = """
    gps_coordinates['lat'] BETWEEN -90 AND 90 AND gps_coordinates['lon'] BETWEEN -180 AND 180
    AND (gps_coordinates['lat'] <> 0 OR gps_coordinates['lon'] <> 0)"""
_DISTANCE = """
    2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))"""


def _forward_fill_sql(points: str) -> str:
    """Build SQL that forward-fills each point to one row per second, for up to five minutes."""
    return f"""(
        SELECT machine_id, value, {sql.epoch_to_date("unnest(range(t, until))")} AS day
        FROM (SELECT *, least(lead(t) OVER (PARTITION BY machine_id ORDER BY t), t + 300) AS until
              FROM {points}))"""


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings into status episodes, each with its next status.

    An episode ends on a status change or a gap of more than five minutes between readings.
    """
    return usage.status_episodes(read_archive(spark, data_dir))


STATUS_EPISODES_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("first_t")} AS started_at,
           {sql.epoch_to_timestamp("last_t")} AS last_seen_at, value AS status, n AS point_count,
           CASE WHEN next_t - last_t <= 300 THEN next_value END AS next_status
    FROM {sql.find_runs(_STATUS_POINTS, 300)}"""


def daily_machine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds each machine spent active, idle and requiring maintenance per day.

    Each status is forward-filled to the next reading, for up to five minutes, so frequent
    reporting does not skew the result.
    """
    return usage.daily_utilization(read_archive(spark, data_dir))


DAILY_MACHINE_UTILIZATION_SQL = f"""
    SELECT machine_id, day, count(*) FILTER (value = 'active') AS active_seconds,
           count(*) FILTER (value = 'idle') AS idle_seconds,
           count(*) FILTER (value = 'maintenance_required') AS maintenance_seconds,
           count(*) - active_seconds - idle_seconds - maintenance_seconds AS other_seconds,
           active_seconds / count(*) AS utilization
    FROM {_forward_fill_sql(_STATUS_POINTS)} GROUP BY machine_id, day"""


def daily_location_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy consumption in kWh per location and day.

    Each power reading is forward-filled to the machine's next one, for up to five minutes.
    Out-of-range readings are ignored rather than treated as zero.
    """
    return usage.daily_energy(read_archive(spark, data_dir))


_POWER_POINTS = sql.points(
    "{'kw': power_consumption_kw, 'placed': location IS NOT NULL, 'location': location}",
    sql.normal("power_consumption_kw"),
)
DAILY_LOCATION_ENERGY_SQL = f"""
    SELECT value.location AS location, day, fsum(value.kw) / 3600 AS energy_kwh,
           count(*) AS machine_seconds, count(DISTINCT machine_id) AS machine_count
    FROM {_forward_fill_sql(_POWER_POINTS)} GROUP BY ALL"""


def daily_unproductive_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily energy consumption while idle or requiring maintenance.

    This shows where powering down or faster maintenance would save the most energy.
    """
    return usage.unproductive_energy(read_archive(spark, data_dir))


_STATUS_POWER_POINTS = sql.points(
    "{'kw': power_consumption_kw, 'status': coalesce(status, '')}",
    sql.normal("power_consumption_kw"),
)
DAILY_UNPRODUCTIVE_ENERGY_SQL = f"""
    SELECT machine_id, day, fsum(value.kw) / 3600 AS energy_kwh,
           fsum(if(value.status = 'idle', value.kw, 0)) / 3600 AS idle_kwh,
           fsum(if(value.status = 'maintenance_required', value.kw, 0)) / 3600 AS maintenance_kwh,
           (idle_kwh + maintenance_kwh) / energy_kwh AS unproductive_share
    FROM {_forward_fill_sql(_STATUS_POWER_POINTS)} GROUP BY machine_id, day"""


def location_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's daily peak power demand and the 15-minute window in which it occurred.

    Demand is the sum of the machines' mean power, which determines the required supply capacity.
    """
    return usage.peak_demand(read_archive(spark, data_dir))


LOCATION_PEAK_DEMAND_SQL = f"""
    WITH means AS (
        SELECT location, {sql.epoch_to_date("timestamp")} AS day, {sql.floor_epoch("timestamp", 900)} AS t,
               machine_id, avg(power_consumption_kw) AS kw
        FROM sensor_readings
        WHERE machine_id IS NOT NULL AND location IS NOT NULL AND timestamp IS NOT NULL
          AND {sql.normal("power_consumption_kw")}
        GROUP BY ALL),
    demand AS (
        SELECT location, day, t, sum(kw) AS demand, count(*) AS machines,
               max(sum(kw)) OVER (PARTITION BY location, day) - sum(kw) <= 0.000001 AS is_peak
        FROM means GROUP BY location, day, t)
    SELECT location, day, {sql.epoch_to_timestamp("min(t) FILTER (is_peak)")} AS peak_start,
           max(demand) AS peak_kw, min_by(machines, t) FILTER (is_peak) AS machines_at_peak,
           count(*) AS window_count, avg(demand) AS mean_kw
    FROM demand GROUP BY location, day"""


def runtime_counter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating hours per machine and day from the runtime counter, handling resets."""
    return usage.daily_runtime(read_archive(spark, data_dir))


RUNTIME_COUNTER_USAGE_SQL = f"""
    SELECT machine_id, {sql.epoch_to_date("t")} AS day,
           CAST(sum(greatest(step, 0)) AS BIGINT) AS hours_run,
           count(*) FILTER (step < 0) AS reset_count, max_by(value, t) AS closing_hours
    FROM (SELECT *, value - lag(value) OVER (PARTITION BY machine_id ORDER BY t) AS step
          FROM {sql.points("runtime_hours", sql.normal("runtime_hours"))})
    GROUP BY ALL"""


def shift_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units produced, defects and energy cost per shift and operator.

    Each row includes both the operator's and the location's defect rate for that shift.
    """
    return production.shift_report(read_archive(spark, data_dir))


_SHIFT_START = sql.epoch_to_timestamp(
    sql.floor_epoch("CAST(timestamp AS BIGINT) - 21600", 28800) + " + 21600"
)
SHIFT_DEFECT_RATES_SQL = f"""
    WITH operators AS (
        SELECT {_SHIFT_START} AS shift_start, location, operator_id, count(*) AS reading_count,
               CAST(sum(production_count) AS BIGINT) AS units,
               CAST(sum(defect_count) AS BIGINT) AS defects,
               sum(energy_cost_estimate) FILTER ({sql.normal("energy_cost_estimate")})
                   AS energy_cost
        FROM sensor_readings
        WHERE timestamp IS NOT NULL AND {sql.normal("production_count", "defect_count")}
        GROUP BY ALL)
    SELECT * EXCLUDE (energy_cost), defects / units AS defect_rate,
           sum(defects) OVER w / sum(units) OVER w AS location_defect_rate, energy_cost
    FROM operators WINDOW w AS (PARTITION BY shift_start, location)"""


def daily_equipment_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily OEE as the product of availability, performance and quality.

    The lowest of the three factors shows whether downtime, speed or defects cost the most output.
    """
    return production.equipment_effectiveness(read_archive(spark, data_dir))


DAILY_EQUIPMENT_EFFECTIVENESS_SQL = f"""
    WITH produced AS (
        SELECT machine_id, {sql.epoch_to_date("timestamp")} AS day,
               avg(production_count) / 5000 AS performance,
               1 - sum(defect_count) / sum(production_count) AS quality
        FROM sensor_readings
        WHERE status = 'active' AND {sql.normal("production_count", "defect_count")} GROUP BY ALL)
    SELECT machine_id, day,
           active_seconds / nullif(active_seconds + maintenance_seconds, 0) AS availability,
           performance, quality,
           if(availability = 0, 0, availability * performance * quality) AS effectiveness
    FROM ({DAILY_MACHINE_UTILIZATION_SQL}) LEFT JOIN produced USING (machine_id, day)"""


def high_defect_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of location, operator, status, error and wear with high defect rates.

    Each row combines up to three attributes and covers at least 30 readings, with a defect rate
    of at least 1.5 times the fleet's.
    """
    return production.defect_conditions(read_archive(spark, data_dir))


HIGH_DEFECT_CONDITIONS_SQL = f"""
    WITH used AS (
        SELECT *, CASE WHEN {sql.normal("bearing_wear_mm")} THEN bearing_wear_mm >= 0.3 END AS worn
        FROM sensor_readings WHERE {sql.normal("production_count", "defect_count")}),
    conditions AS (
        SELECT location, operator_id, status, error_code, worn, count(*) AS reading_count,
               CAST(sum(production_count) AS BIGINT) AS units,
               CAST(sum(defect_count) AS BIGINT) AS defects,
               5 - bit_count(grouping(location, operator_id, status, error_code, worn)) AS fixed
        FROM used GROUP BY CUBE (location, operator_id, status, error_code, worn)),
    fleet AS (SELECT nullif(sum(defect_count), 0) / sum(production_count) AS rate FROM used)
    SELECT * EXCLUDE (fixed, rate), defects / units / rate AS lift
    FROM conditions, fleet
    WHERE fixed BETWEEN 1 AND 3 AND reading_count >= 30 AND lift >= 1.5
      AND fixed = list_count([location, operator_id, status, error_code, CAST(worn AS VARCHAR)])"""


def machine_location_history(
    spark: SparkSession, data_dir: str, second_load_from: str = "2025-03-07"
) -> DataFrame:
    """Build an SCD Type 2 table of machine locations from two loads in arrival order.

    Each row is one location version with its validity interval. A late reading can split an
    interval that was already written.
    """
    readings = read_archive(spark, data_dir)
    in_first_load = col("processing_timestamp") < to_epoch_seconds(second_load_from)
    history = LocationHistory(spark, new_run_folder(spark, "location-history"))
    history.load(readings.filter(in_first_load))
    history.load(readings.filter(~in_first_load | isnull("processing_timestamp")))
    return history.read()


MACHINE_LOCATION_HISTORY_SQL = f"""
    SELECT machine_id, CAST(run AS BIGINT) AS version, value AS location,
           {sql.epoch_to_timestamp("first_t")} AS valid_from, {sql.epoch_to_timestamp("next_t")} AS valid_to,
           next_t IS NULL AS is_current
    FROM {sql.find_runs(sql.points("location", "location IS NOT NULL"), 2**32)}"""


def gps_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's consecutive GPS fixes that are more than 500 metres apart.

    The implied speed helps distinguish a real relocation from a GPS error.
    """
    return places.find_position_jumps(read_archive(spark, data_dir))


_FIXES = sql.points(
    "{'lat': gps_coordinates['lat'], 'lon': gps_coordinates['lon']}", _IS_FIX
)
GPS_POSITION_JUMPS_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("t")} AS to_time, {sql.epoch_to_timestamp("earlier")} AS from_time,
           b.lat, b.lon, {_DISTANCE} AS distance_m, distance_m / (t - earlier) AS speed_mps
    FROM (SELECT machine_id, t, value AS b, lag(value) OVER w AS a, lag(t) OVER w AS earlier
          FROM {_FIXES} WINDOW w AS (PARTITION BY machine_id ORDER BY t))
    WHERE earlier IS NOT NULL AND distance_m > 500"""


def machine_proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify halls and yards as connected components, linking machines up to 50 metres apart.

    Each machine's position is the median of its GPS fixes. Its reported location is ignored.
    """
    return places.proximity_clusters(
        places.median_positions(read_archive(spark, data_dir))
    )


MACHINE_PROXIMITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE machines AS (
        SELECT machine_id, {sql.lower_median("gps_coordinates['lat']")} AS lat,
               {sql.lower_median("gps_coordinates['lon']")} AS lon
        FROM sensor_readings WHERE machine_id IS NOT NULL AND {_IS_FIX} GROUP BY machine_id),
    links AS (
        SELECT a.machine_id, b.machine_id AS other
        FROM machines AS a JOIN machines AS b ON {_DISTANCE} <= 50),
    {sql.CONNECTED_COMPONENTS_CTES}
    SELECT machine_id, lat, lon, component AS cluster_id, size AS cluster_size
    FROM machines JOIN components USING (machine_id)"""
