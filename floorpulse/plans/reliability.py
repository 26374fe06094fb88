"""Reliability queries for machine errors and maintenance."""

from pyspark.sql import DataFrame, SparkSession

from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.operators import errors, fault_groups, maintenance
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive

_TIMED = """(
    SELECT *, CAST(timestamp AS BIGINT) AS t FROM sensor_readings
    WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL)"""


def error_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each location's error codes by frequency.

    The cumulative share shows which codes account for most errors.
    """
    return errors.code_pareto(read_archive(spark, data_dir))


ERROR_CODE_PARETO_SQL = """
    WITH faults AS (
        SELECT *, count(error_description)
                      OVER (PARTITION BY location, error_code, error_description) AS uses
        FROM sensor_readings WHERE error_code <> ''),
    codes AS (
        SELECT location, error_code, count(*) AS reading_count,
               count(DISTINCT machine_id) AS machine_count,
               first(error_description ORDER BY uses DESC, error_description) AS top_description
        FROM faults GROUP BY ALL)
    SELECT *, CAST(row_number() OVER w AS INT) AS code_rank,
           sum(reading_count) OVER w / sum(reading_count) OVER (PARTITION BY location)
               AS cumulative_share
    FROM codes WINDOW w AS (PARTITION BY location ORDER BY reading_count DESC, error_code)"""


def machine_failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean incident duration and mean time between failures (MTBF).

    Errors at most ten minutes apart are grouped into one incident, regardless of error code.
    """
    return errors.failure_intervals(read_archive(spark, data_dir))


_INCIDENTS = sql.find_runs(sql.points("true", "error_code <> ''"), 600)
MACHINE_FAILURE_INTERVALS_SQL = f"""
    SELECT machine_id, count(run) AS incident_count,
           avg(last_t - first_t) AS mean_duration_seconds,
           avg(next_t - last_t) AS mean_seconds_between,
           {sql.epoch_to_timestamp("max(first_t)")} AS last_incident_at
    FROM (SELECT DISTINCT machine_id FROM {_TIMED}) LEFT JOIN {_INCIDENTS} USING (machine_id)
    GROUP BY machine_id"""


def conditions_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor readings in the 30 minutes before each error onset.

    An onset is an error whose code the machine has not reported in the previous ten minutes.
    Use the result to identify early warning signs.
    """
    return errors.summarize_pre_error_readings(read_archive(spark, data_dir))


CONDITIONS_BEFORE_ERRORS_SQL = f"""
    WITH onsets AS (
        SELECT DISTINCT machine_id, t, error_code FROM {_TIMED} AS e
        WHERE error_code <> '' AND NOT EXISTS (
            FROM {_TIMED} AS r WHERE r.machine_id = e.machine_id AND r.error_code = e.error_code
                                 AND e.t - r.t BETWEEN 1 AND 600))
    SELECT o.machine_id, {sql.epoch_to_timestamp("o.t")} AS onset_at, o.error_code,
           count(r.t) AS reading_count,
           avg(temperature) FILTER ({sql.normal("temperature")}) AS avg_temperature,
           max(vibration) FILTER ({sql.normal("vibration")}) AS max_vibration,
           last(power_consumption_kw ORDER BY r.t, power_consumption_kw)
               FILTER ({sql.normal("power_consumption_kw")}) AS last_power
    FROM onsets AS o LEFT JOIN {_TIMED} AS r
      ON r.machine_id = o.machine_id AND r.t BETWEEN o.t - 1800 AND o.t - 1
    GROUP BY ALL"""


def shared_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines that repeatedly fail together, which suggests a common root cause.

    Two machines are linked if they reported the same error code in the same location and
    five-minute window at least twice.
    """
    return fault_groups.shared_fault_groups(read_archive(spark, data_dir))


SHARED_FAULT_GROUPS_SQL = f"""
    WITH RECURSIVE occasions AS (
        SELECT DISTINCT machine_id, location, error_code, floor(t / 300) AS slot
        FROM {_TIMED} WHERE location IS NOT NULL AND error_code <> ''),
    machines AS (SELECT machine_id, count(*) AS occasion_count FROM occasions GROUP BY ALL),
    links AS (
        SELECT a.machine_id, b.machine_id AS other
        FROM occasions AS a JOIN occasions AS b USING (location, error_code, slot)
        WHERE a.machine_id <> b.machine_id GROUP BY ALL HAVING count(*) >= 2),
    {sql.CONNECTED_COMPONENTS_CTES}
    SELECT machine_id, occasion_count, count(other) AS link_count,
           component AS fault_group, size AS group_size
    FROM machines JOIN components USING (machine_id) LEFT JOIN links USING (machine_id)
    GROUP BY ALL"""


def maintenance_due_list(
    spark: SparkSession, data_dir: str, moment: str = "2025-03-10"
) -> DataFrame:
    """Classify each machine's maintenance as overdue, due soon or scheduled as of ``moment``.

    Uses each machine's latest reading at or before that time. Due soon means within two days.
    """
    return maintenance.maintenance_due_status(
        read_archive(spark, data_dir), to_epoch_seconds(moment)
    )


MAINTENANCE_DUE_LIST_SQL = f"""
    SELECT machine_id, location, {sql.epoch_to_timestamp("t")} AS reported_at,
           {sql.epoch_to_timestamp("last_maintenance_date")} AS last_maintenance_at,
           {sql.epoch_to_timestamp("maintenance_due_date")} AS due_at,
           date_diff('second', TIMESTAMP '2025-03-10', due_at) AS seconds_to_due,
           CASE WHEN seconds_to_due < 0 THEN 'overdue'
                WHEN seconds_to_due <= 172800 THEN 'due_soon' ELSE 'scheduled' END AS state
    FROM {_TIMED} WHERE maintenance_due_date IS NOT NULL AND t <= epoch(TIMESTAMP '2025-03-10')
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY t DESC, maintenance_due_date DESC,
        last_maintenance_date DESC NULLS LAST, location DESC NULLS LAST) = 1"""


def maintenance_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vibration and bearing wear in the 24 hours before and after each service.

    If neither decreases, the service was ineffective.
    """
    return maintenance.compare_before_after_service(read_archive(spark, data_dir))


MAINTENANCE_EFFECT_SQL = f"""
    WITH services AS (
        SELECT DISTINCT machine_id, CAST(last_maintenance_date AS BIGINT) AS s FROM sensor_readings
        WHERE machine_id IS NOT NULL AND last_maintenance_date IS NOT NULL),
    usable AS (SELECT * FROM {_TIMED} WHERE {sql.normal("vibration", "bearing_wear_mm")})
    SELECT services.machine_id, {sql.epoch_to_timestamp("s")} AS serviced_at,
           count(*) FILTER (t < s) AS before_count, count(*) FILTER (t >= s) AS after_count,
           avg(vibration) FILTER (t < s) AS vibration_before,
           avg(vibration) FILTER (t >= s) AS vibration_after,
           avg(bearing_wear_mm) FILTER (t < s) AS wear_before,
           avg(bearing_wear_mm) FILTER (t >= s) AS wear_after
    FROM services LEFT JOIN usable
      ON usable.machine_id = services.machine_id AND t >= s - 86400 AND t < s + 86400
    GROUP BY ALL"""


def bearing_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear wear trend per service cycle and estimate the hours until the wear limit.

    Cycles need at least ten readings over an hour or more. The estimate is null unless wear rises.
    """
    return maintenance.wear_trends(read_archive(spark, data_dir))


BEARING_REMAINING_LIFE_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("last_maintenance_date")} AS serviced_at,
           count(*) AS reading_count, {sql.epoch_to_timestamp("max(t)")} AS last_seen_at,
           regr_slope(bearing_wear_mm, age) * 86400 AS wear_per_day,
           regr_intercept(bearing_wear_mm, age) + wear_per_day * max(age) / 86400 AS fitted_wear,
           CASE WHEN wear_per_day > 0.000001
                THEN greatest(0.5 - fitted_wear, 0) / wear_per_day * 24 END AS hours_left
    FROM (SELECT *, t - last_maintenance_date AS age FROM {_TIMED})
    WHERE age >= 0 AND {sql.normal("bearing_wear_mm")}
    GROUP BY machine_id, last_maintenance_date HAVING count(*) >= 10 AND max(t) - min(t) >= 3600"""


def time_to_maintenance_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve for time from a service to the next maintenance request.

    Each row gives the survival probability at an age in hours, treating cycles with no request as
    right-censored. Use it to choose the service interval.
    """
    return maintenance.survival_curve(read_archive(spark, data_dir))


TIME_TO_MAINTENANCE_SURVIVAL_SQL = f"""
    WITH cycles AS (
        SELECT min(t) FILTER (status = 'maintenance_required') AS failed_at,
               (coalesce(failed_at, max(t)) - last_maintenance_date) // 3600 AS age_hours
        FROM {_TIMED} WHERE last_maintenance_date > 0 AND t >= last_maintenance_date
        GROUP BY machine_id, last_maintenance_date),
    ages AS (
        SELECT age_hours, CAST(sum(count(*)) OVER (ORDER BY age_hours DESC) AS BIGINT) AS at_risk,
               count(failed_at) AS failures, count(*) - count(failed_at) AS censored
        FROM cycles GROUP BY age_hours)
    SELECT *, product(1 - failures / at_risk) OVER (ORDER BY age_hours) AS survival FROM ages"""
