"""Queries that validate, deduplicate and merge archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from floorpulse.jobs.archive import KeyedArchive
from floorpulse.operators import clocks, quality, spellings
from floorpulse.plans import sql_parts as sql
from floorpulse.plans.inputs import read_archive, read_topic_records
from floorpulse.schema import DEVICE_FIELDS, NORMAL_RANGES
from floorpulse.sources.storage import new_run_folder, materialize_parquet


def merge_log_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a copy of the archive and return the merge action for each record id.

    Replays add no rows, and a correction with a later arrival time replaces the stored reading.
    """
    table = KeyedArchive(spark, new_run_folder(spark, "keyed-archive"))
    table.merge_log(
        read_topic_records(spark, data_dir), store_first=read_archive(spark, data_dir)
    )
    action = when(col("archive_versions") == 0, "inserted").when(
        col("from_log"), "updated"
    )
    return table.readings.read().select(
        "record_id",
        "machine_id",
        "temperature",
        "processing_timestamp",
        action.otherwise("kept").alias("action"),
        (col("archive_versions") + col("log_versions")).alias("versions"),
    )


MERGE_LOG_INTO_ARCHIVE_SQL = f"""
    WITH versions AS (
        SELECT *, false AS from_log FROM sensor_readings
        UNION ALL BY NAME SELECT *, true AS from_log FROM {sql.decoded()})
    SELECT record_id, machine_id, temperature, processing_timestamp,
           CASE WHEN bool_and(from_log) OVER (PARTITION BY record_id) THEN 'inserted'
                WHEN from_log THEN 'updated' ELSE 'kept' END AS action,
           count(*) OVER (PARTITION BY record_id) AS versions
    FROM versions WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY
        processing_timestamp DESC NULLS LAST, from_log,
        temperature DESC NULLS LAST, machine_id DESC NULLS LAST) = 1"""


def dedupe_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and write each message's earliest arrival with its delivery count.

    Redeliveries have different record ids, so all device fields form the deduplication key.
    """
    deduplicated_df = quality.deduplicate_readings(read_archive(spark, data_dir))
    return materialize_parquet(
        deduplicated_df, new_run_folder(spark, "distinct-readings")
    ).select(
        "machine_id",
        "timestamp",
        "record_id",
        "processing_timestamp",
        "copies",
        "distinct_ids",
    )


DEDUPE_REDELIVERED_READINGS_SQL = f"""
    SELECT machine_id, timestamp,
           first(record_id ORDER BY processing_timestamp NULLS LAST, record_id NULLS LAST)
               AS record_id,
           min(processing_timestamp) AS processing_timestamp,
           count(*) AS copies, count(DISTINCT record_id) AS distinct_ids
    FROM (SELECT * REPLACE (list_sort(map_entries(gps_coordinates)) AS gps_coordinates)
          FROM sensor_readings)
    GROUP BY {", ".join(DEVICE_FIELDS)}"""


def validate_reading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid readings separately and return invalid ones with their failed fields.

    A reading is invalid if its machine id, location or timestamp is missing, its status is
    unrecognized, or a measure is outside its normal range.
    """
    folder = new_run_folder(spark, "validated-readings")
    valid_df, invalid_df = quality.split_by_validity(read_archive(spark, data_dir))
    materialize_parquet(valid_df, f"{folder}/valid")
    return materialize_parquet(invalid_df, f"{folder}/quarantine").select(
        "record_id", "machine_id", "timestamp", "failed_fields", "failure_count"
    )


_RANGE_FAILURES = ", ".join(
    f"if(NOT {sql.normal(name)}, '{name}', NULL)" for name in NORMAL_RANGES
)
VALIDATE_READING_RANGES_SQL = f"""
    SELECT record_id, machine_id, timestamp,
           array_to_string(list_sort(failed), ',') AS failed_fields,
           CAST(list_count(failed) AS INT) AS failure_count
    FROM (SELECT *, [if(coalesce(machine_id, '') = '', 'machine_id', NULL),
                     if(coalesce(location, '') = '', 'location', NULL),
                     if(timestamp IS NULL, 'timestamp', NULL),
                     if(status NOT IN ('active', 'idle', 'maintenance_required'), 'status', NULL),
                     {_RANGE_FAILURES}] AS failed
          FROM sensor_readings)
    WHERE failure_count > 0"""


def profile_reading_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by location, including nulls and how zero-filling biases the mean."""
    return quality.profile_measures(read_archive(spark, data_dir))


PROFILE_READING_FIELDS_SQL = " UNION ALL ".join(
    f"""
    SELECT location, '{name}' AS field, count(*) AS row_count,
           count(*) FILTER (x IS NULL) AS null_count,
           count(*) FILTER (NOT isfinite(x)) AS non_finite_count,
           min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
           avg(x) FILTER (isfinite(x)) AS mean_value,
           avg(coalesce(x, 0)) FILTER (x IS NULL OR isfinite(x)) AS mean_with_zeros
    FROM (SELECT location, CAST({name} AS DOUBLE) AS x FROM sensor_readings) GROUP BY location"""
    for name in NORMAL_RANGES
)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more identical temperatures, which suggest a stuck sensor."""
    return quality.find_stuck_runs(read_archive(spark, data_dir))


STUCK_SENSOR_RUNS_SQL = f"""
    SELECT machine_id, {sql.epoch_to_timestamp("first_t")} AS started_at, {sql.epoch_to_timestamp("last_t")} AS ended_at,
           value AS temperature, n AS point_count
    FROM {sql.find_runs(sql.points("temperature", "isfinite(temperature)"), 300)} WHERE n >= 10"""


def ingest_delay_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingest delay percentiles for each machine.

    Helps identify slow connections and clock skew, which cause the stream to drop readings as late.
    """
    return clocks.compute_ingest_delays(read_archive(spark, data_dir))


INGEST_DELAY_BY_MACHINE_SQL = """
    SELECT machine_id, count(*) AS reading_count, min(delay) AS min_delay,
           list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_delay,
           list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay,
           list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay,
           max(delay) AS max_delay,
           count(*) FILTER (delay > 600) AS late_count, count(*) FILTER (delay < 0) AS ahead_count
    FROM (SELECT machine_id, CAST(processing_timestamp AS BIGINT) - timestamp AS delay
          FROM sensor_readings)
    WHERE machine_id IS NOT NULL AND delay IS NOT NULL GROUP BY machine_id"""


def unify_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with canonical label spellings and return the replaced variants.

    Other queries compare strings exactly and would treat a variant like ``m-7`` as another machine.
    """
    readings = read_archive(spark, data_dir)
    folder = new_run_folder(spark, "respelled-readings")
    variants_df = materialize_parquet(
        spellings.find_spelling_variants(readings), f"{folder}/variants"
    )
    materialize_parquet(
        spellings.normalize_spellings(readings, variants_df), f"{folder}/readings"
    )
    return variants_df


UNIFY_LABEL_SPELLINGS_SQL = rf"""
    WITH counted AS (
        SELECT field, spelling, count(*) AS reading_count,
               lower(trim(regexp_replace(regexp_replace(spelling, '[\s\pZ]+', ' ', 'g'),
                                         '\p{{Pd}}', '-', 'g'))) AS label
        FROM (UNPIVOT sensor_readings ON {", ".join(spellings.LABEL_FIELDS)}
              INTO NAME field VALUE spelling)
        GROUP BY field, spelling)
    SELECT field, spelling, reading_count, first(spelling) OVER w AS usual_spelling,
           first(reading_count) OVER w AS usual_count
    FROM counted WINDOW w AS (PARTITION BY field, label ORDER BY reading_count DESC, spelling)
    QUALIFY spelling <> usual_spelling"""


def machine_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's hourly clock offset relative to the bridge.

    Identifies clocks that need resynchronizing and the hours with unreliable event times.
    """
    return clocks.estimate_clock_offsets(read_archive(spark, data_dir))


_ARRIVAL_HOUR = sql.epoch_to_timestamp(sql.floor_epoch("processing_timestamp", 3600))
MACHINE_CLOCK_OFFSETS_SQL = f"""
    SELECT machine_id, {_ARRIVAL_HOUR} AS hour_start, count(*) AS reading_count,
           -{sql.lower_median("delay")} AS offset_seconds,
           CASE WHEN offset_seconds < -365 * 86400 THEN 'reset'
                WHEN offset_seconds < -60 THEN 'behind'
                WHEN offset_seconds > 60 THEN 'ahead' ELSE 'in_step' END AS clock_state
    FROM (SELECT *, CAST(processing_timestamp AS BIGINT) - timestamp AS delay FROM sensor_readings)
    WHERE machine_id IS NOT NULL AND delay IS NOT NULL GROUP BY machine_id, hour_start"""
