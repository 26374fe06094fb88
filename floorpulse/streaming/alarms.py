"""Overheating alarms with hysteresis: separate thresholds for raising and clearing.

Spark's state store buffers each data point until the watermark passes it. Each batch's finalized
points are then processed in event-time order, starting from the alarms left open by prior batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    ifnull,
    lit,
    max_by,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.epochs import DAY, slot
from floorpulse.functions.readings import is_finite, present
from floorpulse.operators.metrics import tumbling_window
from floorpulse.operators.sequences import with_previous_row
from floorpulse.schema import LATENESS_SECONDS
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming.event_time import with_watermark
from floorpulse.streaming.table_writers import stateful_batch_writer


def overheat_alarm_writer(
    readings: DataFrame,
    alarms: VersionedTable,
    open_alarms: VersionedTable,
    raise_at: float = 85.0,
    clear_at: float = 75.0,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataStreamWriter:
    """Return a writer that appends a row to ``alarms`` whenever an alarm is raised or cleared.

    Temperatures between the thresholds leave a machine's alarm unchanged, which prevents flapping.
    ``open_alarms`` holds query state and must be kept or reset together with the checkpoint.
    """
    if clear_at >= raise_at:
        raise ValueError("clear_at must be below raise_at")
    temperature = col("temperature")
    valid_readings = readings.filter(present("machine_id") & is_finite("temperature"))
    candidate_points = (
        with_watermark(valid_readings, lateness_seconds)
        .groupBy(tumbling_window(1), "machine_id")
        .agg(F.max(temperature).alias("temperature"))
        .filter((temperature >= raise_at) | (temperature <= clear_at))
        .select(
            "machine_id",
            unix_seconds("window.start").alias("second"),
            "temperature",
            (temperature >= raise_at).alias("hot"),
        )
    )
    return stateful_batch_writer(candidate_points, _advance, alarms, open_alarms)


def _advance(
    points: DataFrame, open_alarms: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's alarm transitions and the points that raised the alarms still open.

    Both are computed from the cached batch, so a long-running query leaves no temporary files.
    """
    points = points.withColumn("is_new", lit(True))
    if open_alarms is not None:
        points = points.unionByName(open_alarms.withColumn("is_new", lit(False)))
    lag_args = {
        "keys": ["machine_id"],
        "order": ["second"],
        "blocks": [slot("second", DAY)],
    }
    has_changed = col("hot") != ifnull("previous.hot", lit(False))
    changes = with_previous_row(
        points, columns=["hot"], keep=has_changed, **lag_args
    ).drop("previous")
    transitions = with_previous_row(
        changes, columns=["second"], keep=col("is_new"), **lag_args
    )
    latest_changes = changes.groupBy("machine_id").agg(
        F.max("second").alias("second"),
        max_by("temperature", "second").alias("temperature"),
        max_by("hot", "second").alias("hot"),
    )
    duration = col("second") - col("previous.second")
    return (
        transitions.select(
            "machine_id",
            timestamp_seconds("second").alias("event_time"),
            when(col("hot"), "raised").otherwise("cleared").alias("transition"),
            "temperature",
            when(~col("hot"), duration).alias("alarm_seconds"),
        ),
        latest_changes.filter("hot"),
    )
