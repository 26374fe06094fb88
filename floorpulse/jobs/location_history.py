"""Machine location history (SCD Type 2) with support for late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, timestamp_seconds, zeroifnull

from floorpulse.functions.epochs import DAY, slot, utc_day
from floorpulse.functions.readings import present
from floorpulse.operators.sequences import (
    to_machine_time_series,
    find_runs,
    with_running_aggregates,
)
from floorpulse.sources.storage import checkpointed
from floorpulse.sources.versioned import VersionedTable


class LocationHistory:
    """Validity periods for each machine's location, and the observations they are derived from.

    A late reading can split a period, and the observations are needed to find where the second
    part starts. They are partitioned by day, with one row per machine and second, and flagged if
    they start a period within that day. A load rewrites the affected partitions, then rebuilds the
    periods from the flagged rows only.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.periods = VersionedTable(spark, f"{path}/periods")
        self._sightings = VersionedTable(spark, f"{path}/sightings", utc_day("second"))

    def read(self) -> DataFrame:
        """Return one row per period, numbered by ``version``; ``valid_to`` is null if current."""
        return self.periods.read()

    def load(self, readings: DataFrame) -> None:
        """Merge readings into the history. Loads are idempotent and order-independent."""
        locations_df = to_machine_time_series(
            readings, present("location"), location="location"
        )
        if self._sightings.exists():
            existing_df = self._sightings.read(
                self._sightings.days_of(locations_df)
            ).drop("opens")
            locations_df = (
                locations_df.unionByName(existing_df)
                .groupBy("machine_id", "second")
                .agg(F.max("location").alias("location"))
            )
        machine_day_window = Window.partitionBy(
            "machine_id", slot("second", DAY)
        ).orderBy("second")
        is_period_start = (
            ~lag("location").over(machine_day_window).eqNullSafe(col("location"))
        )
        self._sightings.replace_days(locations_df.withColumn("opens", is_period_start))
        self.periods.replace(
            _build_validity_periods(self._sightings.read().filter("opens"))
        )


def _build_validity_periods(locations: DataFrame) -> DataFrame:
    periods_df = checkpointed(
        find_runs(locations, "location").withColumn("stays", lit(1))
    )
    return with_running_aggregates(
        periods_df, ["machine_id"], "first_second", [DAY], stays=F.sum
    ).select(
        "machine_id",
        (zeroifnull("stays_before") + 1).alias("version"),
        "location",
        timestamp_seconds("first_second").alias("valid_from"),
        timestamp_seconds("following.second").alias("valid_to"),
        isnull("following").alias("is_current"),
    )
