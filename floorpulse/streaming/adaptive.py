"""Streaming anomaly detection with an online model for each machine.

A model is the exponentially decayed mean and variance of each sensor over past five-minute
windows. The decay lets it track gradual drift from wear. There is one model per status, and a
machine gets new models after maintenance or relocation, since its history is no longer
representative. Each window is scored before it updates the model, in event-time order, so results
are independent of batch boundaries. A missing location, maintenance date or status is treated as
unchanged and filled with the last known value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.epochs import HOUR
from floorpulse.functions.readings import null_if_out_of_range, present
from floorpulse.operators.metrics import tumbling_window
from floorpulse.operators.sequences import (
    DECAY_HORIZON_HALF_LIVES,
    with_decayed_sums,
    with_bounded_window_columns,
)
from floorpulse.schema import LATENESS_SECONDS, NORMAL_RANGES, WINDOW_SECONDS
from floorpulse.sources.versioned import VersionedTable
from floorpulse.streaming.event_time import with_watermark
from floorpulse.streaming.table_writers import stateful_batch_writer

CONTEXT_FIELDS = ("location", "last_maintenance_date", "status")
MODEL_KEYS = ("machine_id", *CONTEXT_FIELDS)
SENSORS = ("temperature", "vibration", "power_consumption_kw", "motor_current_amps")
MODEL_FIELDS = (*MODEL_KEYS, "timestamp", *SENSORS)

_MOMENT_ORDERS = {"weight": 0, "sum": 1, "squares": 2}
_MOMENT_COLUMNS = [
    f"{sensor}_{moment}" for sensor in SENSORS for moment in _MOMENT_ORDERS
]


@dataclass(frozen=True)
class AdaptiveAnomalyModel:
    """An online anomaly detector with configurable decay and alert thresholds.

    Attributes:
        half_life_seconds: Age at which a window's weight is halved.
        min_weight: Minimum decayed window count a model needs to produce a score.
        noise_share: Standard deviation floor, as a fraction of the sensor's normal range. It
            prevents a low-variance sensor from alerting on a trivial change.
        alert_score: Absolute z-score above which a window triggers an alert.
        lateness_seconds: Watermark delay for late readings.
    """

    half_life_seconds: int = 6 * HOUR
    min_weight: float = 5.0
    noise_share: float = 0.02
    alert_score: float = 4.0
    lateness_seconds: int = LATENESS_SECONDS

    def writer(
        self,
        readings: DataFrame,
        scores_table: VersionedTable,
        models_table: VersionedTable,
    ) -> DataStreamWriter:
        """Return a writer that appends each closed window's score and persists the models."""
        partial_aggs = (
            with_watermark(
                readings.filter(present("machine_id")), self.lateness_seconds
            )
            .groupBy(tumbling_window(WINDOW_SECONDS), *MODEL_KEYS)
            .agg(
                F.max("timestamp").alias("seen_at"),
                *[
                    F.sum(null_if_out_of_range(sensor)).alias(sensor)
                    for sensor in SENSORS
                ],
                *[
                    count(null_if_out_of_range(sensor)).alias(f"n_{sensor}")
                    for sensor in SENSORS
                ],
            )
            .withColumn("second", unix_seconds("window.start"))
            .drop("window")
        )
        return stateful_batch_writer(
            partial_aggs, self._advance, scores_table, models_table
        )

    def _advance(
        self, partial_aggs: DataFrame, state: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return a micro-batch's scores and the updated state.

        A state row holds a machine's last known context if ``seen_at`` is set, otherwise a model.
        """
        partial_aggs = partial_aggs.withColumn("is_new", lit(True))
        if state is not None:
            contexts = state.filter(present("seen_at")).drop(*_MOMENT_COLUMNS)
            partial_aggs = partial_aggs.unionByName(contexts, allowMissingColumns=True)
        partial_aggs = self._with_known_context(partial_aggs)
        window_means = (
            partial_aggs.filter("is_new")
            .groupBy(*MODEL_KEYS, "second", "is_new")
            .agg(
                *[
                    try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name)
                    for name in SENSORS
                ]
            )
        )
        moments = window_means.withColumns(
            {
                f"{sensor}_{moment}": F.pow(sensor, power)
                for sensor in SENSORS
                for moment, power in _MOMENT_ORDERS.items()
            }
        )
        if state is not None:
            models = state.filter(~present("seen_at")).drop("seen_at")
            moments = moments.unionByName(models, allowMissingColumns=True)
        latest = F.max(struct("seen_at", "second", *CONTEXT_FIELDS)).alias("last")
        contexts = (
            partial_aggs.groupBy("machine_id")
            .agg(latest)
            .select("machine_id", "last.*")
        )
        new_state = self._learn(moments).unionByName(contexts, allowMissingColumns=True)
        return self._score(moments), new_state

    def _with_known_context(self, partial_aggs: DataFrame) -> DataFrame:
        """Backward-fill null context fields within a window, falling back to a forward fill."""

        def build_fill_columns(window: WindowSpec) -> dict[str, Column]:
            preceding = window.orderBy("seen_at", *CONTEXT_FIELDS).rowsBetween(
                Window.unboundedPreceding, 0
            )
            following = window.orderBy(desc("seen_at"))
            columns = {}
            for name in CONTEXT_FIELDS:
                next_non_null = F.min(
                    when(present(name), struct("seen_at", "second", name))
                )
                next_non_null = next_non_null.over(following)
                backfill = when(
                    next_non_null["second"] == col("second"), next_non_null[name]
                )
                columns[name] = coalesce(
                    name, backfill, last(name, True).over(preceding)
                )
            return columns

        lookback = DECAY_HORIZON_HALF_LIVES * self.half_life_seconds
        return with_bounded_window_columns(
            partial_aggs,
            ["machine_id"],
            "second",
            build_fill_columns,
            before=lookback,
            width=8 * lookback,
        )

    def _score(self, moments: DataFrame) -> DataFrame:
        with_history = with_decayed_sums(
            moments,
            MODEL_KEYS,
            "second",
            self.half_life_seconds,
            lambda _: {f"past_{moment}": col(moment) for moment in _MOMENT_COLUMNS},
            include_own=False,
        )
        max_deviation = greatest(*[self._departure(sensor) for sensor in SENSORS])
        return (
            with_history.filter("is_new")
            .withColumn("worst", max_deviation)
            .select(
                timestamp_seconds("second").alias("window_start"),
                "machine_id",
                "location",
                timestamp_seconds("last_maintenance_date").alias("serviced_at"),
                "status",
                "worst.sensor",
                "worst.observed",
                "worst.expected",
                "worst.score",
                (zeroifnull("worst.score") > self.alert_score).alias("is_alert"),
            )
        )

    def _departure(self, sensor: str) -> Column:
        weight, total, sum_squares = (
            col(f"past_{sensor}_{moment}") for moment in _MOMENT_ORDERS
        )
        low, high = NORMAL_RANGES[sensor]
        mean = total / weight
        min_stddev = self.noise_share * (high - low)
        variance = greatest(sum_squares / weight - mean * mean, lit(min_stddev**2))
        return when(
            present(sensor) & (weight >= self.min_weight),
            struct(
                (F.abs(col(sensor) - mean) / sqrt(variance)).alias("score"),
                lit(sensor).alias("sensor"),
                col(sensor).alias("observed"),
                mean.alias("expected"),
            ),
        )

    def _learn(self, moments: DataFrame) -> DataFrame:
        """Compute decayed sums as of the latest window, evicting models with negligible weight."""
        as_of = moments.agg(F.max("second")).first()[0]
        decay = F.pow(0.5, (as_of - col("second")) / self.half_life_seconds)
        weight_columns = [f"{sensor}_weight" for sensor in SENSORS]
        return (
            moments.groupBy(*MODEL_KEYS)
            .agg(
                *[
                    F.sum(col(moment) * decay).alias(moment)
                    for moment in _MOMENT_COLUMNS
                ]
            )
            .filter(greatest(*weight_columns) > 0.5**DECAY_HORIZON_HALF_LIVES)
            .withColumn("second", lit(as_of).cast("long"))
        )
