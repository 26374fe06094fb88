"""Predict the risk that an apparently healthy machine requests maintenance within a day.

The model uses two features: bearing wear and the wear rate since the last service.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, timestamp_seconds, when

from floorpulse.functions.epochs import DAY, HOUR, slot
from floorpulse.functions.readings import null_if_out_of_range, present
from floorpulse.models.linear import LinearModel, fit_binary_classifier
from floorpulse.operators.sequences import with_bounded_window_columns
from floorpulse.schema import NEEDS_MAINTENANCE

RISK_FEATURES = ("wear", "wear_per_day")

_HOURS_PER_BLOCK = 2048


def build_hourly_examples(readings: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Build one example per machine and hour, excluding hours with a maintenance request.

    Features use only that hour's readings. ``label`` indicates whether a request follows within
    the horizon, and is null if the horizon contains no readings.
    """
    wear = null_if_out_of_range("bearing_wear_mm")
    days_in_service = (
        col("timestamp").cast("long") - col("last_maintenance_date")
    ) / DAY
    # Add one day to the denominator to avoid inflating the wear rate of a newly fitted bearing.
    wear_per_day = when(days_in_service >= 0, wear / (days_in_service + 1))
    hourly_df = (
        readings.filter(present("machine_id", "timestamp"))
        .groupBy("machine_id", slot("timestamp", HOUR).alias("hour"))
        .agg(
            bool_or(col("status").eqNullSafe(NEEDS_MAINTENANCE)).alias("asks"),
            avg(wear).alias("wear"),
            avg(wear_per_day).alias("wear_per_day"),
        )
    )
    labelled = with_bounded_window_columns(
        hourly_df,
        ["machine_id"],
        "hour",
        lambda window: {
            "label": F.max("asks").over(window.rangeBetween(1, horizon_hours))
        },
        after=horizon_hours,
        width=_HOURS_PER_BLOCK,
    )
    hour_start = timestamp_seconds(col("hour") * HOUR).alias("hour_start")
    return labelled.filter(~col("asks")).select(
        "machine_id", hour_start, "label", *RISK_FEATURES
    )


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit the risk classifier on the examples with a non-null label."""
    return fit_binary_classifier(
        examples.filter(present("label")), RISK_FEATURES, col("label")
    )


def with_risk(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted ``risk``, from 0 to 1, and drop the feature columns."""
    return examples.withColumn("risk", model.probability()).drop(*RISK_FEATURES)
