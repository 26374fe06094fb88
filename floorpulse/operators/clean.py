"""Cleaning rules shared by the DataFrame and SQL APIs, for batch and streaming."""

from pyspark.sql import DataFrame

from floorpulse.operators.decode import with_event_time
from floorpulse.schema import EPOCH_FIELDS, NORMAL_RANGES, READING_FIELDS, READINGS_VIEW


def cleaning_rule(column: str) -> str:
    """Return the SQL to clean a column. Null measures become zero; NaN and outliers are kept."""
    if column in NORMAL_RANGES:
        return f"coalesce(`{column}`, 0) AS `{column}`"
    if column in EPOCH_FIELDS:
        return f"timestamp_seconds(`{column}`) AS `{EPOCH_FIELDS[column]}`"
    return f"`{column}`"


CLEANING_STATEMENT = (
    f"SELECT {', '.join(map(cleaning_rule, READING_FIELDS))} FROM {READINGS_VIEW}"
)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Fill null measures with zero and convert epochs to timestamps; pass other columns through."""
    return readings.selectExpr(*map(cleaning_rule, readings.columns))


def register_readings_view(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, register the result as the temp view ``machine_data`` and return it."""
    view = with_event_time(readings)
    view.createOrReplaceTempView(READINGS_VIEW)
    return view


def run_sql(readings: DataFrame, statement: str = CLEANING_STATEMENT) -> DataFrame:
    """Run SQL against the readings as ``machine_data``. Defaults to the cleaning statement."""
    register_readings_view(readings)
    return readings.sparkSession.sql(statement)
