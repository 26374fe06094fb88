"""Convert between log records and typed readings. Malformed messages never fail the job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    current_timestamp,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    struct,
    timestamp_seconds,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DoubleType, LongType, MapType, StructType

from floorpulse.functions import json_text
from floorpulse.functions.epochs import to_epoch_seconds
from floorpulse.functions.evaluation import with_pushdown_barrier, let
from floorpulse.functions.geo import get_coordinate
from floorpulse.schema import (
    EPOCH_FIELDS,
    LOG_POSITION,
    READING_FIELDS,
    READINGS_TOPIC,
    build_nullable_schema,
)

_CORRUPT_RECORD_COLUMN = "_flawed_text"
_INT_RANGE = (-(2**31), 2**31 - 1)
_VALID_EPOCH_RANGE = (
    to_epoch_seconds("1900-01-01"),
    to_epoch_seconds("9999-12-31T23:59:59"),
)


def decode_utf8_strict(value: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(value)


def decode(
    records: DataFrame,
    fields: Iterable[str] = READING_FIELDS,
    keep: Sequence[str] = (),
    wide_epochs: bool = False,
) -> DataFrame:
    """Parse each record's ``log_value`` into the declared fields, in batch or streaming.

    A value that is not a JSON object yields a row of nulls; a type mismatch nulls only that field.
    Unknown keys are dropped and duplicate keys keep their last value. Passing fewer ``fields``
    lets the parser skip the rest. ``keep`` lists input columns to pass through. ``wide_epochs``
    reads epoch fields as 64-bit integers; with 32 bits, dates after January 2038 become null.
    """
    field_types = {
        name: (
            LongType() if wide_epochs and name in EPOCH_FIELDS else READING_FIELDS[name]
        )
        for name in fields
    }
    schema = build_nullable_schema(field_types).add(_CORRUPT_RECORD_COLUMN, "string")

    # When a value fails to convert, the parser keeps an earlier value of the same key and may skip
    # malformed syntax inside the value. It also accepts non-standard infinity literals. Reparse
    # the few messages that it flags as corrupt or that may contain such a literal.
    text = col("_text")
    initial_parse = col("_first")
    needs_reparse = initial_parse[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull() | json_text.may_contain_nonstandard_infinity(text)
    deduplicated_text = let(
        map_keys(
            json_text.parse_leading_members(
                json_text.escape_nonstandard_infinities(text)
            )
        ),
        lambda keys: when(keys.isNotNull(), json_text.deduplicate_keys(text, keys)),
    )
    strict_parse = let(
        deduplicated_text, lambda message: _parse_json_strict(message, schema)
    )
    decoded = (
        records.select(*keep, col("log_value").cast("string").alias("_text"))
        .withColumn("_first", with_pushdown_barrier(_parse_json(text, schema)))
        .select(
            *keep,
            inline(array(when(needs_reparse, strict_parse).otherwise(initial_parse))),
        )
        .drop(_CORRUPT_RECORD_COLUMN)
    )
    if "gps_coordinates" not in field_types:
        return decoded
    gps = col("gps_coordinates")
    deduplicated_gps = map_from_entries(
        json_text.keep_last_per_key(map_entries(gps), map_keys(gps))
    )
    return decoded.withColumn(
        "gps_coordinates",
        when(json_text.has_duplicates(map_keys(gps)), deduplicated_gps).otherwise(gps),
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time``, converted from the epoch seconds in ``timestamp``."""
    return readings.withColumn("event_time", timestamp_seconds("timestamp"))


def flatten_gps(readings: DataFrame) -> DataFrame:
    """Replace the GPS map with ``gps_lat`` and ``gps_lon``, for tools that need a flat schema."""
    gps_index = readings.columns.index("gps_coordinates")
    gps_columns = [
        get_coordinate("lat").alias("gps_lat"),
        get_coordinate("lon").alias("gps_lon"),
    ]
    return readings.select(
        *readings.columns[:gps_index], *gps_columns, *readings.columns[gps_index + 1 :]
    )


def decode_wide_timestamps(records: DataFrame) -> DataFrame:
    """Decode each record's four epoch fields as timestamps up to the year 9999.

    ``wide_fields`` counts the fields that would overflow 32-bit decoding. Values outside the
    years 1900 to 9999, such as milliseconds sent instead of seconds, yield null timestamps.
    """
    decoded = decode(
        records, ["machine_id", *EPOCH_FIELDS], LOG_POSITION, wide_epochs=True
    )
    timestamps = [
        when(col(field).between(*_VALID_EPOCH_RANGE), timestamp_seconds(field)).alias(
            name
        )
        for field, name in EPOCH_FIELDS.items()
    ]
    overflow_count = sum(
        when(~col(field).between(*_INT_RANGE), 1).otherwise(0) for field in EPOCH_FIELDS
    )
    return decoded.select(
        *LOG_POSITION,
        "machine_id",
        col("timestamp").alias("event_epoch"),
        *timestamps,
        overflow_count.alias("wide_fields"),
    )


def encode(readings: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Serialize readings as log messages that round-trip through :func:`decode`."""
    return readings.select(
        lit(topic).alias("topic"),
        json_text.to_json_object(list(READING_FIELDS)).alias("message"),
        current_timestamp().alias("sent_at"),
        monotonically_increasing_id().alias("sequence"),
    )


def _parse_json(text: Column, schema: StructType) -> Column:
    return from_json(
        text, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )


def _parse_json_strict(text: Column, schema: StructType) -> Column:
    """Parse an object with unique keys, treating quoted non-standard infinities as type mismatches."""
    nonstandard_infinities = json_text.NONSTANDARD_INFINITIES

    def null_invalid_fields(parsed: Column) -> Column:
        fields = []
        for field in schema:
            value = parsed["typed"][field.name]
            raw = parsed["spelled"][field.name]
            if isinstance(field.dataType, DoubleType):
                value = when(~raw.isin(*nonstandard_infinities), value)
            elif isinstance(field.dataType, MapType):
                map_values = F.map_values(json_text.parse_leading_members(raw))
                value = when(
                    arrays_overlap(map_values, lit(list(nonstandard_infinities))), None
                ).otherwise(value)
            fields.append(value.alias(field.name))
        return struct(*fields)

    typed = _parse_json(text, schema)
    raw = json_text.parse_leading_members(text)
    return let(struct(typed.alias("typed"), raw.alias("spelled")), null_invalid_fields)
