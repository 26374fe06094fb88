"""Message schemas, normal sensor ranges and defaults for the metrics job."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_nullable_schema(fields: dict[str, DataType]) -> StructType:
    """Build a schema from the given fields, all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields of a device's JSON payload, in schema order.
DEVICE_FIELDS = {
    "machine_id": StringType(),
    "temperature": DoubleType(),
    "vibration": DoubleType(),
    "runtime_hours": IntegerType(),
    "status": StringType(),
    "timestamp": IntegerType(),
    "location": StringType(),
    "operator_id": StringType(),
    "power_consumption_kw": DoubleType(),
    "last_maintenance_date": IntegerType(),
    "maintenance_due_date": IntegerType(),
    "production_count": IntegerType(),
    "error_code": StringType(),
    "error_description": StringType(),
    "motor_current_amps": DoubleType(),
    "ambient_humidity": IntegerType(),
    "defect_count": IntegerType(),
    "bearing_wear_mm": DoubleType(),
    "gps_coordinates": MapType(StringType(), DoubleType()),
    "energy_cost_estimate": DoubleType(),
}

# Metadata fields that the bridge adds to every message it forwards.
BRIDGE_FIELDS = {
    "record_id": StringType(),
    "source_topic": StringType(),
    "processing_timestamp": IntegerType(),
}

READING_FIELDS = DEVICE_FIELDS | BRIDGE_FIELDS
READING_SCHEMA = build_nullable_schema(READING_FIELDS)

# Maps each epoch-seconds field to its column name after conversion to a timestamp.
EPOCH_FIELDS = {
    "timestamp": "event_timestamp",
    "last_maintenance_date": "last_maintenance_date",
    "maintenance_due_date": "maintenance_due_date",
    "processing_timestamp": "processing_timestamp",
}

# Normal range (inclusive) of each measurement field. Cleaning fills nulls with zero in exactly
# these fields.
NORMAL_RANGES = {
    "temperature": (20.0, 100.0),
    "vibration": (0.0, 5.0),
    "runtime_hours": (0, 2000),
    "power_consumption_kw": (0.5, 10.0),
    "production_count": (100, 5000),
    "motor_current_amps": (5.0, 15.0),
    "ambient_humidity": (20, 80),
    "defect_count": (0, 5),
    "bearing_wear_mm": (0.0, 0.5),
    "energy_cost_estimate": (1.5, 10.0),
}

# Sensors aggregated in the metrics, and the full set of condition-monitoring sensors.
MAIN_SENSORS = ("temperature", "vibration", "power_consumption_kw")
CONDITION_SENSORS = (
    *MAIN_SENSORS,
    "motor_current_amps",
    "ambient_humidity",
    "bearing_wear_mm",
)

# Status values that a machine can report.
ACTIVE, IDLE, NEEDS_MAINTENANCE = STATUSES = ("active", "idle", "maintenance_required")

# Default topics, view name and windowing settings.
DEVICE_TOPIC_FILTER = "machine/#"
READINGS_TOPIC = "machine-data"
READINGS_VIEW = "machine_data"
WINDOW_SECONDS = 300
LATENESS_SECONDS = 600

LOG_SCHEMA = build_nullable_schema(
    {
        "topic": StringType(),
        "log_partition": LongType(),
        "log_offset": LongType(),
        "log_key": BinaryType(),
        "log_value": BinaryType(),
        "log_time": TimestampType(),
        "log_time_type": IntegerType(),
    }
)
LOG_PARTITION = ("topic", "log_partition")
LOG_POSITION = ("log_partition", "log_offset")

DELIVERY_SCHEMA = build_nullable_schema(
    {
        "delivery_id": LongType(),
        "topic": StringType(),
        "payload": BinaryType(),
        "qos": IntegerType(),
        "dup_flag": BooleanType(),
        "received_at": TimestampType(),
    }
)

COMMIT_SCHEMA = build_nullable_schema(
    {
        "commit_id": LongType(),
        "group_id": StringType(),
        "topic": StringType(),
        "log_partition": LongType(),
        "next_offset": LongType(),
        "committed_at": TimestampType(),
    }
)

SUBSCRIPTION_SCHEMA = build_nullable_schema(
    {
        "subscription_id": LongType(),
        "subscriber": StringType(),
        "topic_filter": StringType(),
        "qos": IntegerType(),
    }
)
