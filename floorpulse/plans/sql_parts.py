"""Pieces of DuckDB SQL that the statements beside several queries share."""

from floorpulse.schema import EPOCH_FIELDS, NORMAL_RANGES, READING_FIELDS

TOPIC_RECORDS = "(SELECT * FROM log_records WHERE topic = 'machine-data')"
FLAT_READING_COLUMNS = ", ".join(READING_FIELDS).replace(
    "gps_coordinates", "gps_lat, gps_lon"
)

# Follows the tables ``machines`` and ``links`` in a recursive WITH clause.
CONNECTED_COMPONENTS_CTES = """
    reached AS (
        SELECT machine_id, machine_id AS other FROM machines
        UNION
        SELECT reached.machine_id, links.other
        FROM reached JOIN links ON reached.other = links.machine_id),
    components AS (
        SELECT machine_id, min(other) AS component, count(*) AS size FROM reached GROUP BY ALL)"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_NON_BRACE_PATTERN = rf'{_JSON_STRING_PATTERN}|[^"{{}}]'
_LEADING_OBJECT_PATTERN = rf"^\s*\{{(?:{_NON_BRACE_PATTERN}|\{{(?:{_NON_BRACE_PATTERN}|\{{(?:{_NON_BRACE_PATTERN})*\}})*\}})*\}}"
_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_NUMBER_TYPES = f"{_INTEGER_TYPES}, 'DOUBLE'"


def epoch_to_timestamp(seconds: str) -> str:
    """The UTC timestamp of an epoch second."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def floor_epoch(seconds: str, width: int) -> str:
    """An epoch second, rounded down to a multiple of ``width``."""
    return f"(CAST(floor(({seconds}) / {width}) AS BIGINT) * {width})"


def epoch_to_date(seconds: str) -> str:
    """The UTC date of an epoch second."""
    return f"CAST({epoch_to_timestamp(seconds)} AS DATE)"


def to_utc_timestamp(moment: str) -> str:
    """A timestamp with a time zone as a plain UTC timestamp."""
    return f"make_timestamp(epoch_us({moment}))"


def normal(*fields: str) -> str:
    """The condition that every field lies in its normal range.

    NaN is named, because DuckDB trusts Parquet's minimum and maximum, which leave it out.
    """
    ranges = ((name, *NORMAL_RANGES[name]) for name in fields)
    tests = (
        f"{name} BETWEEN {low} AND {high} AND NOT isnan({name})"
        for name, low, high in ranges
    )
    return f"({' AND '.join(tests)})"


def lower_median(value: str) -> str:
    """The aggregate for an exact median that takes the lower of two middle values."""
    return f"list_sort(list({value}))[(count(*) + 1) // 2]"


def points(value: str, usable: str) -> str:
    """The greatest ``value`` per machine and second ``t`` among the usable readings."""
    return f"""(
        SELECT machine_id, CAST(timestamp AS BIGINT) AS t, max({value}) AS value
        FROM sensor_readings
        WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL AND {usable}
        GROUP BY ALL)"""


def find_runs(source: str, max_gap: int) -> str:
    """Runs of equal values in :func:`points`, with the time and value of the next run."""
    return f"""(
        SELECT *, lead(first_t) OVER later AS next_t, lead(value) OVER later AS next_value
        FROM (
            SELECT machine_id, run, value, min(t) AS first_t, max(t) AS last_t, count(*) AS n
            FROM (
                SELECT *, sum(opens) OVER (PARTITION BY machine_id ORDER BY t) AS run
                FROM (
                    SELECT *, CASE WHEN lag(value) OVER w = value
                                    AND t - lag(t) OVER w <= {max_gap} THEN 0 ELSE 1 END AS opens
                    FROM {source} WINDOW w AS (PARTITION BY machine_id ORDER BY t)))
            GROUP BY ALL)
        WINDOW later AS (PARTITION BY machine_id ORDER BY run))"""


def is_valid_json(text: str) -> str:
    """Strict validity. DuckDB alone would also take trailing commas and lower-case nan and inf."""
    lax = rf"regexp_matches(regexp_replace({text}, '{_JSON_STRING_PATTERN}', '0', 'g'), ',\s*[\]}}]|nan|inf')"
    return f"coalesce(json_valid({text}) AND NOT {lax}, false)"


def decoded(records: str = TOPIC_RECORDS, wide_epochs: bool = False) -> str:
    """The records' columns and the fields of their ``log_value``, with the position flattened."""
    kinds = {name: kind.simpleString() for name, kind in READING_FIELDS.items()}
    if wide_epochs:
        kinds |= dict.fromkeys(EPOCH_FIELDS, "bigint")
    body = f"regexp_extract({_decode_utf8_lenient('log_value')}, '{_LEADING_OBJECT_PATTERN}')"
    return f"""(
        SELECT * EXCLUDE (body, members), {", ".join(map(_decode_field, kinds, kinds.values()))}
        FROM (
            SELECT *, list_reverse(list_zip(json_keys(body), json_extract(body, '$.*'))) AS members
            FROM (
                SELECT * REPLACE (CASE WHEN {is_valid_json("body")} THEN body END AS body)
                FROM (SELECT *, {body} AS body FROM {records}))))"""


def cleaned_columns() -> str:
    """The select list that cleans a reading whose position is flattened."""

    def column(name: str) -> str:
        if name in NORMAL_RANGES:
            return f"coalesce({name}, 0) AS {name}"
        if name in EPOCH_FIELDS:
            return f"{epoch_to_timestamp(name)} AS {EPOCH_FIELDS[name]}"
        return "gps_lat, gps_lon" if name == "gps_coordinates" else name

    return ", ".join(map(column, READING_FIELDS))


METRIC_COLUMNS = """
    avg(coalesce(temperature, 0)) AS avg_temperature,
    max(coalesce(temperature, 0)) AS max_temperature,
    avg(coalesce(vibration, 0)) AS avg_vibration,
    max(coalesce(vibration, 0)) AS max_vibration,
    avg(coalesce(power_consumption_kw, 0)) AS avg_power,
    CAST(sum(coalesce(defect_count, 0)) AS BIGINT) AS total_defects,
    count(*) AS record_count"""

WINDOW_COLUMNS = f"""
    {epoch_to_timestamp(floor_epoch("timestamp", 300))} AS window_start,
    {epoch_to_timestamp(floor_epoch("timestamp", 300) + " + 300")} AS window_end,
    machine_id, location"""


def all_window_metrics_sql(readings: str) -> str:
    """The metrics of every five-minute window."""
    return f"""
        SELECT {WINDOW_COLUMNS}, {METRIC_COLUMNS}
        FROM {readings} WHERE timestamp IS NOT NULL GROUP BY ALL"""


def closed_window_metrics_sql(readings: str) -> str:
    """The metrics of the windows that a stream has closed once it has seen all the readings."""
    return f"""
        WITH timed AS (SELECT * FROM {readings} WHERE timestamp >= 0)
        SELECT {WINDOW_COLUMNS}, {METRIC_COLUMNS}
        FROM timed
        WHERE {floor_epoch("timestamp", 300)} + 300 <= (SELECT max(timestamp) - 600 FROM timed)
        GROUP BY ALL"""


def _decode_utf8_lenient(value: str) -> str:
    """Bytes as text. In a value that is not UTF-8, each byte beyond ASCII is replaced."""
    spaced = rf"regexp_replace(hex({value}), '..', ' \0', 'g')"
    repaired = f"replace(regexp_replace({spaced}, ' [89A-F].', 'EFBFBD', 'g'), ' ', '')"
    return f"coalesce(try(decode({value})), decode(unhex({repaired})))"


def _decode_field(name: str, kind: str) -> str:
    value = f"list_filter(members, lambda member: member[1] = '{name}')[1][2]"
    text = f"json_extract_string({value}, '$')"
    if kind == "string":
        return f"{text} AS {name}"
    if kind == "double":
        is_special = f"{text} IN ('NaN', 'Infinity', '-Infinity')"
        fits = f"json_type({value}) IN ({_NUMBER_TYPES}) OR {is_special}"
        return f"if({fits}, TRY_CAST({text} AS DOUBLE), NULL) AS {name}"
    if kind in ("int", "bigint"):
        fits = f"json_type({value}) IN ({_INTEGER_TYPES})"
        return f"if({fits}, TRY_CAST({text} AS {kind}), NULL) AS {name}"
    fits = f"list_has_all(['NULL', {_NUMBER_TYPES}], json_type({value}, '$.*'))"
    return ", ".join(
        f"if({fits}, TRY_CAST(({value} ->> '$.{axis}') AS DOUBLE), NULL) AS gps_{axis}"
        for axis in ("lat", "lon")
    )
