"""Repair malformed device payloads so that their readings can still be written to the log.

Only encoding and syntax are repaired. Data is never inferred, so truncated messages stay rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    decode,
    lit,
    regexp_replace,
    when,
)

from floorpulse.functions import json_text
from floorpulse.functions.evaluation import with_pushdown_barrier
from floorpulse.functions.json_text import WHITESPACE_PATTERN, STRING_PATTERN
from floorpulse.functions.readings import present
from floorpulse.operators.decode import decode_utf8_strict
from floorpulse.schema import DELIVERY_SCHEMA

# Each repair's regex and replacement, in the order applied. Patterns anchored with \G skip whole
# string literals from the start of the text, so they never match inside one. Trailing text that
# contains a bracket or a quote may be a second message, so it is not removed.
_REPAIRS = {
    "byte_order_mark": (r"\A\x{FEFF}", ""),
    "trailer": (rf"""(?<=\}}){WHITESPACE_PATTERN}[^{{}}\[\]"']++\z""", ""),
    "single_quotes": (
        rf"""\G((?:[^"']++|{STRING_PATTERN})*+)'((?:[^"'\\]++|\\[^'])*+)'""",
        '$1"$2"',
    ),
    "trailing_comma": (
        rf'\G((?:[^",]++|{STRING_PATTERN}|,(?!{WHITESPACE_PATTERN}[\]}}]))*+),',
        "$1",
    ),
}
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)


def with_repairs(deliveries: DataFrame) -> DataFrame:
    """Add ``repaired_text`` and the ``repairs`` applied; both are null if the JSON stays invalid.

    Invalid UTF-8 is decoded as Latin-1 and recorded as the ``latin_1`` repair. If it also contains
    a valid multi-byte sequence, either decoding would corrupt some text, so it is not repaired.
    """
    text = col("repaired_text")
    repairs = col("repairs")
    utf8 = decode_utf8_strict("payload")
    latin_1 = decode("payload", "ISO-8859-1")
    attempts_df = deliveries.withColumns(
        {
            "repairs": when(utf8.isNull(), "latin_1"),
            "repaired_text": coalesce(
                utf8, when(~latin_1.rlike(_UTF8_SEQUENCE), latin_1)
            ),
        }
    )
    for name, (pattern, replacement) in _REPAIRS.items():
        new_text = regexp_replace(text, pattern, replacement)
        new_repairs = when(
            new_text != text, concat_ws(",", repairs, lit(name))
        ).otherwise(repairs)
        attempts_df = attempts_df.withColumns(
            {"repairs": new_repairs, "repaired_text": new_text}
        )

    def null_if_invalid(value: Column) -> Column:
        return when(col("_acceptable"), value)

    return (
        attempts_df.withColumn(
            "_acceptable", with_pushdown_barrier(json_text.is_object(text))
        )
        .withColumns(
            {
                "repairs": null_if_invalid(repairs),
                "repaired_text": null_if_invalid(text),
            }
        )
        .drop("_acceptable")
    )


def repaired_deliveries(attempts_df: DataFrame) -> DataFrame:
    """Return the deliveries repaired by :func:`with_repairs`, with the repaired text as payload."""
    return (
        attempts_df.filter(present("repaired_text"))
        .withColumn("payload", col("repaired_text").cast("binary"))
        .select(DELIVERY_SCHEMA.names)
    )
