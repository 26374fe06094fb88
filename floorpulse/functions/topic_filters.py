"""MQTT topic filters: ``+`` matches one level and a trailing ``#`` matches all remaining levels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, replace, when

_LEVEL = r"(?:\+|[^/+#]*)"
_VALID_FILTER = rf"(?s)(?=.)(?:{_LEVEL}/)*(?:#|{_LEVEL})"


def is_valid_filter(topic_filter: Column) -> Column:
    """Return false for an empty filter, a wildcard embedded in a level, or a non-trailing ``#``."""
    return topic_filter.rlike(rf"\A{_VALID_FILTER}\z")


def validate_filter(topic_filter: str) -> Column:
    """Return the filter as a literal column, raising ``ValueError`` if it is invalid."""
    if not re.fullmatch(_VALID_FILTER, topic_filter):
        raise ValueError(f"not a valid topic filter: {topic_filter!r}")
    return lit(topic_filter)


def filter_to_regex(topic_filter: Column) -> Column:
    """Convert a valid topic filter to a regular expression.

    Topics starting with ``$`` are reserved for the broker and never match a leading wildcard.
    """
    escaped = regexp_replace(topic_filter, r"[\p{Punct}&&[^/+#]]", r"\\$0")
    pattern = replace(escaped, lit("+"), lit("[^/]*"))
    pattern = replace(pattern, lit("/#"), lit("(?:/.*)?"))
    pattern = replace(pattern, lit("#"), lit(".*"))
    system_topic_guard = when(topic_filter.rlike(r"\A[+#]"), r"(?!\$)").otherwise("")
    return concat(lit(r"(?s)\A"), system_topic_guard, pattern, lit(r"\z"))
