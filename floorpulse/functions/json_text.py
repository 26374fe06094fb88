"""Strict validation and lossless editing of JSON text, built on Spark's JSON functions.

Spark's parser stops after the first value and ignores trailing content. To verify that the input
is exactly one object, a sentinel member with a random key is appended. The parser only returns the
sentinel after accepting every preceding character, and it converts none of the other members.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from floorpulse.functions.evaluation import let

WHITESPACE_PATTERN = r"[ \t\n\r]*+"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Literals that Spark parses as infinity, quoted or unquoted, besides Infinity and -Infinity.
NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_EMPTY_OBJECT = (
    rf"\A{WHITESPACE_PATTERN}\{{{WHITESPACE_PATTERN}\}}{WHITESPACE_PATTERN}\z"
)
_UP_TO_LAST_BRACE = rf"(?s)\A(.*)\}}{WHITESPACE_PATTERN}\z"
_QUOTED = rf"{STRING_PATTERN}|'(?:[^'\\]++|\\.)*+'"
_VALID_STRING_BODY = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+'
)
_VALID_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE+-])"
_ESCAPED_I = f"\\u{ord('I'):04x}"
_UP_TO_PUNCTUATION = rf"""\G(?:[^"'\[\]{{}},]++|{_QUOTED})*+[\[\]{{}},]"""


def is_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object, allowing unquoted NaN and infinities."""
    with_sentinel = _extend_object(text, lit(f'"{_SENTINEL_KEY}":true}}'))
    escaped = escape_nonstandard_infinities(with_sentinel)
    return _parses_to_sentinel(with_sentinel, non_finite=False) | _parses_to_sentinel(
        escaped, non_finite=True
    )


def escape_nonstandard_infinities(text: Column) -> Column:
    """Escape the JSON text so the parser rejects unquoted ``NONSTANDARD_INFINITIES``.

    A Unicode-escaped ``I`` is equivalent inside a string and a syntax error outside one.
    """
    escaped = replace(text, lit("+I"), lit(f"+{_ESCAPED_I}"))
    return replace(escaped, lit("-IN"), lit(f"-{_ESCAPED_I}N"))


def may_contain_nonstandard_infinity(text: Column) -> Column:
    """Cheaply prefilter for ``NONSTANDARD_INFINITIES``; no false negatives, even with escapes."""
    return reduce(or_, map(text.contains, ("+I", "-IN", r"\u002", r"\u004")))


def is_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value of any type."""
    wrapped = concat(lit('{"value":'), text, lit("}"))
    return is_object(wrapped) & (array_size(object_keys(wrapped)) == 1)


def object_keys(text: Column) -> Column:
    """Return an object's top-level keys in order, including duplicates."""
    # json_object_keys is several times faster, but returns null on an unquoted NaN or infinity.
    return coalesce(json_object_keys(text), map_keys(parse_leading_members(text)))


def parse_leading_members(text: Column) -> Column:
    """Parse the leading JSON object into a map of strings. Single quotes are allowed."""
    return from_json(text, "map<string,string>")


def normalize_to_shape(text: Column) -> Column:
    """Replace string values with ``"0"`` and numbers with ``0``.

    Keys, types and validity are preserved, so each distinct shape only needs to be parsed once.
    """
    prefix_pattern = rf'(?:[^"\d-]++|{STRING_PATTERN}{WHITESPACE_PATTERN}:)*+'
    value_pattern = rf'(?<quote>"){_VALID_STRING_BODY}"|{_VALID_NUMBER}'
    return regexp_replace(
        text, rf"\G({prefix_pattern})(?:{value_pattern})", "$1${quote}0${quote}"
    )


def member_types(text: Column) -> Column:
    """Return ``(key_name, json_type)`` for each distinct top-level key of an object.

    The parser returns every value as text, so strings are prefixed with ``s`` before parsing.
    The first character then distinguishes ``"12"`` from ``12``.
    """
    prefixed = regexp_replace(text, f'"({STRING_PATTERN[1:]})', '"s$1')

    def infer_member_type(member: Column) -> Column:
        value = member["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        key_name = substr(member["key"], lit(2))
        return struct(key_name.alias("key_name"), json_type.alias("json_type"))

    members = map_entries(parse_leading_members(prefixed))
    return transform(
        let(members, lambda entries: keep_last_per_key(entries, entries["key"])),
        infer_member_type,
    )


def has_duplicates(keys: Column) -> Column:
    """Check whether an array contains duplicate values."""
    return array_size(array_distinct(keys)) < array_size(keys)


def keep_last_per_key(items: Column, keys: Column) -> Column:
    """Deduplicate ``items`` by the parallel array ``keys``, keeping the last occurrence."""

    def is_last(_: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(keys, index + 2, array_size(keys)), get(keys, index)
        )

    return when(has_duplicates(keys), F.filter(items, is_last)).otherwise(items)


def deduplicate_keys(text: Column, keys: Column) -> Column:
    """Keep only the last member for each key of a JSON object, given its top-level ``keys``.

    Retained members are preserved verbatim, regardless of nesting depth.
    """

    def rebuild_object(tokens: Column) -> Column:
        members = F.slice(_split_top_level_members(tokens), 1, array_size(keys))
        return concat(
            lit("{"), array_join(keep_last_per_key(members, keys), ","), lit("}")
        )

    tokens = regexp_extract_all(text, lit(_UP_TO_PUNCTUATION), 0)
    return when(has_duplicates(keys), let(tokens, rebuild_object)).otherwise(text)


def append_members(text: Column, values: dict[str, Column]) -> Column:
    """Append members to a JSON object, even if their keys already exist."""
    members_json = to_json_object([value.alias(key) for key, value in values.items()])
    return _extend_object(text, substr(members_json, lit(2)))


def to_json_object(fields: Sequence[Column | str]) -> Column:
    """Serialize the fields as a JSON object, including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _extend_object(text: Column, suffix: Column) -> Column:
    """Replace an object's closing brace with ``suffix``: extra members and a new closing brace."""
    separator = when(text.rlike(_EMPTY_OBJECT), "").otherwise(",")
    return concat(regexp_extract(text, _UP_TO_LAST_BRACE, 1), separator, suffix)


def _parses_to_sentinel(text: Column, non_finite: bool) -> Column:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
    }
    return from_json(text, f"{_SENTINEL_KEY} boolean", options)[
        _SENTINEL_KEY
    ].isNotNull()


def _split_top_level_members(tokens: Column) -> Column:
    """Extract an object's top-level members from tokens ending in a brace, bracket or comma."""

    def make_state(depth: Column, position: Column, ends: Column) -> Column:
        return struct(depth.alias("depth"), position.alias("seen"), ends.alias("ends"))

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = right(token, lit(1))
        position = acc["seen"] + 1
        depth_delta = (
            when(delimiter == ",", 0).when(delimiter.isin("{", "["), 1).otherwise(-1)
        )
        ends = when(
            (acc["depth"] == 1) & (depth_delta < 1), array_append(acc["ends"], position)
        )
        return make_state(
            acc["depth"] + depth_delta, position, ends.otherwise(acc["ends"])
        )

    def extract_members(final_state: Column) -> Column:
        def extract_member(end: Column, index: Column) -> Column:
            start = coalesce(get(final_state["ends"], index - 1), lit(1))
            member_text = array_join(F.slice(tokens, start + 1, end - start), "")
            return regexp_replace(member_text, r".\z", "")

        return transform(final_state["ends"], extract_member)

    return aggregate(
        tokens,
        make_state(lit(0), lit(0), array().cast("array<int>")),
        consume_token,
        extract_members,
    )
