"""Helpers to evaluate an expensive expression once per row, however often it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a top-level column so that, unlike a plain alias, it is not inlined into filters."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` to a lambda variable so it is evaluated once."""
    return transform(array(value), lambda x: body(x))[0]
