"""Column expressions for the fields of a sensor reading."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stack, when

from floorpulse.schema import NORMAL_RANGES


def present(*fields: str) -> Column:
    """Check that all fields are non-null."""
    return reduce(and_, (col(field).isNotNull() for field in fields))


def in_range(*fields: str) -> Column:
    """Check that every field is within its normal range. Null and NaN are never in range."""
    return reduce(and_, (col(field).between(*NORMAL_RANGES[field]) for field in fields))


def null_if_out_of_range(field: str) -> Column:
    """Return the field's value if it is within its normal range, otherwise null."""
    return when(in_range(field), col(field))


def is_finite(field: str) -> Column:
    """Check that the field is neither infinite nor NaN, which Spark orders above infinity."""
    return (col(field) > float("-inf")) & (col(field) < float("inf"))


def finite(field: str) -> Column:
    """Return the field's value if it is finite, otherwise null."""
    return when(is_finite(field), col(field))


def has_error() -> Column:
    """Return true if the reading has an error code, false if the code is null or empty."""
    return present("error_code") & (col("error_code") != "")


def unpivot_values(values: Mapping[str, Column]) -> Column:
    """Unpivot the entries into (name, value) rows. Alias the generator with two column names."""
    stack_args = [arg for name, value in values.items() for arg in (lit(name), value)]
    return stack(lit(len(values)), *stack_args)
