"""A Markov chain of machine statuses for each location."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    col,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    when,
)

from floorpulse.functions.epochs import slot
from floorpulse.functions.readings import present
from floorpulse.operators.sequences import with_bounded_window_columns
from floorpulse.schema import STATUSES, WINDOW_SECONDS

_STATES = sorted(STATUSES)
_N_STATES = len(_STATES)
_MATRIX_INDICES = list(product(range(_N_STATES), repeat=2))
_WINDOWS_PER_BLOCK = 4096


def forecast_status_transitions(
    readings: DataFrame, window_seconds: int = WINDOW_SECONDS, steps: int = 12
) -> DataFrame:
    """Estimate status transition probabilities over one window and over ``steps`` windows.

    A machine's state in a window is the status of its latest reading in that window. A status
    with no observed outgoing transitions is treated as an absorbing state.
    """
    state_index = array_position(lit(_STATES), col("status")) - 1
    keys = ["location", "machine_id"]
    states = (
        readings.filter(present(*keys, "timestamp") & col("status").isin(_STATES))
        .groupBy(*keys, slot("timestamp", window_seconds).alias("window"))
        .agg(
            max_by(
                state_index, col("timestamp").cast("long") * _N_STATES + state_index
            ).alias("state")
        )
    )
    transitions = with_bounded_window_columns(
        states,
        keys,
        "window",
        lambda window_spec: {
            "next": F.max("state").over(window_spec.rangeBetween(1, 1))
        },
        after=1,
        width=_WINDOWS_PER_BLOCK,
    )
    counts = [
        count_if((col("state") == row) & (col("next") == column))
        for row, column in _MATRIX_INDICES
    ]
    identity = lit([float(row == column) for row, column in _MATRIX_INDICES])
    matrix_power = aggregate(array_repeat("step", steps), identity, _multiply_matrices)
    return (
        transitions.filter(present("next"))
        .groupBy("location")
        .agg(array(*counts).alias("counts"))
        .withColumn(
            "step",
            array(
                *[
                    _transition_probability(row, column)
                    for row, column in _MATRIX_INDICES
                ]
            ),
        )
        .select(
            "location",
            "counts",
            "step",
            posexplode(matrix_power).alias("cell", "hour_probability"),
        )
        .select(
            "location",
            get(lit([_STATES[row] for row, _ in _MATRIX_INDICES]), "cell").alias(
                "from_status"
            ),
            get(lit([_STATES[column] for _, column in _MATRIX_INDICES]), "cell").alias(
                "to_status"
            ),
            get("counts", "cell").alias("transition_count"),
            get("step", "cell").alias("step_probability"),
            "hour_probability",
        )
    )


def _matrix_entry(matrix: Column, row: int, column: int) -> Column:
    return matrix[row * _N_STATES + column]


def _transition_probability(row: int, column: int) -> Column:
    counts = col("counts")
    row_total = sum(
        _matrix_entry(counts, row, to_state) for to_state in range(_N_STATES)
    )
    return when(
        row_total > 0, _matrix_entry(counts, row, column) / row_total
    ).otherwise(float(row == column))


def _multiply_matrices(left: Column, right: Column) -> Column:
    return array(
        *[
            sum(
                _matrix_entry(left, row, k) * _matrix_entry(right, k, column)
                for k in range(_N_STATES)
            )
            for row, column in _MATRIX_INDICES
        ]
    )
