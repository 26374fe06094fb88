"""Change point detection on each machine's hourly sensor means."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    sort_array,
    struct,
    timestamp_seconds,
)

from floorpulse.functions.epochs import HOUR, slot
from floorpulse.functions.readings import in_range, present
from floorpulse.schema import ACTIVE

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_COLUMN_TYPES = {
    "machine_id": "string",
    "segment_number": "int",
    "first_hour": "long",
    "last_hour": "long",
    "hour_count": "long",
    "level": "double",
    "total_cost": "double",
}
# Costs within this tolerance are treated as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-9


def detect_level_segments(
    readings: DataFrame, sensor: str = "vibration", penalty: float = 0.5
) -> DataFrame:
    """Segment each active machine's series, minimizing squared error plus ``penalty`` per segment.

    The optimal segmentation depends on the whole series, so one task processes all of a machine's
    hourly means. That is at most 8,784 values per year, regardless of the sampling rate.
    """
    series = (
        readings.where(present("machine_id", "timestamp") & in_range(sensor))
        .where(col("status") == ACTIVE)
        .groupBy("machine_id", slot("timestamp", HOUR).alias("hour"))
        .agg(avg(sensor).alias("mean"))
        .groupBy("machine_id")
        .agg(sort_array(collect_list(struct("hour", "mean"))).alias("series"))
        .select("machine_id", "series.hour", "series.mean")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SEGMENT_COLUMN_TYPES.items()
    )
    return series.mapInPandas(
        partial(_segment_machines, penalty=penalty), schema
    ).withColumns(
        {
            name: timestamp_seconds(col(name) * HOUR)
            for name in ("first_hour", "last_hour")
        }
    )


def _segment_machines(
    batches: Iterator[pd.DataFrame], penalty: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for machine_id, hours, means in batch.itertuples(index=False):
            bounds, cost = _find_optimal_segmentation(means, penalty)
            for segment_number, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
                span = (hours[start], hours[end - 1], end - start)
                rows.append(
                    (machine_id, segment_number, *span, means[start:end].mean(), cost)
                )
        yield pd.DataFrame(rows, columns=list(_SEGMENT_COLUMN_TYPES))


def _find_optimal_segmentation(
    values: np.ndarray, penalty: float
) -> tuple[list[int], float]:
    """Return the optimal segment boundaries and total cost using PELT (Killick et al., 2012).

    Ties are broken in favour of the longest final segment.
    """
    centred = np.concatenate(([0.0], values - values.mean()))
    cum_sum = np.cumsum(centred)
    cum_sum_sq = np.cumsum(centred**2)
    min_cost = np.zeros(len(centred))
    last_start = [0] * len(centred)
    starts = np.array([0])
    for end in range(1, len(centred)):
        sse = (
            cum_sum_sq[end]
            - cum_sum_sq[starts]
            - (cum_sum[end] - cum_sum[starts]) ** 2 / (end - starts)
        )
        costs = min_cost[starts] + sse
        best_idx = np.argmax(costs <= costs.min() + _TIE_TOLERANCE)
        min_cost[end], last_start[end] = costs[best_idx] + penalty, int(
            starts[best_idx]
        )
        starts = np.append(starts[costs <= min_cost[end] + _TIE_TOLERANCE], end)
    bounds = [len(values)]
    while bounds[-1] > 0:
        bounds.append(last_start[bounds[-1]])
    return bounds[::-1], float(min_cost[-1])
