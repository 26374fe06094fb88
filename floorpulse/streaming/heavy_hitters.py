"""Detect heavy hitters (the highest-volume machines in the log) using fixed-size state."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.functions.readings import present
from floorpulse.sources.versioned import VersionedTable


def heavy_hitters_writer(
    readings: DataFrame,
    table: VersionedTable,
    min_share: float = 0.02,
    tolerance: float = 0.005,
) -> DataStreamWriter:
    """Return a writer that maintains a table of machines with at least ``min_share`` of readings.

    Counts are accurate to within ``tolerance`` times the total, and no listed machine is below
    ``min_share`` by more than that. The state is a single frequent-items sketch. With ``k``
    counters its error stays below 3.5 / k of the total, regardless of input order. It is sized for
    half the tolerance, which leaves room to set the threshold between the two bounds.
    """
    num_counters = math.ceil(7 / tolerance)
    threshold = min_share - tolerance / 2
    max_candidates = min(num_counters, math.ceil(1 / (min_share - tolerance)))
    top_k = call_function(
        "approx_top_k", col("machine_id"), lit(max_candidates), lit(num_counters)
    )
    heavy_hitters = (
        readings.filter(present("machine_id"))
        .agg(top_k.alias("top"), count("*").alias("total_records"))
        .select(inline("top").alias("machine_id", "estimated_records"), "total_records")
        .filter(col("estimated_records") >= threshold * col("total_records"))
    )

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)
        table.discard_superseded()

    return heavy_hitters.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
