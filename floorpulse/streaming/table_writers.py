"""Idempotent streaming writers for versioned tables.

The batch ID is committed atomically with the data, so a micro-batch that is retried after a
failure is applied exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from floorpulse.sources.versioned import VersionedTable

StatefulStep = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def appending_writer(rows: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Return a writer that appends a stateless stream to ``table`` with exactly-once semantics."""
    table.create(rows.schema)
    return rows.writeStream.foreachBatch(
        lambda batch_df, batch_id: _append_idempotently(table, batch_df, batch_id)
    )


def stateful_batch_writer(
    rows: DataFrame,
    step: StatefulStep,
    output_table: VersionedTable,
    state_table: VersionedTable,
) -> DataStreamWriter:
    """Return a writer for logic that needs ordered window functions, which streaming lacks.

    ``step`` receives a micro-batch and the previous batch's state, initially ``None``. It returns
    the rows to append to ``output_table`` and the new state to store in ``state_table``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = _stream_id(batch_df)
        batch_df.persist()
        try:
            # Upstream state stores commit only when the whole batch is consumed, even on a retry.
            is_empty = batch_df.count() == 0
            if state_table.progress(query_id) >= batch_id or (
                is_empty and output_table.exists()
            ):
                return
            output_df, new_state = step(
                batch_df, state_table.read() if state_table.exists() else None
            )
            if is_empty:
                output_table.create(output_df.schema)
                return
            _append_idempotently(output_table, output_df, batch_id)
            state_table.replace(new_state, {query_id: batch_id})
            state_table.discard_superseded()
        finally:
            batch_df.unpersist()

    return rows.writeStream.outputMode("append").foreachBatch(process_batch)


def _append_idempotently(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    query_id = _stream_id(rows)
    if table.progress(query_id) < batch_id:
        table.append(rows, {query_id: batch_id})
        table.discard_superseded()


def _stream_id(batch_df: DataFrame) -> str:
    """Return the running query's ID, which is stable across restarts from the same checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
