"""Helpers for starting streaming queries that write to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from workgauge.sources.scratch import temporary_results
from workgauge.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every` (e.g. "1 minute"). If unset, catch up and stop.

    Offsets and state are checkpointed inside the warehouse, so they stay with the tables they describe.
    """
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", warehouse.path(f"_streams/{name}")
    ).start()


def apply_batches(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch's new or updated rows. The last batch may be replayed after a restart.

    Intermediate results are cleaned up after each batch, so the query can run indefinitely.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_results(batch_df.sparkSession):
            batch_fn(batch_df)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        name,
        every,
    )


def upsert_stream(
    updates_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Rows are replaced by key, so replaying a batch is idempotent."""

    def upsert_batch(batch_df: DataFrame) -> None:
        draft = warehouse.draft()
        draft.merge(name, batch_df, keys)
        draft.publish()

    return apply_batches(updates_df, upsert_batch, warehouse, name, every)
