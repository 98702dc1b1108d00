"""Exactly-once streaming sink for the warehouse.

Spark may replay a micro-batch. To make writes idempotent, each batch ID is committed in the same
transaction as the batch's output, and a batch whose ID is already committed is skipped.

None of these jobs sets a watermark: rows may arrive months late and must still be counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachline.sources.scratch import short_lived_scratch
from reachline.sources.warehouse import Transaction, Warehouse

VERSIONS_KEPT_FOR_READERS = 50

_BATCHES_PER_PURGE = 10


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start or resume the streaming query ``name``, checkpointed under the warehouse root.

    ``every`` is the processing-time trigger interval, such as ``"30 minutes"``. If it is omitted,
    the query processes all available data and stops, which suits scheduled runs. ``after_batch``
    runs at least once after each micro-batch is committed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark):
            with warehouse.transaction() as changes:
                if _record_batch_if_new(changes, name, batch_id):
                    apply_batch(changes, batch)
                else:
                    # A replayed batch must still run so that stateful operators commit their state.
                    batch.write.format("noop").mode("append").save()
            after_batch()
        if (batch_id + 1) % _BATCHES_PER_PURGE == 0:
            warehouse.purge(changes.written_tables, VERSIONS_KEPT_FOR_READERS)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.root.path(f"streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def _record_batch_if_new(changes: Transaction, name: str, batch_id: int) -> bool:
    """Record ``batch_id`` as the stream's latest batch and return whether it is new."""
    query_id = changes.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    last_commit = changes.properties.get(
        f"stream.{name}", {"query": query_id, "batch": -1}
    )
    if last_commit["query"] != query_id or last_commit["batch"] > batch_id:
        raise RuntimeError(
            f"the checkpoint of {name} is not the one that its tables were built by"
        )
    changes.properties[f"stream.{name}"] = {"query": query_id, "batch": batch_id}
    return batch_id > last_commit["batch"]
