"""Streaming ingestion of landing files, and incremental appends from raw tables to Silver."""

from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachline.functions.times import utc_now
from reachline.jobs import daily
from reachline.jobs.bronze import FILES_PER_SLICE, load_files
from reachline.sources.landing import LandedFile, list_files, stream_files
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.streaming.sink import VERSIONS_KEPT_FOR_READERS, start_stream
from reachline.transforms.silver import APPEND_ONLY_TABLES


def start_landing_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    trigger_interval: str | None = None,
    arrivals: DataFrame | None = None,
    clock: Callable[[], datetime] = utc_now,
    refresh: bool = False,
) -> StreamingQuery:
    """Ingest each CSV file under ``landing_dir`` exactly once, using the batch load's rules.

    Each stream row is a file rather than a record, because files are accepted or rejected whole,
    and so that one transaction covers all ten feeds and their audit records. With ``refresh``,
    Silver and Gold are refreshed after each load, so they lag the landing directory by at most
    ``trigger_interval`` plus one run.

    Spark's file source ignores files under directories whose names start with ``_`` or ``.``.
    Those files are listed separately at startup and in every micro-batch.
    """

    def list_hidden_files() -> Iterator[LandedFile]:
        return (
            file for file in list_files(warehouse.spark, landing_dir) if file.is_hidden
        )

    def load_batch(changes: Transaction, batch: DataFrame) -> None:
        visible_files = [
            file
            for file in map(LandedFile._make, batch.collect())
            if not file.is_hidden
        ]
        load_files(
            changes,
            chain(visible_files, list_hidden_files()),
            clock(),
            arrivals=arrivals,
        )

    def refresh_downstream() -> None:
        if refresh:
            daily.refresh(warehouse)
            warehouse.purge(daily.REWRITTEN_TABLES, VERSIONS_KEPT_FOR_READERS)

    if any(list_hidden_files()):
        with warehouse.transaction() as changes:
            load_files(changes, list_hidden_files(), clock(), arrivals=arrivals)
        refresh_downstream()
    files = stream_files(warehouse.spark, landing_dir, FILES_PER_SLICE)
    return start_stream(
        files,
        warehouse,
        "landing_ingest",
        load_batch,
        trigger_interval,
        after_batch=refresh_downstream,
    )


def start_silver_append(
    warehouse: Warehouse, raw: RawTables, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append streaming raw rows to the four append-only Silver tables, with one query per table."""

    def append_batch(table: str, changes: Transaction, batch: DataFrame) -> None:
        changes.append(table, batch)

    return [
        start_stream(
            conform(raw[feed]),
            warehouse,
            table,
            partial(append_batch, table),
            trigger_interval,
        )
        for table, (feed, conform) in APPEND_ONLY_TABLES.items()
    ]
