"""Refresh the stored Silver tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reachline.model import feeds, tables
from reachline.model.feeds import Feed
from reachline.operators.actions import run_concurrently
from reachline.operators.frames import union_all
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.transforms import silver

# Holds the high-water mark of each raw table: the last folder processed into Silver.
_PROGRESS_PROPERTY = "silver.progress"


def rebuild_silver(warehouse: Warehouse, raw: RawTables) -> None:
    """Fully rebuild every Silver table from raw tables in any location."""
    with warehouse.transaction() as changes:
        _apply(changes, raw, added={}, rewritten=set(feeds.FEEDS))
        changes.properties[_PROGRESS_PROPERTY] = {}


def refresh_silver(warehouse: Warehouse) -> None:
    """Incrementally refresh Silver from the warehouse's own raw tables.

    The result matches a full rebuild, but tables whose feeds have no new data are skipped, and new
    rows are appended wherever they cannot affect existing ones.
    """
    with warehouse.transaction() as changes:
        progress = changes.properties.get(_PROGRESS_PROPERTY, {})
        added, rewritten, new_progress = {}, set(), {}
        for feed in feeds.FEEDS:
            raw_table = tables.raw_table_name(feed)
            folders = ["", *changes.folders(raw_table)]
            new_progress[raw_table] = folders[-1]
            if progress.get(raw_table) not in folders:
                rewritten.add(feed)
            elif new_folders := folders[folders.index(progress[raw_table]) + 1 :]:
                added[feed] = changes.read_folders(raw_table, new_folders)
        _apply(changes, RawTables.stored(changes), added, rewritten)
        changes.properties[_PROGRESS_PROPERTY] = new_progress


def _apply(
    changes: Transaction,
    raw: RawTables,
    added: dict[Feed, DataFrame],
    rewritten: set[Feed],
) -> None:
    def rebuild_table(
        table: str, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        changes.replace(table, transform(raw.profiles, raw.contacts))

    steps = [partial(_write_events, changes, raw, added, rewritten)]
    if {feeds.PROFILES, feeds.CONTACTS} & {*added, *rewritten}:
        steps.append(partial(rebuild_table, tables.SUBSCRIBER, silver.subscriber))
        steps.append(
            partial(rebuild_table, tables.CURRENT_SUBSCRIBER, silver.current_subscriber)
        )
    for table, (feed, transform) in silver.APPEND_ONLY_TABLES.items():
        if feed in rewritten:
            steps.append(partial(changes.replace, table, transform(raw[feed])))
        elif feed in added:
            steps.append(partial(changes.append, table, transform(added[feed])))
    run_concurrently(changes.spark, *steps)


def _write_events(
    changes: Transaction,
    raw: RawTables,
    added: dict[Feed, DataFrame],
    rewritten: set[Feed],
) -> None:
    """Append new outreach events and overwrite the partitions of rewritten feeds.

    Response events are append-only. A key's first bounce forces a rebuild of the REACHED events.
    """
    event_dfs, replaced_types = [], []
    for feed, (event_type, _) in silver.RESPONSE_FEEDS.items():
        if feed in rewritten:
            event_dfs.append(silver.build_response_events(feed, raw[feed]))
            replaced_types.append(event_type)
        elif feed in added:
            event_dfs.append(silver.build_response_events(feed, added[feed]))

    if {feeds.SENDS, feeds.BOUNCES} & rewritten or _has_first_bounce(changes, added):
        event_dfs.append(silver.build_reached_events(raw.sends, raw.bounces))
        replaced_types.append("REACHED")
    elif feeds.SENDS in added:
        event_dfs.append(silver.build_reached_events(added[feeds.SENDS], raw.bounces))
    if len(replaced_types) > len(silver.RESPONSE_FEEDS):
        changes.replace(tables.OUTREACH_EVENT, union_all(event_dfs), "event_type")
    elif event_dfs:
        changes.replace_partitions(
            tables.OUTREACH_EVENT, union_all(event_dfs), "event_type", replaced_types
        )


def _has_first_bounce(changes: Transaction, added: dict[Feed, DataFrame]) -> bool:
    if feeds.BOUNCES not in added:
        return False
    existing_keys = (
        silver.split_by_feed(changes)[feeds.BOUNCES].select(feeds.KEY).distinct()
    )
    incoming_keys = (
        added[feeds.BOUNCES].where(silver.HAS_KEY).select(feeds.KEY).distinct()
    )
    return not incoming_keys.join(existing_keys, feeds.KEY, "left_anti").isEmpty()
