"""Two append-based table layouts that keep a micro-batch's cost proportional to its size.

A *changelog* stores the rows changed by each batch and resolves to the latest row per key on read.
A *date-partitioned table* lets each batch read only the partitions it needs. Both are compacted
periodically to bound their number of folders.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reachline.operators.frames import aggregate, literal_table
from reachline.operators.skew import get_shuffle_partitions
from reachline.sources.warehouse import Snapshot, Transaction

DAY_COLUMN = "event_day"

_BATCH_COLUMN = "batch_no"
_MOST_BATCHES = 500
_MOST_FOLDERS_PER_DAY = 16


def log_changes(
    changes: Transaction, rows: DataFrame, table: str, key: Sequence[str]
) -> None:
    """Upsert ``rows`` by ``key`` by appending them to the table's changelog.

    Existing rows are read only during compaction, which drops superseded rows. It runs when the
    changelog has tripled in size since the last compaction, or after 500 batches.
    """
    metadata = changes.properties.get(
        _get_property_key(table), {"batch": 0, "rows": 0, "merged_rows": 0}
    )
    batch_number = metadata["batch"] + 1

    def with_batch_number(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{batch_number}L AS {_BATCH_COLUMN}")

    row_count = (
        metadata["rows"]
        + changes.append(table, with_batch_number(rows).hint("rebalance")).count()
    )
    compacted_count = metadata["merged_rows"] or row_count
    if row_count > 3 * compacted_count or len(changes.folders(table)) > _MOST_BATCHES:
        compacted = changes.replace(
            table, with_batch_number(_get_latest_per_key(changes.read(table), key))
        )
        row_count = compacted_count = compacted.count()
    progress = {
        "batch": batch_number,
        "rows": row_count,
        "merged_rows": compacted_count,
    }
    changes.properties[_get_property_key(table)] = {"key": list(key), **progress}


def read_current_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Read the latest row per key from a changelog, or all rows from any other table."""
    metadata = snapshot.properties.get(_get_property_key(table))
    return (
        _get_latest_per_key(snapshot.read(table), metadata["key"])
        if metadata
        else snapshot.read(table)
    )


def append_day_partitions(changes: Transaction, table: str, rows: DataFrame) -> None:
    """Append rows to a date-partitioned table, compacting partitions with too many folders."""
    folder_counts = Counter(map(_parse_partition_day, changes.folders(table)))
    days_to_compact = {
        day for day, count in folder_counts.items() if count >= _MOST_FOLDERS_PER_DAY
    }
    if days_to_compact:
        rows = rows.unionByName(
            read_day_partitions(changes, table, days_to_compact, rows.schema)
        )
    # Range partitioning writes one file for a low-volume day and splits a large day across tasks.
    range_columns = [DAY_COLUMN, *(name for name in rows.columns if name != DAY_COLUMN)]
    repartitioned = rows.repartitionByRange(
        get_shuffle_partitions(changes.spark), *range_columns
    )
    changes.replace_partitions(table, repartitioned, DAY_COLUMN, days_to_compact)


def read_day_partitions(
    snapshot: Snapshot, table: str, days: Collection[str], schema: StructType
) -> DataFrame:
    """Read the partitions for ``days``. Other partitions are pruned without listing their files."""
    folders = [
        name for name in snapshot.folders(table) if _parse_partition_day(name) in days
    ]
    if not folders:
        return literal_table(snapshot.spark, [], schema)
    return snapshot.read_folders(table, folders)


def list_day_partitions(snapshot: Snapshot, table: str) -> list[str]:
    """Return the table's partition dates in ascending order."""
    return sorted(set(map(_parse_partition_day, snapshot.folders(table))))


def collect_event_days(rows: DataFrame, margin_days: int = 0) -> set[str]:
    """Collect the distinct event dates in ``rows``, plus ``margin_days`` before and after each."""
    date_range_expr = f"explode(sequence({DAY_COLUMN} - {margin_days}, {DAY_COLUMN} + {margin_days})) AS nearby"
    days = (
        rows.select(DAY_COLUMN)
        .distinct()
        .selectExpr(date_range_expr)
        .selectExpr("string(nearby)")
    )
    return {day for (day,) in days.collect()}


def _get_latest_per_key(changelog: DataFrame, key: Sequence[str]) -> DataFrame:
    columns = ", ".join(name for name in changelog.columns if name != _BATCH_COLUMN)
    return aggregate(
        changelog, key, latest=f"max_by(struct({columns}), {_BATCH_COLUMN})"
    ).select("latest.*")


def _get_property_key(table: str) -> str:
    return f"log.{table}"


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
