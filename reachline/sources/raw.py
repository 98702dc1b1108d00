"""Read the raw tables and operational logs with explicit schemas."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reachline.model import feeds
from reachline.model.feeds import Feed
from reachline.model.tables import raw_table_name
from reachline.sources.warehouse import Snapshot

STATEMENT_LOG = "warehouse_history"
LANDING_RECORDS = "landing_records"

SCHEMAS = {feed.table: feed.schema for feed in feeds.FEEDS} | {
    STATEMENT_LOG: (
        "statement_id bigint, query_text string, user_name string, start_time timestamp_ntz,"
        " total_elapsed_time bigint, qualified_name string, target_lag_sec bigint,"
        " data_timestamp timestamp_ntz, refresh_start_time timestamp_ntz,"
        " refresh_end_time timestamp_ntz"
    ),
    LANDING_RECORDS: (
        "file_path string, record_no bigint, record_text string, landed_at timestamp_ntz"
    ),
}


def get_table_path(folder: str, table: str) -> str:
    """Return a table's path in a data folder; it may be one Parquet file or a folder of them."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a data folder, using an explicit schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files added to its folder."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(get_table_path(folder, table))


def _make_feed_property(feed: Feed) -> property:
    return property(lambda raw: raw[feed], doc=f"The rows of {feed.table}.")


class RawTables:
    """Storage-independent access to the ten raw tables, each opened lazily on first use."""

    profiles = _make_feed_property(feeds.PROFILES)
    activity_log = _make_feed_property(feeds.ACTIVITY_LOG)
    journeys = _make_feed_property(feeds.JOURNEYS)
    memberships = _make_feed_property(feeds.MEMBERSHIPS)
    contacts = _make_feed_property(feeds.CONTACTS)
    sends = _make_feed_property(feeds.SENDS)
    bounces = _make_feed_property(feeds.BOUNCES)
    opt_outs = _make_feed_property(feeds.OPT_OUTS)
    opens = _make_feed_property(feeds.OPENS)
    clicks = _make_feed_property(feeds.CLICKS)

    def __init__(self, open_table: Callable[[Feed], DataFrame]):
        self._open = cache(open_table)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open(feed)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Read the raw tables from Parquet files in a data folder."""
        return cls(lambda feed: read_table(spark, folder, feed.table))

    @classmethod
    def stored(cls, snapshot: Snapshot) -> "RawTables":
        """Read the Bronze layer of a warehouse snapshot; a feed that was never loaded is empty."""
        return cls(lambda feed: snapshot.read(raw_table_name(feed), feed.schema))

    @classmethod
    def streaming(
        cls, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> "RawTables":
        """Read the raw tables in a data folder as Parquet file streams."""
        return cls(
            lambda feed: stream_table(spark, folder, feed.table, files_per_batch)
        )
