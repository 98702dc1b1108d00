"""Ingest landed CSV files into the raw tables, loading each file atomically and exactly once.

Data rows, the file ledger and the audit log are committed in a single transaction. An interrupted
load therefore commits nothing, and a rerun skips files that are already in the ledger.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial
from itertools import batched
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce

from reachline.model import tables
from reachline.model.feeds import FEEDS, Feed
from reachline.operators.actions import map_concurrently, run_concurrently
from reachline.operators.frames import aggregate, literal_table, union_all
from reachline.sources import csv_files
from reachline.sources.landing import LISTING_SCHEMA, LandedFile, list_files
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Snapshot, Transaction, Warehouse

# Limits the file metadata held in memory and broadcast at once; a load can span many batches.
FILES_PER_SLICE = 10_000

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"

LEDGER_SCHEMA = (
    "file_path string, target_table string, rows_loaded bigint, load_status string,"
    " load_timestamp timestamp_ntz"
)
AUDIT_SCHEMA = (
    "load_audit_id string, source_file string, target_table string, rows_loaded bigint,"
    " load_status string, load_timestamp timestamp_ntz"
)
REJECTIONS_SCHEMA = "file_path string, target_table string, reason string"

# Matches errors caused by a bad file or path, as opposed to cluster failures.
_FILE_READ_ERROR_PATTERN = re.compile(r"FAILED_READ_FILE[.\w]*|URISyntaxException")


class FileLoadResult(NamedTuple):
    """The load result for a single file, as recorded in the ledger."""

    file_path: str
    target_table: str
    rows_loaded: int
    load_status: str
    reason: str | None = None


def load_landing(
    warehouse: Warehouse,
    folder: str,
    as_of: datetime,
    feeds: Collection[Feed] = FEEDS,
    arrivals: DataFrame | None = None,
) -> None:
    """Load every file under ``folder`` that is not in the ledger yet; see ``load_files``."""
    with warehouse.transaction() as changes:
        load_files(
            changes, list_files(warehouse.spark, folder, feeds), as_of, feeds, arrivals
        )


def load_files(
    changes: Transaction,
    listing: Iterable[LandedFile],
    as_of: datetime,
    feeds: Collection[Feed] = FEEDS,
    arrivals: DataFrame | None = None,
) -> None:
    """Load the new files in ``listing`` and append one audit row per feed.

    Ledger and audit rows are timestamped with ``as_of``, and data rows with their file's arrival
    time. Copying files usually resets that time, so ``arrivals`` can override it with one
    ``(file_path, landed_at)`` row per file.
    """
    spark = changes.spark
    added_row_counts = Counter()
    tables_with_rejections = set()
    for batch in batched(listing, FILES_PER_SLICE):
        if files := _find_new_files(changes.start, batch, arrivals):
            results_by_feed = map_concurrently(
                spark, partial(_load_feed, changes, files), feeds
            )
            results = [
                result for feed_results in results_by_feed for result in feed_results
            ]
            _record_load_results(changes, results, as_of)
            for result in results:
                added_row_counts[result.target_table] += result.rows_loaded
            tables_with_rejections |= {
                result.target_table for result in results if result.reason
            }
    if added_row_counts or tables.LOAD_AUDIT not in changes:
        audit_df = _audit(
            changes.start, feeds, added_row_counts, tables_with_rejections, as_of
        )
        changes.append(tables.LOAD_AUDIT, audit_df.coalesce(1))


def validate_files(
    spark: SparkSession, feed: Feed, files: list[LandedFile]
) -> dict[LandedFile, FileLoadResult]:
    """Accept or reject each file. If one cannot be read at all, halving the files finds it."""

    def build_result(
        file: LandedFile, row_count: int, reason: str | None
    ) -> FileLoadResult:
        result_fields = (0, SKIPPED, reason) if reason else (row_count, SUCCESS)
        return FileLoadResult(file.file_path, feed.label, *result_fields)

    try:
        results_by_uri = _validate_records(spark, feed, files) if files else {}
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := _FILE_READ_ERROR_PATTERN.search(str(error))):
            raise
        if mid := len(files) // 2:
            return validate_files(spark, feed, files[:mid]) | validate_files(
                spark, feed, files[mid:]
            )
        results_by_uri = {
            files[0].uri: (0, f"the file cannot be read: {error_match[0]}")
        }
    if unexpected_uris := results_by_uri.keys() - {file.uri for file in files}:
        raise RuntimeError(
            f"rows came from files that were not listed: {sorted(unexpected_uris)}"
        )
    return {
        file: build_result(file, *results_by_uri.get(file.uri, (0, None)))
        for file in files
    }


def build_raw_rows(
    fields_df: DataFrame, feed: Feed, accepted_files: Collection[LandedFile]
) -> DataFrame:
    """Cast the rows of accepted files to the raw table's types and add source file metadata."""
    file_metadata_df = literal_table(
        fields_df.sparkSession,
        [(file.uri, file.file_path, file.landed_at) for file in accepted_files],
        "uri string, source_file_name string, load_timestamp timestamp_ntz",
    )
    source_file_columns = ["source_file_name"] if feed.keeps_source_file else []
    return fields_df.join(broadcast(file_metadata_df), "uri").selectExpr(
        *csv_files.typed_columns(feed), *source_file_columns, "load_timestamp"
    )


def import_raw_tables(
    warehouse: Warehouse, raw: RawTables, feeds: Collection[Feed] = FEEDS
) -> None:
    """Initialize a warehouse from externally loaded raw tables, skipping any that already exist."""
    with warehouse.transaction() as changes:
        missing_feeds = [
            feed for feed in feeds if tables.raw_table_name(feed) not in changes
        ]
        map_concurrently(
            warehouse.spark,
            lambda f: changes.append(tables.raw_table_name(f), raw[f]),
            missing_feeds,
        )


def get_successful_loads(snapshot: Snapshot) -> DataFrame:
    """Return the ledger's successful loads, used to check freshness without a table scan."""
    return snapshot.read(tables.LOADED_FILES, LEDGER_SCHEMA).where(
        f"load_status = '{SUCCESS}'"
    )


def get_rejected_files(snapshot: Snapshot) -> DataFrame:
    """Return all rejected files with their rejection reasons."""
    return snapshot.read(tables.REJECTED_FILES, REJECTIONS_SCHEMA)


def _find_new_files(
    snapshot: Snapshot, listed: Collection[LandedFile], arrivals: DataFrame | None
) -> list[LandedFile]:
    files_df = literal_table(snapshot.spark, listed, LISTING_SCHEMA)
    if tables.LOADED_FILES in snapshot:
        files_df = files_df.join(
            snapshot.read(tables.LOADED_FILES), "file_path", "left_anti"
        )
    if arrivals is not None:
        reported_arrivals_df = arrivals.selectExpr(
            "file_path", "landed_at AS reported_at"
        )
        files_df = files_df.join(reported_arrivals_df, "file_path", "left")
        files_df = files_df.withColumn(
            "landed_at", coalesce("reported_at", "landed_at")
        )
    return [LandedFile(*row) for row in files_df.select(*LandedFile._fields).collect()]


def _validate_records(
    spark: SparkSession, feed: Feed, files: list[LandedFile]
) -> dict[str, tuple[int, str | None]]:
    """Return the record count and validation error, if any, of each non-empty file by URI."""
    fields_df = csv_files.read_fields(spark, feed, files)
    validation_df = aggregate(
        fields_df.selectExpr("uri", f"{csv_files.bad_value(feed)} AS bad"),
        ["uri"],
        records="count(*)",
        reason="concat(count(bad), ' of ', count(*), ' records have a value like ', min(bad))",
    )
    return {
        uri: (record_count, reason)
        for uri, record_count, reason in validation_df.collect()
    }


def _load_feed(
    changes: Transaction, files: list[LandedFile], feed: Feed
) -> list[FileLoadResult]:
    spark = changes.spark
    table = tables.raw_table_name(feed)
    results = validate_files(
        spark, feed, [f for f in files if f.file_name == feed.file_name]
    )
    accepted_files = [file for file, result in results.items() if result.rows_loaded]
    if accepted_files or table not in changes:
        fields_df = csv_files.read_fields(spark, feed, accepted_files)
        changes.append(table, build_raw_rows(fields_df, feed, accepted_files))
    return list(results.values())


def _record_load_results(
    changes: Transaction, results: list[FileLoadResult], as_of: datetime
) -> None:
    def append_rows(table: str, rows: list[tuple], schema: str) -> None:
        if rows:
            changes.append(
                table, literal_table(changes.spark, rows, schema).coalesce(1)
            )

    ledger_rows = [
        (r.file_path, r.target_table, r.rows_loaded, r.load_status, as_of)
        for r in results
    ]
    rejection_rows = [
        (r.file_path, r.target_table, r.reason) for r in results if r.reason
    ]
    run_concurrently(
        changes.spark,
        partial(append_rows, tables.LOADED_FILES, ledger_rows, LEDGER_SCHEMA),
        partial(append_rows, tables.REJECTED_FILES, rejection_rows, REJECTIONS_SCHEMA),
    )


def _audit(
    before: Snapshot,
    feeds: Collection[Feed],
    added: Counter[str],
    tables_with_rejections: set[str],
    as_of: datetime,
) -> DataFrame:
    """Build one audit row per feed with its cumulative row count and whether a file was rejected."""
    row_counts = _get_table_row_counts(before, feeds) + added
    audit_rows = [
        (
            str(uuid4()),
            feed.file_name,
            feed.label,
            row_counts[feed.label],
            SKIPPED if feed.label in tables_with_rejections else SUCCESS,
            as_of,
        )
        for feed in feeds
    ]
    return literal_table(before.spark, audit_rows, AUDIT_SCHEMA)


def _get_table_row_counts(snapshot: Snapshot, feeds: Collection[Feed]) -> Counter[str]:
    """Return row counts per raw table. Tables only grow, so only unaudited ones are scanned."""
    row_counts = Counter()
    if tables.LOAD_AUDIT in snapshot:
        audited_counts_df = (
            snapshot.read(tables.LOAD_AUDIT).groupBy("target_table").max("rows_loaded")
        )
        row_counts.update(dict(audited_counts_df.collect()))
    unaudited_dfs = [
        snapshot.read(tables.raw_table_name(feed)).selectExpr(
            f"'{feed.label}' AS target_table"
        )
        for feed in feeds
        if feed.label not in row_counts and tables.raw_table_name(feed) in snapshot
    ]
    if unaudited_dfs:
        row_counts.update(
            dict(union_all(unaudited_dfs).groupBy("target_table").count().collect())
        )
    return row_counts
