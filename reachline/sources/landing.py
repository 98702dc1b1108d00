"""Discover feed files in a landing folder. Only file metadata is read here."""

from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reachline.model.feeds import FEEDS, Feed
from reachline.sources.folders import Folder

LISTING_SCHEMA = (
    "file_path string, location string, uri string, size long, landed_at timestamp_ntz"
)


class LandedFile(NamedTuple):
    """Metadata for one file in a landing folder listing.

    ``file_path`` is relative to the landing folder and uniquely identifies the file, so a
    redelivered file must land under a new path. ``location`` is its fully qualified path, and
    ``uri`` is that path as Spark reports it in ``_metadata.file_path``.
    """

    file_path: str
    location: str
    uri: str
    size: int
    landed_at: datetime

    @property
    def file_name(self) -> str:
        return self.file_path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether the file is under a hidden folder, which Spark's file listing may skip."""
        return any(part.startswith(("_", ".")) for part in self.file_path.split("/"))


def list_files(
    spark: SparkSession, folder: str, feeds: Collection[Feed] = FEEDS
) -> Iterator[LandedFile]:
    """Recursively yield the files whose names match one of ``feeds``, in discovery order.

    A file's modification time is used as its ``landed_at``.
    """
    root = Folder(spark, folder)
    for file_path, uri, size, modified_ms in root.find(
        {feed.file_name for feed in feeds}
    ):
        landed_at = datetime(1970, 1, 1) + timedelta(milliseconds=modified_ms)
        yield LandedFile(file_path, root.path(file_path), uri, size, landed_at)


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the metadata of non-hidden feed files, emitting each once regardless of its age."""
    root = Folder(spark, folder)
    file_names = ",".join(feed.file_name for feed in FEEDS)
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .options(recursiveFileLookup=True, pathGlobFilter=f"{{{file_names}}}")
        .load(root.uri)
        .selectExpr(
            f"substring(path, {len(root.uri) + 2}) AS file_path",
            "path AS location",
            "_metadata.file_path AS uri",
            "length AS size",
            "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
            " AS landed_at",
        )
    )
