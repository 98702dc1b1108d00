"""Read landed CSV files as string columns.

The first record is a header and is skipped. Fields map to columns by position and are not trimmed;
empty and missing fields are null, and extra fields are dropped. Quoted fields may contain commas,
doubled quotes and line breaks, and a backslash is not an escape character. In a file with CRLF line
endings, a quoted CRLF is read as LF.

Results match Spark's ``multiLine`` reader regardless of file size. That mode supports quoted line
breaks but reads each file in a single task. Large files are therefore scanned first, and split
across tasks only if every line is a complete record, so that splitting cannot change the result.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv

from reachline.functions.parsing import is_malformed, cast_text
from reachline.model.feeds import Feed
from reachline.operators.frames import aggregate, literal_table, union_all
from reachline.sources.landing import LandedFile

WHOLE_FILE_BYTES_SETTING = "spark.reachline.wholeFileBytes"

# Spark's CSV reader requires a column limit and fails on records that exceed it.
MAX_FIELDS = 100_000

_DEFAULT_WHOLE_FILE_BYTES = 64 * 1024 * 1024
# charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from quoted fields.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": MAX_FIELDS,
}

_FIELD_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
_BLANK_LINE_PATTERN = r"(?!\r\z)[\x00-\x20]++\z"
_RECORD_LINE_PATTERN = rf"\A(?!{_BLANK_LINE_PATTERN}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{MAX_FIELDS - 2}}}+\r?\z"


def read_fields(
    spark: SparkSession, feed: Feed, files: Collection[LandedFile]
) -> DataFrame:
    """Read one row per data record, with the feed's columns as strings and the source ``uri``."""
    size_limit = int(
        spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
    )
    splittable = _find_splittable_files(
        spark, [file for file in files if file.size > size_limit]
    )
    dfs = [
        spark.read.options(**_CSV_OPTIONS, header=True, multiLine=multiline)
        .csv(_escape_glob_paths(file_group), _build_string_schema(feed.columns))
        .selectExpr("*", "_metadata.file_path AS uri")
        for file_group, multiline in (
            (set(files) - splittable, True),
            (splittable, False),
        )
        if file_group
    ]
    return union_all(
        dfs or [literal_table(spark, [], _build_string_schema([*feed.columns, "uri"]))]
    )


def split_record(columns: Sequence[str]) -> Column:
    """Parse the leading fields of ``record_text`` into a struct of string columns."""
    return from_csv("record_text", _build_string_schema(columns), _CSV_OPTIONS)


def bad_value(feed: Feed) -> str:
    """Return SQL giving the first malformed value in a ``read_fields`` row, or null if none."""
    error_exprs = [
        f"if({is_malformed(name, data_type)}, '{name} = ' || left({name}, 200), NULL)"
        for name, data_type in feed.typed_columns.items()
    ]
    return f"coalesce({', '.join([*error_exprs, 'string(NULL)'])})"


def typed_columns(feed: Feed) -> list[str]:
    """Return SQL expressions that cast string fields to the feed's column types."""
    dtypes = feed.typed_columns
    return [
        f"{cast_text(c, dtypes[c])} AS {c}" if c in dtypes else c for c in feed.columns
    ]


def _find_splittable_files(
    spark: SparkSession, files: list[LandedFile]
) -> set[LandedFile]:
    """Return the files with one well-formed record per line and consistent line endings."""
    if not files:
        return set()
    lines = spark.read.text(_escape_glob_paths(files), lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("value").rlike(_RECORD_LINE_PATTERN).alias("is_record"),
        col("value").endswith("\r").alias("has_cr"),
    )
    file_checks = aggregate(
        lines, ["uri"], plain="bool_and(is_record) AND min(has_cr) = max(has_cr)"
    )
    splittable_uris = {row.uri for row in file_checks.where("plain").collect()}
    return {file for file in files if file.uri in splittable_uris}


def _build_string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


def _escape_glob_paths(files: Collection[LandedFile]) -> list[str]:
    """Escape glob metacharacters in the file paths, since Spark reads paths as glob patterns."""
    return sorted(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.location) for file in files)
