"""Data quality reports on landed files, intended for upstream data producers.

The reports take ``(file_path, record_no, record_text)``, one row per CSV record. A file's first
record is its header, and files whose name does not match a feed are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from reachline.functions.parsing import is_malformed
from reachline.model.feeds import FEEDS, Feed
from reachline.operators.frames import aggregate
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.csv_files import split_record

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_FIELD_COLUMNS = [
    f"field_{position}" for position in range(max(len(feed.columns) for feed in FEEDS))
]


def find_rejected_values(records: DataFrame) -> DataFrame:
    """Return each malformed value that causes a file to be rejected, with the file's row count."""

    def build_checks_expr(feed: Feed) -> str | None:
        structs = [
            f"struct('{name}' AS column_name, {feed.table}.{name} AS bad_value,"
            f" {is_malformed(f'{feed.table}.{name}', data_type)} AS is_bad)"
            for name, data_type in feed.typed_columns.items()
        ]
        return f"array({', '.join(structs)})" if structs else None

    # One struct column per feed; a record populates only the column for its own feed, if any.
    parsed_columns = {
        feed.table: when(
            expr(f"{_FILE_NAME_EXPR} = '{feed.file_name}'"), split_record(feed.columns)
        )
        for feed in FEEDS
        if feed.typed_columns
    }
    malformed_values = (
        records.withColumns(parsed_columns)
        .selectExpr(
            "file_path", "record_no", f"inline({_feed_case_expr(build_checks_expr)})"
        )
        .where("is_bad")
    )
    file_stats = aggregate(
        records, ["file_path"], header_no="min(record_no)", rows_withheld="count(*) - 1"
    )
    return (
        salted_join(
            malformed_values,
            file_stats,
            ["file_path"],
            hot=HotKeys.of(records, ["file_path"]),
        )
        .where("record_no > header_no")
        .drop("is_bad", "header_no")
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Compare each file's header and record field counts with its feed's expected schema.

    The load maps columns by position, so it silently accepts these mismatches.
    """
    delimiters_expr = """regexp_replace(record_text, '"[^"]*"|[^,"]+|"', '')"""
    field_counts = (
        records.selectExpr(
            "*", f"{_feed_case_expr(lambda f: f'{len(f.columns)}L')} AS expected_fields"
        )
        .where("expected_fields IS NOT NULL")
        .selectExpr("*", f"length({delimiters_expr}) + 1L AS field_count")
    )
    file_stats = aggregate(
        field_counts,
        ["file_path", "expected_fields"],
        record_text="min_by(record_text, record_no)",
        header_fields="min_by(field_count, record_no)",
        records="count(*)",
        short="count_if(field_count < expected_fields)",
        long="count_if(field_count > expected_fields)",
    )
    actual_header = ", ".join(f"lower(names.{field})" for field in _FIELD_COLUMNS)
    expected_header = _feed_case_expr(
        lambda feed: f"split('{','.join(feed.columns)}', ',')"
    )
    return file_stats.withColumn("names", split_record(_FIELD_COLUMNS)).selectExpr(
        "file_path",
        "expected_fields",
        "header_fields",
        f"header_fields = expected_fields AND slice(array({actual_header}), 1, int(expected_fields))"
        f" <=> {expected_header} AS header_matches",
        "records - 1 AS data_records",
        "short - int(header_fields < expected_fields) AS short_records",
        "long - int(header_fields > expected_fields) AS long_records",
    )


def _feed_case_expr(build_expr: Callable[[Feed], str | None]) -> str:
    """Build a SQL CASE expression on the feed of ``file_path``; it is null for other files."""
    cases = (
        f"WHEN '{f.file_name}' THEN {value}" for f in FEEDS if (value := build_expr(f))
    )
    return f"CASE {_FILE_NAME_EXPR} {' '.join(cases)} END"
