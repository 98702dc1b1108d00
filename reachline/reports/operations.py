"""Freshness, refresh lag and usage checks based on load timestamps and the statement log."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    lit,
    struct,
    upper,
)

from reachline.functions.times import (
    count_period_boundaries,
    lookback_start_literal,
    timestamp_literal,
)
from reachline.model.feeds import FEEDS
from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.operators.frames import aggregate, literal_table, union_all
from reachline.operators.skew import HotKeys
from reachline.operators.timeline import Timeline, lag_value, running_total
from reachline.sources.raw import RawTables

DATABASE = "OUTREACH"
TABLE_NAME_COLUMN = "dynamic_table_name"
REFRESH_ORDER = ("refresh_start_time", "statement_id")

_SECONDS_PER_HOUR = 3600


def get_raw_load_timestamps(raw: RawTables) -> DataFrame:
    """Return ``(target_table, load_timestamp)`` for every raw row."""
    return union_all(
        raw[feed].selectExpr(f"'{feed.label}' AS target_table", "load_timestamp")
        for feed in FEEDS
    )


def ingest_freshness(
    loads: DataFrame, as_of: datetime, levels: ServiceLevels = DEFAULT_SERVICE_LEVELS
) -> DataFrame:
    """Count the hour boundaries crossed since each raw table's last load, stalest first.

    A table that has never been loaded is reported as a breach.
    """
    latest_loads = aggregate(loads, ["target_table"], last_loaded="max(load_timestamp)")
    table_names = [(feed.label,) for feed in FEEDS]
    hours_expr = count_period_boundaries(
        "last_loaded", timestamp_literal(as_of), _SECONDS_PER_HOUR
    )
    return (
        literal_table(loads.sparkSession, table_names, "target_table string")
        .join(latest_loads, "target_table", "left")
        .selectExpr(
            "*",
            f"{hours_expr} AS hours_since_load",
            f"if(hours_since_load <= {levels.max_hours_since_load}, 'OK', 'BREACH')"
            " AS freshness_status",
        )
        .orderBy(desc_nulls_first("hours_since_load"))
    )


def find_load_gaps(loads: DataFrame, as_of: datetime) -> DataFrame:
    """Find each range of full days without a load, between a table's first load and ``as_of``.

    The freshness check covers only the current state; this shows past misses of the daily schedule.
    """
    as_of_date = f"date({timestamp_literal(as_of)})"
    load_dates = loads.selectExpr("target_table", "date(load_timestamp) AS day").where(
        f"day < {as_of_date}"
    )
    # Each window partition has only one row per calendar day.
    next_load_expr = (
        f"lead(day, 1, {as_of_date}) OVER (PARTITION BY target_table ORDER BY day)"
    )
    return (
        load_dates.distinct()
        .selectExpr("*", f"{next_load_expr} AS next_load")
        .selectExpr(
            "target_table",
            "day + 1 AS first_missed",
            "next_load - 1 AS last_missed",
            "datediff(next_load, day) - 1L AS missed_days",
        )
        .where("missed_days > 0")
    )


def refreshes(
    statements: DataFrame,
    database: str = DATABASE,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Extract a database's table refreshes from the log, with their lag and an ``is_slow`` flag."""
    in_database = upper("qualified_name").startswith(f"{database.upper()}.")
    return (
        statements.where(in_database)
        .where("refresh_start_time IS NOT NULL")
        .selectExpr(
            f"qualified_name AS {TABLE_NAME_COLUMN}",
            *REFRESH_ORDER,
            "target_lag_sec",
            f"{count_period_boundaries('data_timestamp', 'refresh_end_time')} AS lag_sec",
            f"(lag_sec > {levels.max_lag_factor}BD * target_lag_sec) IS TRUE AS is_slow",
        )
    )


def get_recent_refreshes(
    statements: DataFrame,
    as_of: datetime,
    database: str = DATABASE,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Return the refreshes within the lookback window used by the lag checks."""
    lookback_start = lookback_start_literal(as_of, levels.lag_window_days)
    return refreshes(statements, database, levels).where(
        f"refresh_start_time > {lookback_start}"
    )


def refresh_lag(refresh_history: DataFrame) -> DataFrame:
    """Compute mean and max lag per table and target lag. A single slow refresh is a breach."""
    return aggregate(
        refresh_history,
        [TABLE_NAME_COLUMN, "target_lag_sec"],
        mean_lag_sec="avg(lag_sec)",
        max_lag_sec="max(lag_sec)",
        lag_status="if(bool_or(is_slow), 'BREACH', 'OK')",
    )


def count_consecutive_lag_breaches(refresh_history: DataFrame) -> DataFrame:
    """Count, per table, the slow refreshes that immediately followed another slow refresh."""
    timeline = Timeline.of(refresh_history, TABLE_NAME_COLUMN, REFRESH_ORDER).scan(
        was_slow=lag_value("is_slow")
    )
    return aggregate(
        timeline.rows(),
        [TABLE_NAME_COLUMN],
        consecutive_breaches="count_if(is_slow AND was_slow)",
    )


def find_slow_refresh_streaks(
    refresh_history: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per streak of two or more consecutive slow refreshes of a table."""
    timeline = Timeline.of(refresh_history, TABLE_NAME_COLUMN, REFRESH_ORDER, hot_keys)
    with_streak_id = timeline.scan(spell=running_total("int(NOT is_slow)")).rows()
    streaks = aggregate(
        with_streak_id.where("is_slow"),
        [TABLE_NAME_COLUMN, "spell"],
        first_statement_id=f"min(struct({', '.join(REFRESH_ORDER)})).statement_id",
        first_start="min(refresh_start_time)",
        last_start="max(refresh_start_time)",
        slow_refreshes="count(*)",
        max_lag_sec="max(lag_sec)",
    )
    return streaks.where("slow_refreshes > 1").drop("spell")


def usage_tracking(
    statements: DataFrame,
    as_of: datetime,
    limit: int = 200,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Return up to ``limit`` recent statements that reference a consumer view, newest first."""
    return (
        _filter_recent_statements(statements, as_of, levels)
        .where("query_text ILIKE '%SEMANTIC.VW_%'")
        .selectExpr(
            "statement_id",
            "query_text",
            "user_name",
            "start_time",
            "total_elapsed_time",
        )
        .orderBy(desc("start_time"), desc("statement_id"))
        .limit(limit)
    )


def check_retirement_readiness(
    statements: DataFrame,
    deprecations: Mapping[str, date],
    as_of: datetime,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Check whether each deprecated object is past its notice period and has no recent queries.

    ``deprecations`` maps object names to notice dates. Names are matched as LIKE patterns, so an
    underscore matches any character and the check errs towards reporting an object as in use.
    """
    if not deprecations:
        raise ValueError("no deprecated object to decide on")
    object_structs = [
        struct(
            lit(name).alias("object_name"),
            expr(f"{(as_of.date() - notice_date).days}L AS notice_days"),
            count_if(col("query_text").ilike(f"%{name}%")).alias("recent_queries"),
        )
        for name, notice_date in deprecations.items()
    ]
    can_retire = f"notice_days >= {levels.notice_days} AND recent_queries = 0"
    return (
        _filter_recent_statements(statements, as_of, levels)
        .agg(array(*object_structs).alias("lines"))
        .selectExpr("inline(lines)")
        .selectExpr("*", f"{can_retire} AS can_retire")
    )


def find_gold_direct_access(
    statements: DataFrame,
    as_of: datetime,
    permitted_users: tuple[str, ...] = ("svc_analyst",),
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Report recent direct access to Gold objects by user; only the views are supported."""
    is_permitted = col("user_name").isin(*permitted_users).eqNullSafe(True)
    references = _extract_object_references(
        _filter_recent_statements(statements, as_of, levels).where(~is_permitted),
        "GOLD",
    )
    return aggregate(
        references,
        ["user_name", "object_name"],
        statements="count(*)",
        last_used="max(start_time)",
    )


def summarize_view_usage(
    statements: DataFrame,
    published_views: Iterable[str],
    as_of: datetime,
    levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Count recent statements and users per view, for impact analysis and finding unused views.

    Returns a row for each of ``published_views`` and for any other name that consumers queried.
    """
    references = _extract_object_references(
        _filter_recent_statements(statements, as_of, levels), "SEMANTIC"
    )
    published_rows = [(name.upper(), True) for name in published_views]
    published_df = literal_table(
        references.sparkSession, published_rows, "object_name string, offered boolean"
    )
    return aggregate(
        union_all([references, published_df]),
        ["lower(object_name) AS view_name"],
        is_published="count(offered) > 0",
        statements="count(start_time)",
        users="count(DISTINCT user_name)",
        last_used="max(start_time)",
    )


def _extract_object_references(statements: DataFrame, layer: str) -> DataFrame:
    """Return one row per consumer statement and distinct ``layer`` object that it references."""
    # Capture the name in a lookahead, since it may also be the layer prefix of the next match.
    names_expr = rf"regexp_extract_all(query_text, r'(?i)(?<!\w){layer}\.(?=(\w+))', 1)"
    return statements.where("qualified_name IS NULL").selectExpr(
        "user_name",
        "start_time",
        f"explode(array_distinct(transform({names_expr}, name -> upper(name)))) AS object_name",
    )


def _filter_recent_statements(
    statements: DataFrame, as_of: datetime, levels: ServiceLevels
) -> DataFrame:
    return statements.where(
        f"start_time > {lookback_start_literal(as_of, levels.usage_window_days)}"
    )
