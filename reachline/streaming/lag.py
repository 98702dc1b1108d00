"""Streaming alerts for tables with consecutive slow refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachline.model import tables
from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.operators.frames import aggregate
from reachline.operators.skew import HotKeys, salted_join
from reachline.reports import operations
from reachline.reports.operations import DATABASE, TABLE_NAME_COLUMN
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.streaming.logs import (
    DAY_COLUMN,
    append_day_partitions,
    collect_event_days,
    read_day_partitions,
    list_day_partitions,
)
from reachline.streaming.sink import start_stream

_REFRESH_STATE_TABLE = "state.refreshes"


def start_lag_alerts(
    warehouse: Warehouse,
    statements: DataFrame,
    trigger_interval: str | None = None,
    database: str = DATABASE,
    service_levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> StreamingQuery:
    """Maintain one alert per streak of slow refreshes. Late data can add, extend or split one."""
    refreshes = operations.refreshes(statements, database, service_levels)
    return start_stream(
        refreshes, warehouse, tables.LAG_ALERTS, _update_alerts, trigger_interval
    )


def _update_alerts(changes: Transaction, batch: DataFrame) -> None:
    """Recompute each table's streaks from the last healthy refresh before its earliest new row."""
    new_refreshes = materialize(
        batch.selectExpr("*", f"date(refresh_start_time) AS {DAY_COLUMN}")
    )
    affected_tables = aggregate(
        new_refreshes, [TABLE_NAME_COLUMN], first_new="min(refresh_start_time)"
    )
    days = list_day_partitions(changes, _REFRESH_STATE_TABLE)
    first_day = min(collect_event_days(new_refreshes), default=None)
    start_index = sum(first_day is None or day < first_day for day in days)

    # The last healthy refresh is usually hours old, so widen the lookback only if it is not found.
    step = 1
    while True:
        start_index = max(start_index - step, 0)
        step = 4 * step
        history = new_refreshes.union(
            read_day_partitions(
                changes,
                _REFRESH_STATE_TABLE,
                set(days[start_index:]),
                new_refreshes.schema,
            )
        )
        hot_keys = HotKeys.of(history, [TABLE_NAME_COLUMN])
        cutoffs = materialize(
            _get_last_healthy_refresh(
                salted_join(history, affected_tables, [TABLE_NAME_COLUMN], hot=hot_keys)
            )
        )
        if not start_index or cutoffs.where("settled_id IS NULL").isEmpty():
            break
    append_day_partitions(changes, _REFRESH_STATE_TABLE, new_refreshes)

    def at_or_before_cutoff(time_column: str, id_column: str) -> str:
        return f"settled_id IS NOT NULL AND ({time_column}, {id_column}) <= (settled_until, settled_id)"

    refreshes_after_cutoff = salted_join(
        history, cutoffs, [TABLE_NAME_COLUMN], hot=hot_keys
    ).where(f"NOT ({at_or_before_cutoff(*operations.REFRESH_ORDER)})")
    streaks = operations.find_slow_refresh_streaks(refreshes_after_cutoff, hot_keys)
    existing_alerts = changes.read(tables.LAG_ALERTS, streaks.schema)
    unchanged_alerts = salted_join(
        existing_alerts, cutoffs, [TABLE_NAME_COLUMN], "left", hot_keys
    ).where(
        f"is_touched IS NULL OR {at_or_before_cutoff('first_start', 'first_statement_id')}"
    )
    changes.replace(
        tables.LAG_ALERTS, streaks.union(unchanged_alerts.select(streaks.columns))
    )


def _get_last_healthy_refresh(history: DataFrame) -> DataFrame:
    filter_clause = "FILTER (WHERE NOT is_slow AND refresh_start_time < first_new)"
    return aggregate(
        history,
        [TABLE_NAME_COLUMN, "true AS is_touched"],
        settled_until=f"max(refresh_start_time) {filter_clause}",
        settled_id=f"max_by(statement_id, struct(refresh_start_time, statement_id)) {filter_clause}",
    )
