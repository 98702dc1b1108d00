"""Streaming jobs that maintain the current state of each subscriber key.

Both jobs are streaming aggregations. Spark partially aggregates before the shuffle, keeps one state
row per key, and emits only the keys updated by each micro-batch. The updates are appended to a
changelog, which should be read through ``Catalog``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachline.model import tables
from reachline.model.checkpoints import Checkpoint
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate
from reachline.sources.warehouse import Warehouse
from reachline.streaming.logs import log_changes
from reachline.streaming.sink import start_stream
from reachline.transforms.outcomes import IS_ELIGIBLE, with_eligibility
from reachline.transforms.silver import HAS_KEY, get_latest_profiles


def start_contact_outcome(
    warehouse: Warehouse,
    sends: DataFrame,
    bounces: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each key's contact outcome. Any bounce, however late, zeroes its reached count."""
    events = sends.selectExpr(KEY, "event_date", "false AS is_bounce").union(
        bounces.selectExpr(KEY, "event_date", "true AS is_bounce")
    )
    outcomes = aggregate(
        events.where(HAS_KEY),
        [KEY],
        sends="count_if(NOT is_bounce)",
        failed_rows="count_if(is_bounce)",
        last_event_at="max(event_date)",
    ).selectExpr(
        KEY,
        "sends",
        "failed_rows",
        "if(failed_rows > 0, 0, sends) AS reached_rows",
        "if(failed_rows > 0, 'FAILED', 'REACHED') AS outcome",
        "last_event_at",
    )
    return _start_upsert_stream(
        outcomes, warehouse, tables.CONTACT_OUTCOME, trigger_interval
    )


def start_eligibility(
    warehouse: Warehouse,
    profiles: DataFrame,
    trigger_interval: str | None = None,
    rules: EligibilityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the eligibility result of each key's latest profile. Older rows have no effect."""
    eligibility = with_eligibility(get_latest_profiles(profiles), rules).selectExpr(
        KEY,
        f"least(cleared + 1, {Checkpoint.TIER}) AS checkpoint_key",
        "exclusion_reason AS reason_key",
        f"if({IS_ELIGIBLE}, 'PASSED', 'EXCLUDED') AS event_status",
        "load_timestamp AS profile_loaded_at",
    )
    return _start_upsert_stream(
        eligibility, warehouse, tables.ELIGIBILITY, trigger_interval
    )


def _start_upsert_stream(
    df: DataFrame, warehouse: Warehouse, table: str, trigger_interval: str | None
) -> StreamingQuery:
    upsert_batch = partial(log_changes, table=table, key=[KEY])
    return start_stream(
        df, warehouse, table, upsert_batch, trigger_interval, output_mode="update"
    )
