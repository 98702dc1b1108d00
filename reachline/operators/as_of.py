"""As-of (point-in-time) join: match each row to the version of its key valid at its timestamp."""

from pyspark.sql import DataFrame

from reachline.operators.frames import union_all
from reachline.operators.skew import HotKeys, salted_join
from reachline.operators.timeline import Timeline, forward_fill

# Up to this many versions per key, a range join is cheaper than sorting the rows.
_MAX_RANGE_JOIN_VERSIONS = 24


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, time: str, hot: HotKeys
) -> DataFrame:
    """Add to each row the ``version`` with the latest ``valid_from`` at or before its ``time``.

    ``versions`` must be unique on ``key`` and ``valid_from``. Rows that have a null key or time, or
    that predate their key's first version, get null. ``hot`` covers the keys of both DataFrames.

    Uses a range join on validity intervals if every key has few versions. Otherwise both sides are
    unioned and forward-filled, so the cost scales with the sum of their sizes, not the product.
    """
    keys_over_limit = (
        versions.groupBy(key).count().where(f"count > {_MAX_RANGE_JOIN_VERSIONS}")
    )
    join_func = (
        _join_by_validity_range if keys_over_limit.isEmpty() else _join_by_timeline
    )
    return join_func(rows, versions, key, time, hot)


def _join_by_validity_range(
    rows: DataFrame, versions: DataFrame, key: str, time: str, hot: HotKeys
) -> DataFrame:
    valid_to = (
        f"lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to"
    )
    range_condition = (
        f"{time} >= valid_from AND ({time} < valid_to OR valid_to IS NULL)"
    )
    joined = salted_join(
        rows, versions.selectExpr("*", valid_to), [key], "left", hot, range_condition
    )
    return joined.drop("valid_from", "valid_to")


def _join_by_timeline(
    rows: DataFrame, versions: DataFrame, key: str, time: str, hot: HotKeys
) -> DataFrame:
    version_events = versions.selectExpr(
        key, f"valid_from AS {time}", "false AS _is_row", "version AS _new"
    )
    events = union_all([rows.selectExpr("*", "true AS _is_row"), version_events])
    timeline = Timeline.of(events, key, [time, "_is_row"], hot).scan(
        version=forward_fill("_new")
    )
    return timeline.rows().where("_is_row").drop("_is_row", "_new")
