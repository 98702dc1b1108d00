"""Each HCP's path through the funnel, stage by stage, with readable reasons and owners."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reachline.model.checkpoints import UNKNOWN
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate
from reachline.operators.skew import repeat_rows
from reachline.sources.raw import RawTables
from reachline.transforms.funnel import OUTCOME_COLUMNS, Funnel
from reachline.transforms.silver import HAS_KEY
from reachline.transforms.star import Labels, Star

_DETAIL_COLUMNS = (
    "step_sequence",
    "checkpoint_name",
    "event_status",
    "reason_description",
    "responsible_party",
)


def build_lineage_from_star(star: Star) -> DataFrame:
    """Return all fact rows, labeled and ordered by key and step. Key filters are pushed down."""
    return _sort_and_label(
        star.counts.select(KEY, *OUTCOME_COLUMNS, "row_count"), star.labels
    )


def look_up_in_star(star: Star, key: str) -> DataFrame:
    """Return one HCP's lineage from the star schema."""
    return build_lineage_from_star(star).where(col(KEY) == key.strip())


def from_raw(raw: RawTables, labels: Labels) -> DataFrame:
    """Build the same rows as ``build_lineage_from_star`` directly from the raw tables."""
    known_keys = (
        raw.profiles.where(HAS_KEY)
        .select(KEY)
        .distinct()
        .selectExpr(KEY, f"{KEY} AS shown")
    )
    resolved_counts = Funnel.from_raw(raw).counts().join(known_keys, KEY, "left")
    group_exprs = [f"coalesce(shown, '{UNKNOWN}') AS {KEY}", *OUTCOME_COLUMNS]
    return _sort_and_label(
        aggregate(resolved_counts, group_exprs, row_count="sum(row_count)"), labels
    )


def look_up_in_raw(raw: RawTables, labels: Labels, key: str) -> DataFrame:
    """Return one HCP's lineage from the raw tables. ``key`` is a literal, never parsed as SQL."""
    key_filter = col(KEY) == key.strip()
    if key.strip() == UNKNOWN:
        return from_raw(raw, labels).where(key_filter)
    return from_raw(RawTables(lambda feed: raw[feed].where(key_filter)), labels).where(
        key_filter
    )


def _sort_and_label(counts: DataFrame, labels: Labels) -> DataFrame:
    """Expand and sort counts by key, then join labels; checkpoint key order matches step order."""
    sorted_rows = repeat_rows(counts, order_by=[KEY, "checkpoint_key"])
    return labels.attach(sorted_rows).select(KEY, *_DETAIL_COLUMNS)
