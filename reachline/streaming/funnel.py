"""Incrementally maintain the star schema from all streaming feeds.

A key's checkpoint rows are derived from its current profile and a few counts, maintained by a
streaming aggregation. Each micro-batch upserts only the changed keys, storing their dimension
attributes and fact counts in one row. Outcomes that the batch invalidates, such as sends retracted
by a first bounce, are omitted from the new row.

Surrogate keys are assigned sequentially in subscriber key order, so one new subscriber can shift
them all. They are therefore assigned on read instead of stored, which keeps the dimension and fact
identical to the output of a batch refresh.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reachline.jobs import dimensions
from reachline.model import tables
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.actions import map_concurrently
from reachline.operators.frames import aggregate, union_all
from reachline.operators.skew import repeat_rows
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Snapshot, Transaction, Warehouse
from reachline.streaming.logs import read_current_rows, log_changes
from reachline.streaming.sink import start_stream
from reachline.transforms import outcomes, silver, star
from reachline.transforms.funnel import compute_journey_counts
from reachline.transforms.outcomes import EVENT_COUNT_FEEDS
from reachline.transforms.silver import (
    CONTACT_ORDER_COLUMNS,
    HAS_KEY,
    IS_NULL_KEY,
    PROFILE_ORDER_COLUMNS,
)

# In addition to each key's main state row, "part" identifies one row per journey status (which is
# free text) and one per distinct null-key profile.
_STATE_KEY_COLUMNS = [KEY, "part"]


def start_funnel_refresh(
    warehouse: Warehouse,
    raw: RawTables,
    trigger_interval: str | None = None,
    rules: EligibilityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Commit the subscriber dimension and fact data atomically after each micro-batch."""
    if tables.FACT in warehouse.snapshot():
        raise ValueError(
            f"{tables.FACT} is kept by a batch job; give the stream its own warehouse"
        )

    def upsert_batch(changes: Transaction, batch: DataFrame) -> None:
        unseeded = [
            table for table in dimensions.DIMENSION_SEEDS if table not in changes
        ]
        map_concurrently(
            changes.spark, lambda table: dimensions.seed(changes, table), unseeded
        )
        log_changes(changes, batch, tables.LIVE_FUNNEL, _STATE_KEY_COLUMNS)

    funnel_state = _apply_eligibility_rules(_aggregate_key_counts(raw, rules), rules)
    return start_stream(
        funnel_state,
        warehouse,
        tables.LIVE_FUNNEL,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )


def read_live_star(snapshot: Snapshot) -> star.Star:
    """Build the star schema from the stream's committed state in ``snapshot``."""
    funnel_state = materialize(read_current_rows(snapshot, tables.LIVE_FUNNEL))
    members = funnel_state.selectExpr(*star.SUBSCRIBER_COLUMNS, "members AS row_count")
    subscribers = star.dim_subscriber(repeat_rows(members))

    entries = funnel_state.where("entries > 0").select(KEY, "journey_status", "entries")
    audience = funnel_state.where("members > 0").select(
        KEY, "cleared", "lists", "held_rows"
    )
    counts = funnel_state.selectExpr(KEY, "inline(outcomes)").union(
        compute_journey_counts(audience, entries)
    )
    bu_brands = snapshot.read(tables.DIM_BU_BRAND)
    resolved = star.resolve_dimension_keys(
        counts.where("row_count > 0"), subscribers, bu_brands
    )
    labels = star.Labels.stored(snapshot)
    return star.Star(star.fact(resolved), resolved, subscribers, bu_brands, labels)


def _aggregate_key_counts(raw: RawTables, rules: EligibilityRules) -> DataFrame:
    memberships = raw.memberships.withColumn("is_held", outcomes.is_held(rules))
    profile_expr = f"struct({', '.join(PROFILE_ORDER_COLUMNS)})"
    feed_rows = union_all(
        [
            raw.profiles.selectExpr(
                KEY,
                f"{profile_expr} AS profile",
                f"if({IS_NULL_KEY}, sha2(to_json({profile_expr}), 256), NULL) AS part",
            ),
            raw.contacts.where(HAS_KEY).selectExpr(
                KEY, f"struct({', '.join(CONTACT_ORDER_COLUMNS)}) AS contact"
            ),
            raw.journeys.selectExpr(
                KEY,
                "journey_status",
                "to_json(array(journey_status)) AS part",
                "1 AS entries",
            ),
            memberships.selectExpr(KEY, "is_held", "1 AS lists"),
            *(
                raw[feed].selectExpr(KEY, f"1 AS {name}")
                for name, feed in EVENT_COUNT_FEEDS.items()
            ),
        ]
    )
    return aggregate(
        feed_rows,
        _STATE_KEY_COLUMNS,
        members=f"if({HAS_KEY}, least(count(profile), 1), count(profile))",
        latest="max(profile)",
        subscriber_status="max(contact).subscriber_status",
        journey_status="max(journey_status)",
        held_rows="count_if(is_held)",
        **{name: f"count({name})" for name in ("entries", "lists", *EVENT_COUNT_FEEDS)},
    )


def _apply_eligibility_rules(
    key_counts: DataFrame, rules: EligibilityRules
) -> DataFrame:
    extra_columns = [name for name in key_counts.columns if name not in (KEY, "latest")]
    profiles = silver.conform_profiles(
        key_counts.selectExpr(KEY, "latest.*", *extra_columns), *extra_columns
    )

    def scale_by_members(outcome: outcomes.Outcome) -> outcomes.Outcome:
        condition = "true" if outcome in outcomes.NULL_KEY_OUTCOMES else HAS_KEY
        return replace(
            outcome, rows=f"if({condition}, members, 0) * bigint({outcome.rows})"
        )

    all_outcomes = [
        *map(scale_by_members, outcomes.AUDIENCE_OUTCOMES),
        *outcomes.DELIVERY_OUTCOMES,
        *outcomes.ENGAGEMENT,
    ]
    return outcomes.with_eligibility(profiles, rules).selectExpr(
        *_STATE_KEY_COLUMNS,
        *star.PROFILE_ATTRIBUTES,
        silver.STATUS_EXPR,
        *("members", "cleared", "lists", "held_rows", "journey_status", "entries"),
        f"filter({outcomes.outcomes_array_expr(all_outcomes)}, outcome -> outcome.row_count > 0) AS outcomes",
    )
