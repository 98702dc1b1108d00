"""Refresh the stored star schema.

Subscriber surrogate keys are reassigned on each refresh, so the fact table is only valid with the
dimension it was built from. Both are published in one transaction.

The fact table is partitioned by checkpoint and sorted by subscriber, and the counts table is sorted
by subscriber key, so queries that filter on a checkpoint or a subscriber skip nearly all files.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from reachline.functions.times import timestamp_literal
from reachline.jobs import dimensions
from reachline.model import tables
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.actions import run_concurrently
from reachline.operators.numbering import SLICE_COLUMN, assign_range_slices
from reachline.operators.skew import get_shuffle_partitions
from reachline.reports.quality import subscriber_key_problems
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.transforms import silver, star
from reachline.transforms.funnel import Funnel

# Holds a digest of the rules and input tables that the star schema was last built from.
_INPUT_DIGEST_PROPERTY = "gold.built_from"
_INPUT_TABLES = (
    tables.CURRENT_SUBSCRIBER,
    tables.SUPPRESSION_STATE,
    tables.JOURNEY_STATUS,
    tables.OUTREACH_ATTEMPT,
    tables.OUTREACH_EVENT,
    *dimensions.DIMENSION_SEEDS,
)


def refresh_gold(warehouse: Warehouse, rules: EligibilityRules = DEFAULT_RULES) -> None:
    """Build the star schema from the warehouse's unmasked Silver tables if any input has changed."""
    with warehouse.transaction() as changes:
        if changes.properties.get(_INPUT_DIGEST_PROPERTY) == _compute_input_digest(
            changes, rules
        ):
            return
        run_concurrently(
            warehouse.spark, *_build_setup_steps(changes, RawTables.stored(changes))
        )
        current_subscribers = changes.read(tables.CURRENT_SUBSCRIBER)
        _write_star_schema(
            changes, current_subscribers, silver.split_by_feed(changes), rules
        )
        changes.properties[_INPUT_DIGEST_PROPERTY] = _compute_input_digest(
            changes, rules
        )


def rebuild_gold(
    warehouse: Warehouse, raw: RawTables, rules: EligibilityRules = DEFAULT_RULES
) -> None:
    """Build the star schema directly from raw tables in any location, without persisting Silver."""
    with warehouse.transaction() as changes:
        current_subscribers, *_ = run_concurrently(
            warehouse.spark,
            partial(materialize, silver.current_subscriber(raw.profiles, raw.contacts)),
            *_build_setup_steps(changes, raw),
        )
        _write_star_schema(changes, current_subscribers, raw, rules)
        changes.properties[_INPUT_DIGEST_PROPERTY] = None


def roll_out_brands(warehouse: Warehouse, profiles: DataFrame | None = None) -> None:
    """Onboard new business units and brands from the profiles, and rekey their fact rows.

    ``profiles`` defaults to the warehouse's raw profiles. Existing members never change, the
    dimension and fact are published atomically, and later refreshes also use the new members.
    """
    with warehouse.transaction() as changes:
        profiles = RawTables.stored(changes).profiles if profiles is None else profiles
        if dimensions.add_bu_brands(changes, profiles) and tables.FACT in changes:
            stored_star = star.Star.stored(changes)
            counts = star.refresh_brand_keys(
                stored_star.counts, stored_star.subscribers, stored_star.bu_brands
            )
            _write_fact(changes, counts)


def snapshot_reconciliation(
    warehouse: Warehouse, reconciliation_df: DataFrame, as_of: datetime
) -> None:
    """Write a timestamped reconciliation snapshot, replacing the previous one."""
    snapshot_df = reconciliation_df.selectExpr(
        "*", f"{timestamp_literal(as_of)} AS computed_timestamp"
    )
    with warehouse.transaction() as changes:
        changes.replace(tables.RECONCILIATION_SNAPSHOT, snapshot_df)
    warehouse.purge([tables.RECONCILIATION_SNAPSHOT])


def _build_setup_steps(changes: Transaction, raw: RawTables) -> list[Callable]:
    # Record duplicate and reserved keys for the data owners; the build itself uses current rows.
    key_problems = subscriber_key_problems(raw.profiles, raw.contacts)
    return [
        partial(changes.replace, tables.KEY_PROBLEMS, key_problems),
        *(
            partial(dimensions.seed, changes, table)
            for table in dimensions.DIMENSION_SEEDS
        ),
    ]


def _compute_input_digest(changes: Transaction, rules: EligibilityRules) -> str:
    return sha256(
        repr([rules, *map(changes.folders, _INPUT_TABLES)]).encode()
    ).hexdigest()


def _write_star_schema(
    changes: Transaction,
    current_subscribers: DataFrame,
    feeds: RawTables,
    rules: EligibilityRules,
) -> None:
    subscribers, counts = run_concurrently(
        changes.spark,
        lambda: changes.replace(
            tables.DIM_SUBSCRIBER, star.dim_subscriber(current_subscribers)
        ),
        lambda: materialize(
            Funnel.from_current(current_subscribers, feeds, rules).counts()
        ),
    )
    _write_fact(
        changes,
        star.resolve_dimension_keys(
            counts, subscribers, changes.read(tables.DIM_BU_BRAND)
        ),
    )


def _write_fact(changes: Transaction, counts: DataFrame) -> None:
    partitioned_counts = assign_range_slices(
        counts, [KEY], get_shuffle_partitions(changes.spark)
    ).drop(SLICE_COLUMN)
    fact_df = star.fact(counts, order_by=["subscriber_sk"])
    fact_df = fact_df.sortWithinPartitions("checkpoint_key", "subscriber_sk")
    run_concurrently(
        changes.spark,
        partial(
            changes.replace,
            tables.FACT_COUNTS,
            partitioned_counts.sortWithinPartitions(KEY),
        ),
        partial(changes.replace, tables.FACT, fact_df, "checkpoint_key"),
    )
