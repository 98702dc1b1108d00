"""The star schema: four dimensions and a fact table at checkpoint-row grain."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from reachline.model import members, tables
from reachline.model.checkpoints import UNKNOWN, UNKNOWN_KEY
from reachline.model.feeds import KEY
from reachline.operators.frames import aggregate, literal_table, union_all
from reachline.operators.numbering import number_rows
from reachline.operators.skew import broadcast_or_salted_join, repeat_rows
from reachline.sources.warehouse import Snapshot
from reachline.transforms.funnel import OUTCOME_COLUMNS
from reachline.transforms.outcomes import with_status_flags
from reachline.transforms.silver import HAS_KEY

PROFILE_ATTRIBUTES = (
    "npi",
    "specialty",
    "hcp_tier",
    "license_state",
    "institution_name",
    "business_unit_id",
    "brand_id",
)
SUBSCRIBER_COLUMNS = (KEY, *PROFILE_ATTRIBUTES, "subscriber_status")
BU_BRAND_COLUMNS = ["business_unit_id", "brand_id"]
IS_KNOWN = f"subscriber_sk != {UNKNOWN_KEY}"


@dataclass(frozen=True)
class Labels:
    """The checkpoint and reason dimensions, each with one row per member defined in code."""

    checkpoints: DataFrame
    reasons: DataFrame

    @classmethod
    def seeded(cls, spark: SparkSession) -> "Labels":
        """Build both dimensions from their seed data, without reading the warehouse."""
        return cls(
            build_seed_dimension(spark, members.CHECKPOINTS),
            build_seed_dimension(spark, members.REASONS),
        )

    @classmethod
    def stored(cls, snapshot: Snapshot) -> "Labels":
        return cls(
            snapshot.read(tables.DIM_CHECKPOINT), snapshot.read(tables.DIM_REASON)
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Broadcast join both dimensions to checkpoint rows or counts."""
        with_checkpoint = rows.join(broadcast(self.checkpoints), "checkpoint_key")
        return with_checkpoint.join(broadcast(self.reasons), "reason_key", "left")


@dataclass(frozen=True)
class Star:
    """A published version of the fact table and its dimensions.

    ``fact`` has one row per checkpoint row. ``counts`` collapses identical fact rows into one with a
    ``row_count`` and the subscriber key, so it scales with audience size rather than event volume.
    """

    fact: DataFrame
    counts: DataFrame
    subscribers: DataFrame
    bu_brands: DataFrame
    labels: Labels

    @classmethod
    def stored(cls, snapshot: Snapshot) -> "Star":
        """Read the star schema published by the last batch refresh."""
        table_names = (
            tables.FACT,
            tables.FACT_COUNTS,
            tables.DIM_SUBSCRIBER,
            tables.DIM_BU_BRAND,
        )
        return cls(*map(snapshot.read, table_names), Labels.stored(snapshot))

    def counts_by_subscriber(self) -> DataFrame:
        """Join counts to subscriber attributes: one row per subscriber and outcome at any event volume."""
        return self.counts.drop(KEY).join(self.subscribers, "subscriber_sk")


def build_seed_dimension(spark: SparkSession, seed: members.DimensionSeed) -> DataFrame:
    """Build a small dimension from its seed members."""
    return literal_table(spark, seed.members, seed.schema)


def dim_subscriber(current: DataFrame) -> DataFrame:
    """Assign current subscribers surrogate keys from 1 in key order, and add the unknown member.

    Rows with a null key come last, sorted by their attributes, so the result is independent of
    input order.
    """
    attributes = current.selectExpr(*SUBSCRIBER_COLUMNS)
    return with_unknown_member(
        number_rows(attributes, SUBSCRIBER_COLUMNS, "subscriber_sk")
    )


def with_unknown_member(subscribers: DataFrame) -> DataFrame:
    """Add the unknown member, which all null or unmatched keys resolve to."""
    placeholder_columns = (KEY, *BU_BRAND_COLUMNS, "subscriber_status")
    schema = ", ".join(
        ["subscriber_sk bigint", *(f"{name} string" for name in placeholder_columns)]
    )
    unknown_member = [(UNKNOWN_KEY, *[UNKNOWN] * len(placeholder_columns))]
    return union_all(
        [subscribers, literal_table(subscribers.sparkSession, unknown_member, schema)]
    )


def resolve_dimension_keys(
    counts: DataFrame, subscribers: DataFrame, bu_brands: DataFrame
) -> DataFrame:
    """Look up surrogate keys for checkpoint counts. Unmatched rows map to the unknown member."""
    joined = counts.join(
        _get_subscriber_dimension_keys(subscribers, bu_brands), KEY, "left"
    )
    key_exprs = [
        f"if(subscriber_sk IS NULL, '{UNKNOWN}', {KEY}) AS {KEY}",
        f"coalesce(subscriber_sk, {UNKNOWN_KEY}) AS subscriber_sk",
        f"coalesce(bu_brand_key, {UNKNOWN_KEY}) AS bu_brand_key",
    ]
    return aggregate(joined, [*key_exprs, *OUTCOME_COLUMNS], row_count="sum(row_count)")


def fact(fact_counts: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Expand fact counts into individual rows with status flags, forming a factless fact table."""
    return with_status_flags(repeat_rows(fact_counts.drop(KEY), order_by))


def refresh_brand_keys(
    fact_counts: DataFrame, subscribers: DataFrame, bu_brands: DataFrame
) -> DataFrame:
    """Re-resolve the brand key of each known subscriber in the fact counts."""
    known_counts = fact_counts.where(IS_KNOWN).drop("subscriber_sk", "bu_brand_key")
    return resolve_dimension_keys(known_counts, subscribers, bu_brands).union(
        fact_counts.where(f"NOT {IS_KNOWN}")
    )


def find_new_bu_brands(profiles: DataFrame, bu_brands: DataFrame) -> DataFrame:
    """Return inferred members, with null names, for non-null BU/brand pairs missing from the dimension."""
    new_pairs = (
        profiles.select(BU_BRAND_COLUMNS)
        .dropna()
        .distinct()
        .join(bu_brands, BU_BRAND_COLUMNS, "left_anti")
    )
    next_key = get_next_surrogate_key(bu_brands, "bu_brand_key")
    return number_rows(
        new_pairs, BU_BRAND_COLUMNS, "bu_brand_key", next_key
    ).selectExpr(
        "bu_brand_key",
        "business_unit_id",
        "CAST(NULL AS string) AS bu_name",
        "brand_id",
        "CAST(NULL AS string) AS brand_name",
    )


def get_next_surrogate_key(dimension: DataFrame, key_column: str) -> int:
    """Return the next available surrogate key."""
    return dimension.selectExpr(f"greatest(max({key_column}), 0) + 1").first()[0]


def _get_subscriber_dimension_keys(
    subscribers: DataFrame, bu_brands: DataFrame
) -> DataFrame:
    known_subscribers = subscribers.where(f"{IS_KNOWN} AND {HAS_KEY}")
    joined = broadcast_or_salted_join(
        known_subscribers, bu_brands, BU_BRAND_COLUMNS, "left"
    )
    return joined.selectExpr(KEY, "subscriber_sk", "bu_brand_key")
