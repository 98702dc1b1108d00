"""Maintain stored dimension tables while keeping published surrogate keys stable."""

from pyspark.sql import DataFrame

from reachline.model import members, tables
from reachline.model.feeds import KEY
from reachline.operators.numbering import number_rows
from reachline.sources.warehouse import Transaction, Warehouse
from reachline.transforms import silver, star

DIMENSION_SEEDS = {
    tables.DIM_CHECKPOINT: members.CHECKPOINTS,
    tables.DIM_REASON: members.REASONS,
    tables.DIM_BU_BRAND: members.BU_BRANDS,
}


def insert_missing_rows(
    changes: Transaction, table: str, df: DataFrame, key: str
) -> None:
    """Append the rows whose ``key`` is not yet in the table. Existing rows are not updated."""
    if table in changes:
        df = df.join(changes.read(table), key, "left_anti").select(df.columns)
        if df.isEmpty():
            return
    changes.append(table, df)


def seed(changes: Transaction, table: str) -> None:
    """Insert any missing seed members into one of the three small dimensions."""
    seed_df = star.build_seed_dimension(changes.spark, DIMENSION_SEEDS[table]).coalesce(
        1
    )
    insert_missing_rows(changes, table, seed_df, DIMENSION_SEEDS[table].key)


def add_bu_brands(changes: Transaction, profiles: DataFrame) -> bool:
    """Add a member for each new (business unit, brand) pair and return whether any were added."""
    seed(changes, tables.DIM_BU_BRAND)
    new_members = star.find_new_bu_brands(profiles, changes.read(tables.DIM_BU_BRAND))
    if has_new_members := not new_members.isEmpty():
        changes.append(tables.DIM_BU_BRAND, new_members)
    return has_new_members


def onboard_bu_brands(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Add new members to the dimension only; the fact table picks them up on its next refresh."""
    with warehouse.transaction() as changes:
        add_bu_brands(changes, profiles)


def merge_subscribers(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert raw profiles into the subscriber dimension that has stable surrogate keys.

    Existing subscribers keep their surrogate key and take the incoming attributes unless those are
    older than the stored ones. New subscribers get the next surrogate keys. ``merge_action``
    records the outcome of this merge for each row.
    """
    merge_columns = (*star.PROFILE_ATTRIBUTES, "load_timestamp")
    source_df = silver.get_latest_profiles(profiles).selectExpr(KEY, *merge_columns)

    def build_inserts(df: DataFrame, start_sk: int) -> DataFrame:
        numbered_df = number_rows(df, [KEY], "subscriber_sk", start_sk)
        return numbered_df.selectExpr("*", "'INSERTED' AS merge_action")

    with warehouse.transaction() as changes:
        if tables.STABLE_SUBSCRIBER not in changes:
            changes.replace(tables.STABLE_SUBSCRIBER, build_inserts(source_df, 1))
            return
        target_df = changes.read(tables.STABLE_SUBSCRIBER)
        is_newer = "new.load_timestamp >= load_timestamp"
        has_changed = " OR ".join(
            f"new.{c} IS DISTINCT FROM {c}" for c in star.PROFILE_ATTRIBUTES
        )
        merged_df = target_df.join(
            source_df.selectExpr(KEY, "struct(*) AS new"), KEY, "left"
        ).selectExpr(
            "subscriber_sk",
            KEY,
            *(
                f"if({is_newer}, new.{column}, {column}) AS {column}"
                for column in merge_columns
            ),
            f"if({is_newer} AND ({has_changed}), 'UPDATED', 'UNCHANGED') AS merge_action",
        )
        new_df = source_df.join(target_df, KEY, "left_anti")
        next_sk = star.get_next_surrogate_key(target_df, "subscriber_sk")
        changes.replace(
            tables.STABLE_SUBSCRIBER,
            merged_df.unionByName(build_inserts(new_df, next_sk)),
        )
