"""Build the dimension and fact tables. Jobs that persist a table use a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.functions.times import timestamp_literal
from reachline.jobs import dimensions
from reachline.model import members, tables
from reachline.model.feeds import KEY
from reachline.operators.numbering import number_rows
from reachline.plans.checkpoints import funnel_in
from reachline.reports.quality import count_member_usage
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Warehouse
from reachline.transforms import silver, star


def dim_checkpoint_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the checkpoint dimension and count the fact rows that reference each member."""
    return _seed_and_count_usage(spark, folder, tables.DIM_CHECKPOINT)


def dim_reason_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the reason dimension and count the fact rows that reference each member."""
    return _seed_and_count_usage(spark, folder, tables.DIM_REASON)


def dim_bu_brand_onboard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the business unit and brand dimension, including every pair found in the profiles."""
    warehouse = Warehouse.scratch(spark)
    dimensions.onboard_bu_brands(warehouse, RawTables.in_folder(spark, folder).profiles)
    return warehouse.read(tables.DIM_BU_BRAND)


def dim_subscriber(spark: SparkSession, folder: str) -> DataFrame:
    """Build the subscriber dimension with dense surrogate keys and an unknown member."""
    raw = RawTables.in_folder(spark, folder)
    return star.dim_subscriber(silver.current_subscriber(raw.profiles, raw.contacts))


def dim_subscriber_stable_merge(
    spark: SparkSession, folder: str, first_run_until: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Write the dimension from earlier loads, then upsert later ones with stable surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    profiles = RawTables.in_folder(spark, folder).profiles
    is_initial_load = f"load_timestamp < {timestamp_literal(first_run_until)}"
    dimensions.merge_subscribers(warehouse, profiles.where(is_initial_load))
    dimensions.merge_subscribers(warehouse, profiles.where(f"NOT {is_initial_load}"))
    return warehouse.read(tables.STABLE_SUBSCRIBER).drop("load_timestamp")


def fact_subscriber_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: every checkpoint row with its dimension keys and status flags."""
    funnel = funnel_in(spark, folder)
    # Null-key profiles are numbered last, so surrogate keys match without the full dimension.
    profile_keys = funnel.profiles.selectExpr(KEY, *star.BU_BRAND_COLUMNS)
    subscribers = number_rows(profile_keys, [KEY], "subscriber_sk")
    bu_brands = star.build_seed_dimension(spark, members.BU_BRANDS)
    return star.fact(
        star.resolve_dimension_keys(funnel.counts(), subscribers, bu_brands)
    )


def _seed_and_count_usage(spark: SparkSession, folder: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as txn:
        dimensions.seed(txn, table)
    counts = funnel_in(spark, folder).totals()
    return count_member_usage(
        warehouse.read(table), counts, dimensions.DIMENSION_SEEDS[table].key
    )
