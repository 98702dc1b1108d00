"""The daily batch pipeline, from landed files to the consumer views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.governance.policies import DEFAULT_POLICIES, has_policies
from reachline.jobs.bronze import load_landing
from reachline.jobs.gold import refresh_gold
from reachline.jobs.silver import refresh_silver
from reachline.model import tables
from reachline.model.rules import DEFAULT_RULES, EligibilityRules
from reachline.operators.frames import aggregate, union_all
from reachline.reports.views import publish_views
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Snapshot, Warehouse
from reachline.transforms.funnel import Funnel
from reachline.transforms.star import Star

# Tables that a refresh may fully rewrite, superseding the previous copy.
REWRITTEN_TABLES = (
    tables.SUBSCRIBER,
    tables.CURRENT_SUBSCRIBER,
    tables.OUTREACH_EVENT,
    tables.KEY_PROBLEMS,
    tables.DIM_SUBSCRIBER,
    tables.FACT,
    tables.FACT_COUNTS,
)


def load_and_refresh(
    warehouse: Warehouse,
    landing_folder: str,
    as_of: datetime,
    arrivals: DataFrame | None = None,
    rules: EligibilityRules = DEFAULT_RULES,
) -> None:
    """Load new files, then refresh Silver and Gold.

    Each layer is committed as it completes, so rerunning the same call resumes an interrupted run.
    """
    load_landing(warehouse, landing_folder, as_of, arrivals=arrivals)
    refresh(warehouse, rules)


def refresh(warehouse: Warehouse, rules: EligibilityRules = DEFAULT_RULES) -> None:
    """Refresh Silver, then Gold. Attach the default access policies if the warehouse has none."""
    refresh_silver(warehouse)
    with warehouse.transaction() as txn:
        if not has_policies(txn):
            DEFAULT_POLICIES.attach(txn)
    refresh_gold(warehouse, rules)


def run_pipeline(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    as_of: datetime,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Run the full pipeline, register the views in the session and return the funnel report."""
    warehouse = Warehouse(spark, output_folder)
    load_and_refresh(warehouse, landing_folder, as_of, arrivals)
    publish_views(Star.stored(warehouse.snapshot()))
    return spark.table("vw_hcp_funnel")


def diff_funnel_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare row counts per checkpoint and status between two warehouse snapshots."""
    group_keys = ["checkpoint_key", "event_status"]
    combined_df = union_all(
        [
            _get_funnel_counts(before).selectExpr(
                *group_keys, "row_count AS old_rows", "0L AS new_rows"
            ),
            _get_funnel_counts(after).selectExpr(
                *group_keys, "0L AS old_rows", "row_count AS new_rows"
            ),
        ]
    )
    totals_df = aggregate(
        combined_df, group_keys, rows_before="sum(old_rows)", rows_after="sum(new_rows)"
    )
    return totals_df.selectExpr("*", "rows_after - rows_before AS row_change")


def _get_funnel_counts(snapshot: Snapshot) -> DataFrame:
    if tables.FACT in snapshot:
        return Star.stored(snapshot).counts
    return Funnel.from_raw(RawTables.stored(snapshot)).counts()
