"""Run each refresh job against a scratch warehouse and query the resulting tables and views."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reachline.jobs import gold
from reachline.jobs.silver import rebuild_silver
from reachline.model import tables
from reachline.plans.defaults import AS_OF
from reachline.plans.funnel import funnel_reconciliation
from reachline.reports import dashboard, quality, questions, views
from reachline.sources.raw import RawTables
from reachline.sources.scratch import materialize
from reachline.sources.warehouse import Warehouse
from reachline.transforms.silver import APPEND_ONLY_TABLES
from reachline.transforms.star import Star

VIEW_OVERVIEW = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count,"
    f" sum(bigint({measure or 'NULL'})) AS measure_sum FROM {view}"
    for view, measure in views.VIEW_MEASURES.items()
)

COMMON_QUESTIONS = (
    "How many HCPs were reached?",
    "How many HCPs are at each stage?",
    "Why do we lose HCPs?",
    "Which team owns the most losses?",
    "Where do people drop out?",
    "How many HCPs opened an e-mail, by specialty?",
    "How many bounces were there in each business unit?",
    "How many people unsubscribed?",
)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the Silver layer and return summary statistics for the six stored tables."""
    warehouse = Warehouse.scratch(spark)
    rebuild_silver(warehouse, RawTables.in_folder(spark, folder))
    snapshot = warehouse.snapshot()
    names = (tables.SUBSCRIBER, *APPEND_ONLY_TABLES, tables.OUTREACH_EVENT)
    return quality.describe_tables(
        {t.removeprefix("silver."): snapshot.read(t) for t in names}
    )


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the star schema, then aggregate the fact table by its dimensions."""
    return quality.describe_star(_build_published_star(spark, folder))


def brand_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Onboard new business units and brands, and compare fact row counts before and after."""
    warehouse = _build_gold_warehouse(spark, folder)
    star_before = Star.stored(warehouse.snapshot())
    gold.roll_out_brands(warehouse, RawTables.in_folder(spark, folder).profiles)
    return quality.compare_brand_counts(star_before, Star.stored(warehouse.snapshot()))


def dashboard_session(
    spark: SparkSession, folder: str, key: str = "HCP00002"
) -> DataFrame:
    """Run the five dashboard queries against the warehouse, each in its view's sort order."""
    return dashboard.build_panels(_build_published_star(spark, folder), key)


def semantic_views_sql(
    spark: SparkSession, folder: str, statement: str = VIEW_OVERVIEW
) -> DataFrame:
    """Publish the nine consumer views and run ``statement``, which by default summarizes each."""
    return views.query_views(_build_published_star(spark, folder), statement)


def natural_language_questions(
    spark: SparkSession, folder: str, question_texts: Sequence[str] = COMMON_QUESTIONS
) -> DataFrame:
    """Answer natural-language questions from the star schema."""
    return questions.answer_questions(
        _build_published_star(spark, folder), question_texts
    )


def reconciliation_snapshot(
    spark: SparkSession,
    folder: str,
    clocks: Sequence[datetime] = (AS_OF - timedelta(days=1), AS_OF),
) -> DataFrame:
    """Write the reconciliation snapshot for each time in ``clocks`` and return the final table."""
    warehouse = Warehouse.scratch(spark)
    reconciliation = materialize(funnel_reconciliation(spark, folder))
    for as_of in clocks:
        gold.snapshot_reconciliation(warehouse, reconciliation, as_of)
    return warehouse.read(tables.RECONCILIATION_SNAPSHOT)


def _build_gold_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Write the star schema, then reopen the warehouse from its path as a later run would."""
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_gold(warehouse, RawTables.in_folder(spark, folder))
    return Warehouse(spark, warehouse.root.uri)


def _build_published_star(spark: SparkSession, folder: str) -> Star:
    return Star.stored(_build_gold_warehouse(spark, folder).snapshot())
