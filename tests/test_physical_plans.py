"""Tests that physical plans avoid operations that scale poorly on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from reachline.plans import (
    checkpoints,
    funnel,
    governance,
    operations,
    people,
    quality,
    star,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_table_scans(plan: str) -> list[tuple[str, str]]:
    """Return a (table name, scan description) pair for each file scan in the plan."""
    sections = (section for section in plan.split("\n\n") if "Location:" in section)
    return [
        (re.search(r"(\w+)\.parquet\]", section)[1], section) for section in sections
    ]


@pytest.mark.parametrize(
    "query",
    [
        checkpoints.funnel_checkpoints,
        star.dim_subscriber,
        star.fact_subscriber_checkpoint,
        funnel.hcp_lineage,
        funnel.funnel_reconciliation,
        funnel.funnel_by_month,
        people.funnel_by_segment,
        governance.consent_at_send_time,
        governance.governed_subscriber_read,
        quality.source_cross_check_by_run,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    strained, awkward, plan_of, query
):
    plan = plan_of(query(strained, awkward))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|InPandas|InArrow", plan
    )


def test_funnel_scans_sends_once_and_prunes_columns(spark, traced, plan_of):
    scans = get_table_scans(plan_of(funnel.funnel_reconciliation(spark, traced)))
    (sends_scan,) = (scan for table, scan in scans if table == "raw_sent")
    assert "ReadSchema: struct<subscriber_key:string>" in sends_scan
    assert "ReadSchema: struct<>" in dict(scans)["raw_open"]


@pytest.mark.parametrize(
    ("query", "feeds"),
    [
        (funnel.brand_ops_loss, []),
        (funnel.compliance_loss, ["raw_unsubscribe"]),
        (
            funnel.where_and_why_lost,
            ["raw_listsubscribers", "raw_bounce", "raw_unsubscribe"],
        ),
        (funnel.unknown_population, ["raw_listsubscribers", "raw_journey_status"]),
    ],
)
def test_loss_reports_scan_only_required_feeds(spark, traced, plan_of, query, feeds):
    assert set(dict(get_table_scans(plan_of(query(spark, traced))))) == {
        "raw_hcp_subscriber",
        *feeds,
    }


def test_lineage_lookup_pushes_key_predicate_down_to_every_scan(spark, traced, plan_of):
    scans = get_table_scans(plan_of(funnel.lineage_lookup(spark, traced, "H01")))
    assert scans and all("EqualTo(subscriber_key,H01)" in scan for _, scan in scans)


def test_orphan_key_check_does_not_broadcast_keys(spark, traced, plan_of):
    plan_nodes = plan_of(quality.orphan_keys_by_feed(spark, traced)).split("\n\n")
    broadcasts = [
        node for node in plan_nodes if re.match(r"\(\d+\) BroadcastExchange", node)
    ]
    assert [node for node in broadcasts if "total_rows" not in node] == []


def test_rankings_apply_top_n_limit_before_shuffle(spark, traced, plan_of):
    assert "TakeOrderedAndProject" in plan_of(operations.usage_tracking(spark, traced))
    assert "WindowGroupLimit" in plan_of(people.top_loss_institutions(spark, traced))
