"""Check that batch jobs are idempotent and safe to interrupt."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reachline.governance.access import read_table_as_role
from reachline.jobs import bronze, daily, dimensions, gold
from reachline.jobs.anonymize import OldNumbersRemainError, anonymize_unsubscribed
from reachline.jobs.silver import rebuild_silver, refresh_silver
from reachline.model import feeds, tables
from reachline.model.rules import EligibilityRules
from reachline.reports import lineage, views
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Warehouse
from reachline.transforms import star
from tests.compare import assert_same_rows, to_multiset
from tests.datasets import AS_OF, LOAD_TIMESTAMP, write_landing_file, make_profile


@pytest.fixture(scope="module")
def two_days(spark, traced, tmp_path_factory):
    """Return warehouse snapshots from before and after a daily load with H12's first bounce."""
    root = tmp_path_factory.mktemp("two-days")
    landing_dir = root / "landing"
    landing_dir.mkdir()
    warehouse = Warehouse(spark, str(root / "warehouse"))
    bronze.import_raw_tables(warehouse, RawTables.in_folder(spark, traced))
    daily.load_and_refresh(warehouse, str(landing_dir), AS_OF)
    before = warehouse.snapshot()
    write_landing_file(landing_dir, "bounce.csv", "J9,H12,2025-01-01 00:00:00")
    write_landing_file(landing_dir, "sent.csv", "J3,,,,H01,2026-07-01 00:00:00")
    daily.load_and_refresh(warehouse, str(landing_dir), AS_OF)
    return before, warehouse.snapshot()


def test_late_arriving_bounce_retracts_reached_rows(two_days):
    changed_df = daily.diff_funnel_counts(*two_days).where("row_change != 0")
    assert_same_rows(changed_df, [(8, "REACHED", 5, 4, -1), (8, "FAILED", 1, 2, 1)])


def test_daily_refresh_is_incremental_and_matches_full_rebuild(two_days, warehouse):
    before, after = two_days
    attempts_table = tables.OUTREACH_ATTEMPT
    assert after.folders(attempts_table)[:-1] == before.folders(attempts_table)
    assert after.folders(tables.JOURNEY_STATUS) == before.folders(tables.JOURNEY_STATUS)

    assert after.folders(tables.SUBSCRIBER) == before.folders(tables.SUBSCRIBER)
    old_folders, new_folders = (
        set(snapshot.folders(tables.OUTREACH_EVENT)) for snapshot in two_days
    )
    assert {name.rpartition("=")[2] for name in old_folders - new_folders} == {
        "REACHED"
    }

    rebuild_silver(warehouse, RawTables.stored(after))
    gold.rebuild_gold(warehouse, RawTables.stored(after))
    for table in warehouse.snapshot():
        assert_same_rows(after.read(table), warehouse.read(table))


def test_load_audit_includes_imported_rows(two_days):
    audit_df = two_days[1].read(tables.LOAD_AUDIT).where("target_table = 'RAW_SENT'")
    assert_same_rows(audit_df.select("rows_loaded"), [(7,), (8,)])


def test_policies_persist_after_refresh_and_mask_only_on_read(two_days):
    _, after = two_days
    assert read_table_as_role(after, tables.SUBSCRIBER, "BRAND_OPS_ADMIN").count() == 11
    is_first_subscriber = "subscriber_sk = 1"
    assert (
        after.read(tables.DIM_SUBSCRIBER).where(is_first_subscriber).first().npi
        == "9000000001"
    )
    masked_df = read_table_as_role(after, tables.DIM_SUBSCRIBER, "DATA_ANALYST")
    assert masked_df.where(is_first_subscriber).first().npi == "XXXXXXXXXX0001"


def test_views_resolve_qualified_and_mixed_case_names_and_keep_sort_order(two_days):
    star_schema = star.Star.stored(two_days[1])
    assert_same_rows(star.fact(star_schema.counts), star_schema.fact)
    expected = lineage.look_up_in_star(star_schema, " H01 ").collect()
    assert len(expected) == 12
    with views.published_views(star_schema) as sql:
        for schema_prefix in ("", "SEMANTIC.", "outreach.`Semantic`."):
            lookup_query = f"SELECT * FROM {schema_prefix}VW_HCP_lineage WHERE subscriber_key = :key"
            rows = sql(lookup_query, {"key": "H01"}).collect()
            assert_same_rows(rows, expected)
            assert [row.step_sequence for row in rows] == sorted(
                row.step_sequence for row in rows
            )
        literal_query = "SELECT 'semantic.vw_x' /* it's */ FROM semantic.vw_hcp_funnel"
        assert sql(literal_query, None).first()[0] == "semantic.vw_x"


def test_fact_reads_use_partition_pruning_and_data_skipping(
    spark, warehouse, given_data, tmp_path, capsys
):
    gold.rebuild_gold(warehouse, RawTables.in_folder(spark, str(given_data / "sf0.01")))
    star_schema = star.Star.stored(warehouse.snapshot())
    star_schema.fact.where("checkpoint_key = 3").explain("formatted")
    assert "PartitionFilters: [isnotnull(checkpoint_key" in capsys.readouterr().out
    lookup_query = "SELECT * FROM vw_hcp_lineage WHERE subscriber_key = :key"
    views.query_views(star_schema, lookup_query, {"key": "HCP00900"}).explain(
        "formatted"
    )
    assert "EqualTo(subscriber_key,HCP00900)" in capsys.readouterr().out

    for table, lookup_key in ((tables.FACT, 900), (tables.FACT_COUNTS, "HCP00900")):
        files = (tmp_path / "warehouse" / table.replace(".", "/")).rglob("*.parquet")
        file_stats = [
            pq.read_metadata(file).row_group(0).column(0).statistics for file in files
        ]
        scanned_rows = sum(
            stats.num_values
            for stats in file_stats
            if stats.min <= lookup_key <= stats.max
        )
        assert scanned_rows < 0.4 * sum(stats.num_values for stats in file_stats)


def test_refresh_applies_new_rows_and_rules_and_preserves_onboarded_brands(
    spark, warehouse, traced, tmp_path
):
    def get_brand_keys(key: str) -> set[int]:
        counts_df = warehouse.read(tables.FACT_COUNTS).where(
            f"subscriber_key = '{key}'"
        )
        return {row.bu_brand_key for row in counts_df.collect()}

    bronze.import_raw_tables(warehouse, RawTables.in_folder(spark, traced))
    daily.refresh(warehouse)
    assert get_brand_keys("H12") == {-1}
    gold.roll_out_brands(warehouse)
    before = warehouse.snapshot()
    gold.roll_out_brands(warehouse)
    assert warehouse.snapshot().version == before.version and get_brand_keys("H12") == {
        2
    }

    # H09 already has a bounce, so no stored event needs to be retracted.
    write_landing_file(tmp_path / "landing", "bounce.csv", "J3,H09")
    write_landing_file(tmp_path / "landing", "sent.csv", "J3,,,,H09", "J3,,,,H12")
    daily.load_and_refresh(warehouse, str(tmp_path / "landing"), AS_OF)
    after = warehouse.snapshot()
    assert set(before.folders(tables.OUTREACH_EVENT)) < set(
        after.folders(tables.OUTREACH_EVENT)
    )
    changed_df = daily.diff_funnel_counts(before, after).where("row_change != 0")
    assert_same_rows(changed_df, [(8, "REACHED", 5, 6, 1), (8, "FAILED", 1, 2, 1)])
    assert get_brand_keys("H12") == {2}

    daily.refresh(warehouse, EligibilityRules(barred_tiers=()))
    assert warehouse.read(tables.FACT).where("reason_key = 4").isEmpty()


def test_interrupted_gold_rebuild_leaves_dimension_and_fact_unchanged(
    spark, warehouse, traced, raw_of, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    gold.rebuild_gold(warehouse, RawTables.in_folder(spark, traced))
    monkeypatch.setattr(star, "fact", raise_interrupted)
    with pytest.raises(InterruptedError):
        gold.rebuild_gold(warehouse, raw_of(raw_hcp_subscriber=[make_profile("A")]))
    star_schema = star.Star.stored(warehouse.snapshot())
    assert (star_schema.subscribers.count(), star_schema.fact.count()) == (13, 66)


def test_seeding_restores_missing_members_and_preserves_edits(warehouse):
    def seed_reasons() -> None:
        with warehouse.transaction() as txn:
            dimensions.seed(txn, tables.DIM_REASON)

    seed_reasons()
    with warehouse.transaction() as txn:
        edited_df = txn.read(tables.DIM_REASON).replace("Brand_Ops", "Marketing")
        txn.replace(tables.DIM_REASON, edited_df.where("reason_key != 4"))
    seed_reasons()
    version = warehouse.snapshot().version
    seed_reasons()

    owners = (
        warehouse.read(tables.DIM_REASON)
        .select("reason_key", "responsible_party")
        .collect()
    )
    assert len(owners) == 8
    assert (dict(owners)[3], dict(owners)[4]) == ("Marketing", "Brand_Ops")
    assert warehouse.snapshot().version == version


def test_onboarded_brands_have_stable_surrogate_keys(warehouse, raw_of):
    def onboard_brands(*brands: str) -> None:
        rows = [make_profile("A", brand_id=brand) for brand in brands]
        dimensions.onboard_bu_brands(
            warehouse, raw_of(raw_hcp_subscriber=rows).profiles
        )

    onboard_brands("Z", "M")
    onboard_brands("Z", "A")
    onboard_brands("A")
    added_df = warehouse.read(tables.DIM_BU_BRAND).where("bu_brand_key > 1")
    assert_same_rows(
        added_df.select("bu_brand_key", "brand_id"), [(2, "M"), (3, "Z"), (4, "A")]
    )


def test_merge_preserves_surrogate_keys_and_ignores_stale_rows(warehouse, raw_of):
    def merge_and_collect(*rows: dict):
        dimensions.merge_subscribers(
            warehouse, raw_of(raw_hcp_subscriber=list(rows)).profiles
        )
        stored_rows = warehouse.read(tables.STABLE_SUBSCRIBER).collect()
        return sorted(
            (r.subscriber_sk, r.subscriber_key, r.npi, r.merge_action)
            for r in stored_rows
        )

    earlier = LOAD_TIMESTAMP - timedelta(days=1)
    later = LOAD_TIMESTAMP + timedelta(days=1)
    merge_and_collect(make_profile("M", npi="1"), make_profile("Z", npi="1"))
    batch = (
        make_profile("A", npi="2"),
        make_profile("M", npi=None, load_timestamp=later),
        make_profile("Z", npi="0", load_timestamp=earlier),
    )
    merged = merge_and_collect(*batch)
    assert merged == [
        (1, "M", None, "UPDATED"),
        (2, "Z", "1", "UNCHANGED"),
        (3, "A", "2", "INSERTED"),
    ]
    assert merge_and_collect(*batch) == [(*row[:3], "UNCHANGED") for row in merged]


def test_anonymize_purges_npi_from_disk_and_propagates_to_silver(
    spark, warehouse, traced, tmp_path
):
    raw = RawTables.in_folder(spark, traced)
    bronze.import_raw_tables(warehouse, raw, [feeds.PROFILES, feeds.CONTACTS])
    for _ in range(2):
        anonymize_unsubscribed(warehouse)
        stored_rows = to_multiset(RawTables.stored(warehouse.snapshot()).profiles)
        assert [row[:2] for row in stored_rows - to_multiset(raw.profiles)] == [
            ("H10", "ANONYMIZED")
        ]
        assert stored_rows.total() == 12

    files = (tmp_path / "warehouse/bronze/raw_hcp_subscriber").rglob("*.parquet")
    npis_on_disk = {
        npi for file in files for npi in pq.read_table(file)["npi"].to_pylist()
    }
    assert "9000000010" not in npis_on_disk and "9000000011" in npis_on_disk
    refresh_silver(warehouse)
    assert warehouse.read(tables.SUBSCRIBER).where("npi = 'ANONYMIZED'").count() == 1


def test_anonymize_fails_while_files_from_previous_run_contain_npi(
    spark, warehouse, traced
):
    subscriber_feeds = [feeds.PROFILES, feeds.CONTACTS]
    bronze.import_raw_tables(
        warehouse, RawTables.in_folder(spark, traced), subscriber_feeds
    )
    daily.refresh(warehouse)
    npi_tables = [tables.raw_table_name(feeds.PROFILES), tables.DIM_SUBSCRIBER]
    npi_tables += [tables.CURRENT_SUBSCRIBER, tables.SUBSCRIBER]
    old_folders = [
        f"{warehouse.location(t)}/{warehouse.snapshot().folders(t)[0]}"
        for t in npi_tables
    ]

    for _ in range(2):
        with pytest.raises(
            OldNumbersRemainError, match="refresh its table"
        ) as exc_info:
            anonymize_unsubscribed(Warehouse(spark, warehouse.root.uri))
        assert exc_info.value.folders == old_folders
    assert warehouse.read(npi_tables[0]).where("npi = 'ANONYMIZED'").count() == 1
