"""Tests that transactions are atomic and that a run only deletes directories it wrote."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reachline.jobs.maintenance import compact_table
from reachline.sources import scratch
from reachline.sources.warehouse import MissingTableError, Warehouse, WriteConflictError


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def replace_table_with_range(warehouse: Warehouse, table: str, num_rows: int) -> None:
    with warehouse.transaction() as txn:
        txn.replace(table, warehouse.spark.range(num_rows))


def test_changes_become_visible_atomically_on_commit(spark, warehouse):
    replace_table_with_range(warehouse, "gold.a", 1)
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.append("gold.a", spark.range(5, 6))
        txn.replace("gold.b", spark.range(2))
        assert ids(txn.read("gold.a")) == [0, 5]
        assert list(warehouse.snapshot()) == ["gold.a"]

    reopened = Warehouse(spark, warehouse.root.uri)
    assert (ids(reopened.read("gold.a")), ids(reopened.read("gold.b"))) == (
        [0, 5],
        [0, 1],
    )
    assert ids(old_snapshot.read("gold.a")) == [0]


def test_failed_transaction_commits_nothing(spark, warehouse):
    replace_table_with_range(warehouse, "gold.a", 1)
    with pytest.raises(Exception, match="midway"), warehouse.transaction() as txn:
        txn.replace("gold.a", spark.range(3))
        txn.properties["progress"] = 1
        txn.replace(
            "gold.b", spark.range(1).selectExpr("int(raise_error('midway')) AS id")
        )
    assert ids(warehouse.read("gold.a")) == [0]
    assert warehouse.snapshot().properties == {}


def test_concurrent_writes_conflict_only_on_the_same_table(spark, warehouse):
    with warehouse.transaction() as outer_txn:
        outer_txn.replace("gold.a", spark.range(1))
        replace_table_with_range(warehouse, "gold.b", 2)
    assert list(warehouse.snapshot()) == ["gold.a", "gold.b"]

    with pytest.raises(
        WriteConflictError, match="gold.a"
    ), warehouse.transaction() as outer_txn:
        outer_txn.append("gold.a", spark.range(9, 10))
        replace_table_with_range(warehouse, "gold.a", 3)
    assert ids(warehouse.read("gold.a")) == [0, 1, 2]


def test_only_the_listed_partitions_are_replaced(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.replace("live.a", spark.range(6).selectExpr("id", "id % 3 AS part"), "part")
        replacement_df = spark.range(10, 11).selectExpr("id", "1L AS part")
        txn.replace_partitions("live.a", replacement_df, "part", [1, 2])
    assert ids(warehouse.read("live.a")) == [0, 3, 10]


@pytest.mark.parametrize("column", [None, "part"])
def test_compaction_preserves_rows_and_partitioning(spark, warehouse, column):
    with warehouse.transaction() as txn:
        for _ in range(3):
            txn.append("live.a", spark.range(2).selectExpr("id", "7 AS part"), column)
    compact_table(warehouse, "live.a")
    snapshot = warehouse.snapshot()
    assert ids(snapshot.read("live.a")) == [0, 0, 0, 1, 1, 1]
    assert (len(snapshot.folders("live.a")), snapshot.partition_column("live.a")) == (
        1,
        column,
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    replace_table_with_range(warehouse, "gold.a", 1)
    with pytest.raises(
        ValueError, match="gold.a holds"
    ), warehouse.transaction() as txn:
        txn.append("gold.a", spark.range(1).selectExpr("string(id) AS id"))


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    assert warehouse.read("gold.a", "id bigint").isEmpty()
    with pytest.raises(MissingTableError, match="gold.a"):
        warehouse.read("gold.a")


def test_purge_deletes_own_stale_dirs_and_reports_those_of_other_runs(
    spark, warehouse, tmp_path
):
    def list_data_dirs() -> set[str]:
        return {path.name for path in (tmp_path / "warehouse/gold/a").iterdir()}

    replace_table_with_range(Warehouse(spark, warehouse.root.uri), "gold.a", 1)
    previous_run_dirs = list_data_dirs()
    replace_table_with_range(warehouse, "gold.a", 2)
    replace_table_with_range(warehouse, "gold.a", 3)

    warehouse.purge(["gold.a"], keep_versions=2)
    assert len(list_data_dirs()) == 3
    assert {
        Path(skipped_dir).name for skipped_dir in warehouse.purge(["gold.a"])
    } == previous_run_dirs
    assert list_data_dirs() == previous_run_dirs | set(
        warehouse.snapshot().folders("gold.a")
    )


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        scratch.get_shared_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_cluster_session({}))
