"""Tests that skew-aware operators match the standard ones and balance rows across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from reachline.operators.as_of import as_of_join
from reachline.operators.components import connected_components
from reachline.operators.frames import literal_table
from reachline.operators.numbering import SLICE_COLUMN, number_rows
from reachline.operators.skew import (
    HotKeys,
    broadcast_or_salted_join,
    repeat_rows,
    salted_join,
)
from reachline.operators.timeline import (
    Timeline,
    lead_value,
    forward_fill,
    lag_value,
    running_total,
)
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(strained) -> DataFrame:
    """Return skewed data: 50% one hot key, 25% null keys, and up to four rows per other key."""
    return strained.range(0, 2000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id DIV 16) END AS key",
        "id * 7919 % 2003 AS time",
        "if(id % 333 < 2, id, NULL) AS rare",
    )


def compute_max_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_high_frequency_keys_are_hot(spark, skewed):
    hot_df = skewed.where(HotKeys.of(skewed, ["key"]).is_hot)
    assert_same_rows(hot_df.select("key").distinct(), [("hot",), (None,)])
    assert not HotKeys.of(spark.range(2000).selectExpr("id % 2 AS key"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    rows = [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("absent", 5)]
    lookup_df = literal_table(strained, rows, "key string, value int")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10_000, True), (10_001, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    strained, skewed, capsys, size, is_broadcast
):
    lookup_df = strained.range(size).selectExpr("string(id) AS key", "id AS value")
    joined_df = broadcast_or_salted_join(skewed, lookup_df, ["key"], "left")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_salted_join_distributes_identical_rows_across_partitions(strained):
    duplicates_df = strained.range(0, 4000, numPartitions=40).selectExpr(
        "string(sign(id + 1)) AS key"
    )
    lookup_df = duplicates_df.groupBy("key").count()
    assert compute_max_partition_share(duplicates_df.join(lookup_df, "key")) == 1
    assert (
        compute_max_partition_share(salted_join(duplicates_df, lookup_df, ["key"]))
        < 0.6
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        salted_join(skewed, skewed.selectExpr("int(time) AS time"), ["time"])


@pytest.mark.parametrize("lifetime", [700, 7])
def test_as_of_join_with_few_and_with_many_versions(strained, skewed, lifetime):
    start_times = {
        "hot": range(50, 2000, lifetime),
        "3": [0, 700, 1400],
        "4": [1999],
        "absent": [0],
    }
    versions = [
        (key, start, f"from {start}")
        for key in start_times
        for start in start_times[key]
    ]
    schema = "key string, valid_from bigint, version string"
    left_df = skewed.selectExpr("key", "nullif(time, 1000) AS time")

    def get_version_as_of(key: str | None, time: int | None) -> str | None:
        candidates = [
            start
            for start in start_times.get(key, [])
            if time is not None and start <= time
        ]
        return f"from {max(candidates)}" if candidates else None

    hot_keys = HotKeys.of(left_df, ["key"])
    joined_df = as_of_join(
        left_df, literal_table(strained, versions, schema), "key", "time", hot_keys
    )
    assert_same_rows(
        joined_df, [(*row, get_version_as_of(*row)) for row in left_df.collect()]
    )


@pytest.mark.parametrize("order_by", [(), ("name",)])
def test_repeat_rows_distributes_large_count_across_partitions(strained, order_by):
    counts = [("b", 3001), ("c", 1), ("none", 0), ("a", 9)]
    result_df = repeat_rows(
        literal_table(strained, counts, "name string, row_count bigint"), order_by
    )
    names = [row.name for row in result_df.collect()]
    assert (names if order_by else sorted(names)) == ["a"] * 9 + ["b"] * 3001 + ["c"]
    assert compute_max_partition_share(result_df) < 0.35


def test_row_numbers_are_consecutive_and_ordered_with_nulls_last(skewed):
    numbered_rows = sorted(
        number_rows(skewed.select("key"), ["key"], "number", start=5).collect()
    )
    assert [row.number for row in numbered_rows] == list(range(5, 2005))
    keys = [row.key for row in numbered_rows]
    assert keys == sorted(keys, key=lambda key: (key is None, key or ""))


def test_timeline_matches_window_functions_when_slicing_hot_keys(skewed):
    timeline = Timeline.of(skewed, "key", ["time"])
    assert (
        timeline.sliced.where("key = 'hot'").select(SLICE_COLUMN).distinct().count() > 1
    )

    scanned_timeline = (
        timeline.scan(
            total=running_total("rare"),
            seen=forward_fill("rare"),
            before=lag_value("time"),
        )
        .where("time % 97 < 2")
        .scan(after=lead_value("time"))
    )
    window = "OVER (PARTITION BY key ORDER BY time)"
    expected_df = (
        skewed.selectExpr(
            "*",
            f"coalesce(sum(rare) {window}, 0)",
            f"last(rare, true) {window}",
            f"lag(time) {window}",
        )
        .where("time % 97 < 2")
        .selectExpr("*", f"lead(time) {window}")
    )
    assert_same_rows(scanned_timeline.rows(), expected_df)


def find_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    components: list[set[int]] = []
    for edge in (set(edge) for edge in edges if len(set(edge)) == 2):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return [(node, min(nodes), len(nodes)) for nodes in components for node in nodes]


@pytest.mark.parametrize(("session", "last_edges"), [("spark", 1000), ("strained", 9)])
def test_connected_components_on_path_star_and_random_graphs(
    request, session, last_edges
):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(150)),
        *((node, 1000) for node in range(900, 1000)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        (5000, 5000),
    ]
    edges_df = literal_table(
        request.getfixturevalue(session), edges, "a bigint, b bigint"
    )
    assert_same_rows(
        connected_components(edges_df, last_edges), find_connected_components(edges)
    )
