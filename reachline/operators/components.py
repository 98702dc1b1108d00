"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node is contracted into its leader: the lowest-ranked of itself and its neighbours
under a new hash order. The graph shrinks by a constant factor on average, so even a long path needs
only a logarithmic number of iterations, each cheaper than the last. Overhead would dominate the
final iterations, so once the edge count is small enough, a single task finishes with union-find.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from reachline.operators.frames import aggregate
from reachline.operators.skew import HotKeys, salted_join
from reachline.sources.scratch import materialize

MAX_LOCAL_EDGES = 20_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component, size)`` for each node linked to another by an edge ``(a, b)``.

    The component ID is its smallest node. The final task gets at most ``max_local_edges`` edges.
    """
    contractions = []
    edges, edge_count = _normalize_edges(edges), None
    while edge_count is None or edge_count > max_local_edges:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        hot_nodes = HotKeys.of(adjacency, ["node"])
        leaders = _select_leaders(adjacency, seed=len(contractions))
        contractions.append((leaders, hot_nodes))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", leaders, hot_nodes), "b", leaders, hot_nodes
            )
        )
        edge_count = edges.count()

    # Propagate roots in reverse iteration order, so that only the final join involves all nodes.
    roots = _run_union_find(edges)
    for leaders, hot_nodes in reversed(contractions):
        roots = _relabel_nodes(leaders, "leader", roots, hot_nodes)
    roots = materialize(roots)
    components = aggregate(roots, ["leader"], component="min(node)", size="count(*)")
    return salted_join(roots, materialize(components), ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _select_leaders(adjacency: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader.

    The first iteration ranks by node ID, which fully contracts a star centred on its smallest node.
    """

    def build_sort_key(node: str) -> str:
        rank = f"xxhash64({seed}, {node})" if seed else "0"
        return f"struct({rank} AS rank, {node} AS name)"

    min_endpoint = f"least({build_sort_key('node')}, {build_sort_key('neighbour')})"
    return aggregate(adjacency, ["node"], leader=f"min({min_endpoint}).name")


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = salted_join(
        df, lookup, [column], "left", replace(hot_nodes, columns=(column,))
    )
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` using union-find. The smallest node leads for any edge order."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = min_root
        if parents:
            nodes = list(parents)
            columns = [
                pa.array(values, batch["a"].type)
                for values in (nodes, map(find_root, nodes))
            ]
            yield pa.record_batch(columns, names=["node", "leader"])

    return edges.coalesce(1).mapInArrow(union_find, edges.toDF("node", "leader").schema)
