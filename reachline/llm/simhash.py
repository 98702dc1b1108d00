"""Near-duplicate detection using SimHash fingerprints indexed in sharded BK-trees.

A single BK-tree over all fingerprints would prune poorly and not fit in memory, so they are sharded
first. If the 64 bits are split into ``radius + k`` blocks, two fingerprints within the radius match
on at least ``k`` of them (Manku, Jain and Das Sarma, WWW 2007). Each combination of ``k`` blocks
and their bit values defines a shard, so every matching pair shares at least one shard.

Each shard gets one tree, or several of bounded size if it is oversized. The trees are joined to the
probes on the shard key, using a broadcast join when the node count is small. Identical fingerprints
are deduplicated up front and matches are immediately reduced to spanning edges, so a group of
duplicates is never expanded into all its pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reachline.llm.batches import (
    flatten_bytes,
    flatten_lists,
    lists,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
)
from reachline.llm.bk_trees import Forest
from reachline.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from reachline.llm.findings import join_findings
from reachline.operators.components import connected_components
from reachline.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    get_shuffle_partitions,
)
from reachline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 1024

_HASH_SEED = 42
_BROADCAST_NODES = 200_000


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, fingerprint, component_id)`` per document.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. A text shorter than one shingle is treated as a single
    shingle, and a text with no words has fingerprint 0. Fingerprints are connected if their Hamming
    distance is at most ``max_distance``. ``component_id`` is the minimum id in the connected
    component, or null if all of its ids are null. ``tree_size`` affects performance only, not the
    result. Edge-case rows are handled as described in ``documents``.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, tree_size)
    return clustered.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Keep the first document of each ``cluster_by_simhash`` cluster, deduplicated to one row."""
    clustered = _cluster_documents(docs, shingle_words, max_distance, tree_size)
    is_first = expr("doc_key = first.doc_key AND text_key = first.text_key").alias(
        "leads"
    )
    duplicates = (
        clustered.groupBy(*DOC_KEY_COLUMNS, is_first)
        .count()
        .where("NOT leads OR count > 1")
        .drop("count")
    )
    rows = join_findings(
        with_doc_keys(docs).select(*DOC_KEY_COLUMNS, "row"), duplicates
    )
    deduped_first_docs = rows.where("leads").dropDuplicates(DOC_KEY_COLUMNS)
    return rows.where("leads IS NULL").union(deduped_first_docs).select("row.*")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each document's keys and fingerprint, plus its cluster's ``first`` document's keys."""
    if shingle_words < 1 or not 0 <= radius < 32 or tree_size < 1:
        raise ValueError(
            "shingles and trees cannot be empty, and the distance must be 0 to 31"
        )
    fingerprinted = materialize(
        _compute_fingerprints(with_doc_keys(docs), shingle_words)
    )
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(first_doc))

    edges = _build_similarity_edges(distinct.select("fingerprint"), radius, tree_size)
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    connected = materialize(distinct.join(components, "fingerprint"))
    representatives = materialize(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    )
    clustered = salted_join(
        connected.drop("first"), representatives, ["component"]
    ).drop("component")
    singletons = distinct.join(connected, "fingerprint", "left_anti")
    return salted_join(
        fingerprinted, materialize(singletons.unionByName(clustered)), ["fingerprint"]
    )


def _compute_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            fingerprints = _bitwise_majority(
                *_hash_shingles(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    schema = "doc_id long, doc_key long, text_key long, fingerprint long"
    return rows.select("doc_id", *DOC_KEY_COLUMNS, "text").mapInArrow(
        fingerprint_batches, schema
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    words, _, word_offsets = split_words(pc.ascii_lower(texts))
    # Prefix every word with a space so that each shingle is a contiguous slice of one buffer.
    prefixed_bytes, byte_offsets = flatten_bytes(
        pc.binary_replace_slice(words, 0, 0, " ")
    )
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    start_words = concat_ranges(word_offsets[:-1], counts)
    end_words = start_words + np.repeat(np.minimum(n_words, shingle_words), counts)
    data = prefixed_bytes.tobytes()
    byte_ranges = zip(
        memoryview(byte_offsets[start_words] + 1), memoryview(byte_offsets[end_words])
    )
    hashes = (
        xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in byte_ranges
    )
    return np.fromiter(hashes, "<u8", len(start_words)), counts


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each text, the bits that are set in more than half of its hashes."""
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    nonzero_counts = counts[counts > 0]
    majority_bits = np.zeros((len(counts), 64), bool)
    for byte_index, byte in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(byte >> bit & 1, starts, dtype=np.uint32)
            majority_bits[counts > 0, 8 * byte_index + bit] = (
                bit_counts > nonzero_counts // 2
            )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _build_similarity_edges(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of the near-match graph."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "nodes", 2**18):
            nodes, offsets = flatten_lists(batch["nodes"])
            forest = Forest.grow(nodes.view(np.uint64), offsets)
            batch = batch.append_column("parent", lists(forest.parent, offsets))
            yield batch.append_column("edge", lists(forest.edge, offsets))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "nodes", 2**18):
            nodes, offsets = flatten_lists(batch["nodes"])
            probes, probe_offsets = flatten_lists(batch["probes"])
            parent, edge = (
                flatten_lists(batch[name])[0] for name in ("parent", "edge")
            )
            forest = Forest(nodes.view(np.uint64), offsets, parent, edge)
            endpoints = forest.spanning_links(
                probes.view(np.uint64), probe_offsets, radius
            )
            yield pa.record_batch(
                [endpoint.view(np.int64) for endpoint in endpoints], ["a", "b"]
            )

    num_fingerprints = fingerprints.count()
    masks = compute_shard_masks(num_fingerprints, radius, tree_size)
    schema = "shard long, tree long, nodes array<long>, parent array<int>, edge array<tinyint>"
    trees = materialize(
        _partition_into_trees(fingerprints, masks, tree_size).mapInArrow(
            build_trees, schema
        )
    )

    probes = trees.selectExpr("shard", "tree AS home", "nodes AS probes")
    can_broadcast = num_fingerprints * len(masks) <= _BROADCAST_NODES
    tree_pairs = probes.join(
        broadcast(trees) if can_broadcast else trees, "shard"
    ).where("tree <= home")
    repartitioned = tree_pairs.repartition(
        get_shuffle_partitions(trees.sparkSession), "shard", "tree", "home"
    )
    return repartitioned.select("nodes", "parent", "edge", "probes").mapInArrow(
        search_trees, "a long, b long"
    )


def compute_shard_masks(count: int, radius: int, tree_size: int) -> list[int]:
    """Return the bit masks that define the shard keys.

    Uses the fewest blocks for which ``count`` random fingerprints fit in one tree per shard.
    """
    matching_blocks = 1
    while count > tree_size * 2 ** (64 * matching_blocks / (radius + matching_blocks)):
        matching_blocks += 1
    num_blocks = radius + matching_blocks
    blocks = [
        sum(1 << bit for bit in range(64) if bit * num_blocks // 64 == n)
        for n in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, matching_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _partition_into_trees(
    fingerprints: DataFrame, masks: list[int], tree_size: int
) -> DataFrame:
    """Return ``(shard, tree, nodes)``, splitting large shards into trees of about ``tree_size``."""
    fingerprint = col("fingerprint")
    shards = array(
        *(xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    members = fingerprints.select(
        fingerprint, explode(array_distinct(shards)).alias("shard")
    )
    oversized_shards = materialize(
        members.groupBy("shard").count().where(col("count") > tree_size)
    )
    tree_id = pmod(xxhash64(fingerprint), ceil(col("count") / tree_size))
    assigned = broadcast_or_salted_join(
        members, oversized_shards, ["shard"], "left"
    ).withColumn("tree", tree_id)
    trees = assigned.groupBy("shard", "tree").agg(
        collect_list(fingerprint).alias("nodes")
    )
    candidate_trees = trees.where("size(nodes) > 1 OR tree IS NOT NULL")
    return candidate_trees.selectExpr("shard", "coalesce(tree, 0) AS tree", "nodes")
