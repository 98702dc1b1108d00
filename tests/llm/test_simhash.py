"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reachline.llm import simhash
from reachline.llm.bk_trees import Forest
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_edge_case_docs,
    place,
    make_random_text,
    words,
)


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(docs):
    fingerprints = {doc: fingerprint(doc[1]) for doc in docs}
    clusters = []
    for doc, bits in fingerprints.items():
        matching_clusters = [
            c
            for c in clusters
            if any((bits ^ fingerprints[other]).bit_count() <= 4 for other in c)
        ]
        clusters = [c for c in clusters if c not in matching_clusters] + [
            {doc}.union(*matching_clusters)
        ]
    return fingerprints, {
        doc: min(cluster, key=place) for cluster in clusters for doc in cluster
    }


@pytest.fixture(scope="module")
def drifting():
    """Return documents mutated one word at a time, so clusters are connected transitively."""
    rng = random.Random(4)
    docs = make_edge_case_docs()
    for seed in range(6):
        tokens = words(make_random_text(seed, 300))
        for _ in range(25):
            tokens[rng.randrange(300)] = "changed"
            docs.append((rng.randrange(5000), " ".join(tokens)))
    return docs + [(6000 + n, make_random_text(9006, 80).title()) for n in range(40)]


@pytest.mark.parametrize(("tree_size", "broadcast_nodes"), [(1024, 10_000), (3, 0)])
def test_clusters_match_brute_force(
    strained, drifting, monkeypatch, tree_size, broadcast_nodes
):
    monkeypatch.setattr(simhash, "_BROADCAST_NODES", broadcast_nodes)
    fingerprints, representatives = brute_force_groups(drifting)
    assert any(
        (fingerprints[doc] ^ fingerprints[representatives[doc]]).bit_count() > 4
        for doc in drifting
    )
    actual = simhash.cluster_by_simhash(
        make_docs_df(strained, drifting), tree_size=tree_size
    ).collect()
    assert_same_rows(
        [(doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in actual],
        [(doc[0], fingerprints[doc], representatives[doc][0]) for doc in drifting],
    )


def test_keeps_one_row_per_cluster(spark, drifting):
    _, representatives = brute_force_groups(drifting)
    deduplicated_df = simhash.drop_near_duplicates(make_docs_df(spark, drifting))
    assert_same_rows(
        deduplicated_df,
        [(*doc, *CONFLICTING_COLUMNS) for doc in set(representatives.values())],
    )


@pytest.mark.parametrize("count", [10, 10**8, 10**11])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(count):
    masks = simhash.compute_shard_masks(count, 4, 1024)
    rng = random.Random(count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_bk_trees_find_all_matches_and_return_sparse_spanning_edges():
    rng = np.random.default_rng(0)
    nodes = rng.choice(2**16, 1200, replace=False).astype(np.uint64)
    probes = rng.choice(2**16, 600).astype(np.uint64)
    forest = Forest.grow(nodes, np.array([0, 1, 1200]))
    probe_offsets = np.array([0, 100, 600])
    is_match = np.bitwise_count(probes[:, None] ^ nodes) <= 3
    is_match[:100, 1:] = is_match[100:, :1] = False
    actual_pairs = [
        pair for hits in forest.search(probes, probe_offsets, 3) for pair in zip(*hits)
    ]
    assert sorted(actual_pairs) == sorted(zip(*np.nonzero(is_match)))
    assert (
        len(forest.spanning_links(probes, probe_offsets, 3)[0])
        < 1800
        < len(actual_pairs)
    )
