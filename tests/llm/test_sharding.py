"""Test Hilbert curve indexing, shard balance and data skipping on each clustering dimension."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reachline.llm.sharding import (
    assign_shards,
    hilbert_index,
    stored_size,
    write_shards,
)
from reachline.operators.frames import aggregate, literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize("shards", [7, 500])
def test_shards_are_balanced_contiguous_hilbert_ranges(strained, shards):
    docs = make_edge_case_docs() + [
        (n, make_random_text(n, n) if n % 2 else "copy") for n in range(200)
    ]
    docs_df = make_docs_df(strained, docs).selectExpr(
        "*", "if(doc_id % 3 = 0, NULL, 'hot') AS source", "cast(NULL AS date) AS seen"
    )
    assignments = assign_shards(
        docs_df, ["source", "seen", stored_size()], shards
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_rows(
        [r[:3] for r in assignments],
        [(n, len(data) + 8, zlib.crc32(data)) for n, data in encoded_docs],
    )

    shard_sizes = Counter(dict.fromkeys(range(shards), 0))
    shard_sizes.update(row.shard for row in assignments)
    assert (
        len(shard_sizes) == shards
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assignments.sort(key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in assignments] == [
        n for size in shard_sizes.values() for n in range(size)
    ]
    assert [row.curve_index for row in assignments] == sorted(
        row.curve_index for row in assignments
    )


def test_written_shards_support_data_skipping_on_either_dimension(spark, tmp_path):
    rng = random.Random(10)
    path = str(tmp_path / "shards")
    rows = [
        (n, "text", f"site{rng.randrange(100):02}", rng.expovariate(1))
        for n in range(4000)
    ]
    docs_df = literal_table(
        spark, rows, "doc_id long, text string, source string, rank double"
    )
    write_shards(docs_df, path, ["source", "rank"], 36)
    stored_df = spark.read.parquet(path)
    assert_same_rows(stored_df.select(*docs_df.columns), rows)
    for column, value in (("source", "site37"), ("rank", 0.5)):
        shard_bounds = aggregate(
            stored_df, ["shard"], low=f"min({column})", high=f"max({column})"
        ).collect()
        assert sum(bounds.low <= value <= bounds.high for bounds in shard_bounds) <= 12
