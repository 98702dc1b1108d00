"""A compact file format for token ids, using one corpus-wide Huffman code and seekable blocks.

The output directory holds three Parquet tables, so Spark's output committer makes writes safe
against task retries on any file system:

* ``segments``: whole documents in ``doc_id`` order, about a million ids per row. ``stream`` holds
  the encoded ids, and ``checkpoints`` the bit offset of every ``block_size``-th id. Each block can
  be decoded independently.
* ``parts``: the start offset of each segment file in the global token sequence.
* ``code``: the canonical code length of each id. It is written last and serves as the completion
  marker.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reachline.llm.batches import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    slice_batches,
)
from reachline.llm.huffman import HuffmanCode, compute_code_lengths
from reachline.llm.token_ids import TOKEN_ID_DTYPE
from reachline.operators.frames import literal_table
from reachline.sources.scratch import materialize, short_lived_scratch

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "checkpoints": pa.list_(pa.int64()),
        "stream": pa.binary(),
    }
)
_PARTS_SCHEMA = "part int, part_start long"
_CODE_SCHEMA = "block_size int, lengths binary"


def write_token_files(
    tokens: DataFrame,
    path: str,
    dtype: str = TOKEN_ID_DTYPE,
    max_code_bits: int = 18,
    block_size: int = 512,
    segment_tokens: int = 2**20,
) -> None:
    """Write ``(doc_id, ids)`` to the new directory ``path``, sorted by ascending ``doc_id``.

    ``ids`` holds the bytes of a NumPy array of ``dtype``; null is treated as an empty array. Null
    ``doc_id`` values sort last, and ties are broken by a hash of the tokens; rows are not
    deduplicated. One count per token id and one per file are collected to the driver.
    """
    spark = tokens.sparkSession
    token_dtype = np.dtype(dtype)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(code_lengths)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for batch in slice_batches(
            batches, "ids", segment_tokens * token_dtype.itemsize
        ):
            data, offsets = flatten_bytes(batch["ids"])
            ids = data.view(token_dtype)
            doc_lengths = np.diff(offsets) // token_dtype.itemsize
            stream, checkpoints = (
                code.encode(ids, block_size) if len(ids) else (b"", [])
            )
            doc_ids = batch["doc_id"].to_pylist()
            fields = (
                partition_id,
                start,
                len(ids),
                doc_ids,
                doc_lengths,
                checkpoints,
                stream,
            )
            yield pa.record_batch([[field] for field in fields], schema=_SEGMENT_SCHEMA)
            start += len(ids)

    ids_col = coalesce("ids", lit(b"")).alias("ids")
    with short_lived_scratch(spark):
        normalized = materialize(tokens.select(col("doc_id").cast("long"), ids_col))
        code_lengths = compute_code_lengths(
            _count_token_ids(normalized, token_dtype), max_code_bits
        )
        sort_keys = [asc_nulls_last("doc_id"), col("content")]
        partitioned = normalized.withColumn(
            "content", xxhash64("ids")
        ).repartitionByRange(*sort_keys)
        ordered = partitioned.sortWithinPartitions(*sort_keys)
        ordered.mapInArrow(
            encode_segments, from_arrow_schema(_SEGMENT_SCHEMA)
        ).write.parquet(f"{path}/segments")

    part_sizes = sorted(
        _read_segments(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_starts = zip(
        (part for part, _ in part_sizes),
        accumulate((size for _, size in part_sizes), initial=0),
    )
    literal_table(spark, part_starts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )
    literal_table(
        spark, [(block_size, code_lengths.tobytes())], _CODE_SCHEMA
    ).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, dtype: str = TOKEN_ID_DTYPE
) -> DataFrame:
    """Read ``(doc_id, start, ids)`` per document, where ``start`` is its global token offset."""
    block_size, code_lengths = (
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").first()
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(np.frombuffer(code_lengths, np.uint8))
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())
            checkpoints = segment["checkpoints"].values.to_numpy()
            ids = code.decode(
                segment["stream"].as_py(), checkpoints, block_size, offsets[-1]
            )
            starts = (
                offsets[:-1]
                + segment["part_start"].as_py()
                + segment["start_in_part"].as_py()
            )
            packed_ids = build_binary_array(
                ids.astype(dtype).view(np.uint8), offsets * np.dtype(dtype).itemsize
            )
            columns = [segment["doc_ids"].values, starts, packed_ids.cast(pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    # Safe to broadcast: one row per file, comparable in size to Spark's own file listing.
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    segments = _read_segments(spark, path).join(parts, "part")
    return segments.mapInArrow(decode_segments, "doc_id long, start long, ids binary")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _count_token_ids(tokens: DataFrame, token_dtype: np.dtype) -> np.ndarray:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            batch_counts = np.bincount(flatten_bytes(batch["ids"])[0].view(token_dtype))
            yield pa.record_batch(
                [np.flatnonzero(batch_counts), batch_counts[batch_counts > 0]],
                ["id", "seen"],
            )

    partial_counts = tokens.select("ids").mapInArrow(
        count_per_batch, "id long, seen long"
    )
    totals = dict(partial_counts.groupBy("id").sum("seen").collect())
    counts = np.zeros(max(totals, default=0) + 1, np.int64)
    counts[list(totals)] = list(totals.values())
    return counts
