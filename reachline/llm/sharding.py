"""Shard documents along a Hilbert curve over their metadata.

Each dimension is quantised by exact rank, so its cells hold similar row counts regardless of data
type or skew. Documents are sorted by the Hilbert index of their cell and split into equal-sized
ranges. Each range covers a compact region of the space, which enables file skipping on any of the
dimensions rather than only on the first.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    size,
    struct,
)

from reachline.llm.documents import text_or_empty
from reachline.operators.actions import map_concurrently
from reachline.operators.numbering import number_rows
from reachline.operators.timeline import Timeline, running_total
from reachline.sources.scratch import materialize

# Per-document storage overhead on top of the text: the 8-byte id.
_DOC_ID_BYTES = 8


def stored_size() -> Column:
    """Return the size in bytes of a document's id and UTF-8 text."""
    return octet_length(text_or_empty()).cast("long") + _DOC_ID_BYTES


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str | Column], shards: int, bits: int = 8
) -> DataFrame:
    """Return ``(doc_id, size, text_crc32, curve_index, shard, slot)`` for every row of ``docs``.

    Shard sizes differ by at most one row, and slots are numbered from 0 in curve order. Each
    dimension is quantised into ``2 ** bits`` cells, with nulls in the first. Within a cell, rows
    are ordered by text checksum and then by id, so identical texts are adjacent. A hot cell is
    split across shards like any other range of the curve. Edge-case rows are handled as described
    in ``documents``, except that each duplicate row gets its own slot. Texts are read once and
    never shuffled.
    """
    metadata = materialize(_compute_doc_metadata(docs, dimensions).drop("row"))
    assigned = _assign_shard_slots(metadata, len(dimensions), shards, bits)
    return assigned.select(
        "doc_id", "size", "text_crc32", "curve_index", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str | Column],
    shards: int,
    bits: int = 8,
) -> None:
    """Write the rows as Parquet to the new directory ``path``, sharded as in ``assign_shards``.

    Each shard is a partition directory whose files are sorted in curve order. Input columns named
    ``shard`` or ``slot`` are overwritten.
    """
    assigned = _assign_shard_slots(
        _compute_doc_metadata(docs, dimensions), len(dimensions), shards, bits
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    rows = assigned.select(row.alias("row")).select("row.*")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array of cell coordinates per axis.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [axis.astype(np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits

    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((index ^ axis >> level) & 1)
    return index


def _compute_doc_metadata(
    docs: DataFrame, dimensions: Sequence[str | Column]
) -> DataFrame:
    axes = [col(axis) if isinstance(axis, str) else axis for axis in dimensions]
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        stored_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        *(axis.alias(f"axis_{i}") for i, axis in enumerate(axes)),
        struct("*").alias("row"),
    )


def _assign_shard_slots(
    rows: DataFrame, num_dimensions: int, num_shards: int, bits: int
) -> DataFrame:
    if num_shards < 1 or not 0 < num_dimensions * bits < 64:
        raise ValueError(
            "need at least one shard, and from 1 to 63 bits over all dimensions"
        )

    @arrow_udf("long")
    def curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    total = max(rows.count(), 1)
    axes = [f"axis_{i}" for i in range(num_dimensions)]
    cells = map_concurrently(
        rows.sparkSession, partial(_quantize_axis, rows, total, 2**bits), axes
    )
    indexed = rows.withColumn("curve_index", curve_index(*cells))
    ranked = number_rows(
        indexed, ["curve_index", "text_crc32", "doc_id"], "rank", start=0
    )
    sharded = ranked.withColumn("shard", expr(f"int(rank * {num_shards} div {total})"))
    first_rank = expr(f"(shard * {total}L + {num_shards - 1}) div {num_shards}")
    return sharded.withColumn("slot", col("rank") - first_rank)


def _quantize_axis(rows: DataFrame, total: int, cells: int, axis: str) -> Column:
    """Return each row's cell on ``axis``, based on the midrank of its value.

    One boundary value per cell is collected to the driver.
    """
    counts = materialize(rows.groupBy(axis).count().withColumn("axis", lit(axis)))
    ranked = (
        Timeline.of(counts, "axis", [axis]).scan(upto=running_total("count")).rows()
    )
    cell = expr(f"(2 * upto - count) * {cells} div {2 * total}").alias("cell")
    bounds = sorted(ranked.dropna(subset=axis).groupBy(cell).agg(F.min(axis)).collect())
    lower_bounds = array(*(lit(bound) for _, bound in bounds))
    lower_bounds = lower_bounds.cast(
        f"array<{rows.schema[axis].dataType.simpleString()}>"
    )
    bucket_index = size(F.filter(lower_bounds, lambda bound: bound <= col(axis)))
    return lit([0, *(cell_id for cell_id, _ in bounds)])[bucket_index]
