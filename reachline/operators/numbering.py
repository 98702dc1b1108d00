"""Consecutive global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last

from reachline.operators.frames import aggregate
from reachline.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str | Column], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order_by`` into slices of similar size and add the slice ID.

    Long runs of equal sort keys are split too. Spark resamples the range boundaries on every
    evaluation, so materialize the result before reusing it. If ``num_slices`` is omitted, adaptive
    query execution chooses the partition count.
    """
    tagged = df.selectExpr("*", "spark_partition_id() AS _origin")
    partition_args = [num_slices] if num_slices else []
    partitioned = tagged.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )
    return partitioned.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless row number starting at ``start``, ordered by ``order_by`` with nulls last.

    Each slice is numbered in its own task, then offset by the row count of the preceding slices.
    Only one row per slice is collected to the driver.
    """
    sort_columns = [asc_nulls_last(column) for column in order_by]
    indexed = materialize(
        assign_range_slices(df, sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("*", "monotonically_increasing_id() AS _position")
    )
    slice_stats = aggregate(
        indexed, [SLICE_COLUMN], first="min(_position)", size="count(*)"
    ).collect()

    offsets, next_number = {}, start
    for slice_id, min_position, size in sorted(slice_stats):
        offsets[slice_id] = next_number - min_position
        next_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return indexed.selectExpr(
        f"_position + array({offsets_sql})[{SLICE_COLUMN}] AS {output_column}",
        *df.columns,
    )
