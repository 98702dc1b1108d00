"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def aggregate(
    rows: DataFrame, group_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by SQL expressions and compute one named SQL aggregate per keyword argument."""
    grouped = rows.groupBy(*map(expr, group_by))
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in measures.items()))


def max_row_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-ranked row per group; nulls rank lowest.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per group.
    """
    max_rows = aggregate(rows, group_by, best=f"max(struct({', '.join(order_by)}))")
    return max_rows.selectExpr(*group_by, "best.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from ``rows``, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
