"""Hot key detection, salted joins and row expansion for skewed data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from reachline.operators.frames import aggregate

HOT_KEY_ROWS_SETTING = "spark.reachline.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 50_000
_MAX_BROADCAST_ROWS = 10_000
_SAMPLES_PER_HOT_KEY = 100
_SPLITS_PER_PARTITION = 4
# Range partitioning balances rows, not their row_count values. Copying a row is much cheaper than
# sorting it, so counts up to this size still keep the tasks roughly balanced.
_COPIES_PER_SORTED_ROW = 32

# Hashes the row together with its source partition ID to spread duplicate rows. It is independent
# of row order, so a task retried after an executor loss assigns each row the same salt.
_SALT_HASH = "xxhash64(*, spark_partition_id())"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits for hot key rows.

    This exceeds the shuffle partition count because some splits hash to the same partition.
    """
    return _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys, each mapped to its number of splits.

    These only affect partitioning. A false negative or false positive costs performance but never
    changes a result.
    """

    columns: tuple[str, ...]
    parts: Mapping[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], above: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling the key columns in one pass. Null counts as a regular key.

        A key is hot if its estimated row count exceeds ``above``, which defaults to the session
        setting. The number of keys is capped at the shuffle partition count, since any further key
        is smaller than an average partition.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        threshold = above or get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        sampled = df.selectExpr(f"{_hash_columns(columns)} AS fingerprint").sample(
            fraction, 0
        )
        key_sizes = aggregate(sampled, ["fingerprint"], size=f"count(*) / {fraction}D")
        top_keys = (
            key_sizes.where(f"size > {threshold}")
            .orderBy(desc("size"))
            .take(num_partitions)
        )
        max_splits = get_max_splits(df.sparkSession)
        splits = {
            key_hash: min(ceil(size / threshold), max_splits)
            for key_hash, size in top_keys
        }
        return cls(tuple(columns), splits)

    def __bool__(self) -> bool:
        return bool(self.parts)

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        return f"{_hash_columns(self.columns)} IN ({hashes_sql})"

    @property
    def part_count(self) -> str:
        """SQL expression for the number of splits of a row's hot key."""
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.parts.items()
        )
        return f"map({entries})[{_hash_columns(self.columns)}]"


def _hash_columns(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    condition: str = "true",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Rows with a hot key are salted across several tasks, and the matching lookup rows are replicated
    for each salt. Adaptive query execution cannot handle this skew when the lookup comes directly
    from an aggregation, which is the usual case here. Pass ``hot`` if the same hot keys can be
    detected on a cheaper DataFrame, and ``condition`` for a join predicate beyond key equality.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if any(df.schema[name].dataType != lookup.schema[name].dataType for name in on):
        raise ValueError(f"{on} must have the same types on both sides to hash alike")
    hot = HotKeys.of(df, on) if hot is None else hot
    if hot:
        row_salt = f"if({hot.is_hot}, pmod({_SALT_HASH}, {hot.part_count}), 0)"
        lookup_salts = (
            f"explode(sequence(0L, if({hot.is_hot}, {hot.part_count} - 1L, 0L)))"
        )
        df = df.selectExpr("*", f"{row_salt} AS _salt")
        lookup = lookup.selectExpr("*", f"{lookup_salts} AS _salt")
        on = [*on, "_salt"]
    key_aliases = {name: f"_lookup_{name}" for name in on}
    key_condition = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    join_condition = expr(f"{key_condition} AND ({condition})")
    joined = df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how)
    return joined.drop("_salt", *key_aliases.values())


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a narrow ``lookup`` if it is within the row limit; otherwise use a salted join."""
    if len(lookup.selectExpr("1").take(_MAX_BROADCAST_ROWS + 1)) <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def with_unit_row_count(df: DataFrame) -> DataFrame:
    """Add a ``row_count`` column set to 1."""
    return df.selectExpr("*", "1L AS row_count")


def repeat_rows(counts: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Explode each row into ``row_count`` copies and drop that column.

    Large counts are split into chunks and repartitioned before they are exploded. With
    ``order_by`` the result is sorted, and the copies of one row may span several partitions.
    """
    spark = counts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    chunks = _split_row_counts(
        counts.where("row_count > 0"), get_hot_key_threshold(spark), "_chunk"
    ).repartition(num_partitions)
    if order_by:
        subchunks = _split_row_counts(chunks, _COPIES_PER_SORTED_ROW, "_piece")
        salted = subchunks.selectExpr(
            "*", f"pmod(xxhash64(*), {num_partitions}) AS _tie"
        )
        partitioned = salted.drop("_chunk", "_piece").repartitionByRange(
            num_partitions, *order_by, "_tie"
        )
        chunks = partitioned.drop("_tie").sortWithinPartitions(*order_by)
    exploded = chunks.selectExpr(
        "*", "explode(array_repeat(0, int(row_count))) AS _copy"
    )
    return exploded.drop("row_count", "_chunk", "_copy")


def _split_row_counts(
    counts: DataFrame, max_count: int, offset_column: str
) -> DataFrame:
    """Split rows into chunks of ``row_count <= max_count``, identified by ``offset_column``."""
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0L, row_count - 1L, {max_count}L)) AS {offset_column}"
    )
    return chunks.withColumn(
        "row_count", expr(f"least(row_count - {offset_column}, {max_count})")
    )
