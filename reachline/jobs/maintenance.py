"""Table maintenance that preserves read performance in a long-lived warehouse."""

from reachline.sources.warehouse import Warehouse


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Compact a table built from many small loads into one folder of evenly sized files."""
    with warehouse.transaction() as changes:
        partition_column = changes.partition_column(table)
        rebalanced_df = changes.read(table).hint(
            "rebalance", *([partition_column] if partition_column else [])
        )
        changes.replace(table, rebalanced_df, partition_column)
