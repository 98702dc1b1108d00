"""Ready-to-run queries, each taking a SparkSession and a folder of Parquet tables.

Each module has a companion ``_sql`` module with a straightforward, row-level reference
implementation in DuckDB SQL. The tests compare the results of the two.
"""
