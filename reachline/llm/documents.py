"""The document schema and the column expressions shared by all corpus operators.

A documents table has an integer ``doc_id`` and a ``text``. Every operator follows these rules:

* Null text is treated as an empty string. Texts are never truncated, regardless of length.
* Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
* Rows with the same id and text are duplicates of one document. Each gets the same result, and
  neither is ordered before the other.
* Other columns are ignored, whatever their names. Filters pass them through unchanged.
* An empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"

# The composite key that identifies and orders documents; neither column is ever null.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"[\x20\x09-\x0D]+"), "")


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a non-null ``text``, ``DOC_KEY_COLUMNS`` and the input as struct ``row``.

    Nesting the input prevents name collisions with intermediate columns. Spark prunes the struct
    from plans that do not use it.
    """
    doc_id = col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc_key"),
        xxhash64(text_or_empty()).alias("text_key"),
        struct("*").alias("row"),
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    The optimizer inlines a plain column's expression into later filters and lambdas, which could
    re-split a text for every word. Wrapping the expressions in a generator prevents that.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*aliased_columns))))


def index_sequence(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
