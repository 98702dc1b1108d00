"""Helpers for locating the tables and vocabulary files used by the corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from reachline.sources.raw import get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in a data directory."""
    return spark.read.parquet(get_table_path(folder, table))


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
