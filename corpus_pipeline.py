"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns. See
``reachline.llm.documents`` for how nulls, ties, duplicate rows and extra columns are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from reachline.llm.decontamination import drop_contaminated
from reachline.llm.line_dedup import drop_repeated_lines
from reachline.llm.pieces import encode_pieces
from reachline.llm.quality import drop_low_quality, learn_quality_rules
from reachline.llm.simhash import drop_near_duplicates
from reachline.llm.tables import PIECE_MODEL_FILE, read, get_vocabulary_path
from reachline.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or label-derived quality rules, such as null texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents with no lines left, and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each document and return ``(doc_id, n_tokens, ids, decoded_sha256)``.

    Null and empty texts have no token ids. The hash is computed on the text decoded from the ids.
    """
    decoded_df = encode_pieces(docs, get_vocabulary_path(PIECE_MODEL_FILE), decode=True)
    return decoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
