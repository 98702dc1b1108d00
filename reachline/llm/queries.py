"""Report queries that apply each corpus operator to the whole ``documents`` table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reachline.llm import pii
from reachline.llm.decontamination import flag_contaminated
from reachline.llm.documents import split_on_whitespace
from reachline.llm.line_dedup import dedup_lines
from reachline.llm.pieces import encode_pieces
from reachline.llm.quality import evaluate_quality, learn_quality_rules
from reachline.llm.sharding import assign_shards, stored_size
from reachline.llm.simhash import cluster_by_simhash
from reachline.llm.substring_dedup import dedup_substrings
from reachline.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read,
    get_vocabulary_path,
)
from reachline.llm.token_files import read_token_files, write_token_files
from reachline.llm.token_ids import tokenize
from reachline.sources.scratch import create_scratch_folder

NUM_SHARDS = 24
END_TOKEN_ID = 0


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document PII counts, a digest of format spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return pii.find_pii(read(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.FORMAT_PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*pii.FORMAT_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(pii.LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 of the decoded text."""
    model_path = get_vocabulary_path(PIECE_MODEL_FILE)
    decoded_df = encode_pieces(
        read(spark, folder, "documents"), model_path, decode=True
    )
    return decoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its cluster."""
    clusters = cluster_by_simhash(read(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokens = tokenize(
        read(spark, folder, "documents"),
        get_vocabulary_path(BYTE_BPE_FILE),
        END_TOKEN_ID,
    )
    write_token_files(tokens, path)
    return read_token_files(spark, path, "<u4").selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    deduplicated_df = dedup_substrings(read(spark, folder, "documents"))
    digest = sha2(array_join(split_on_whitespace(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps ``benchmark``, by how much, and with which items."""
    return flag_contaminated(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and result under rules learned from ``labels``."""
    docs = read(spark, folder, "documents")
    return evaluate_quality(
        docs, learn_quality_rules(docs, read(spark, folder, "labels"))
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without lines and runs of lines seen earlier in the corpus."""
    return dedup_lines(read(spark, folder, "documents"))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 24 balanced shards, clustered by language, source and size."""
    docs = read(spark, folder, "documents")
    return assign_shards(docs, ["lang", "source", stored_size()], NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
