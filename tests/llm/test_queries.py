"""Test the report queries and the pipeline on sample tables, edge-case rows and empty tables."""

import hashlib
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from reachline.llm import queries, queries_sql
from reachline.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read,
    get_vocabulary_path,
)
from reachline.operators.actions import map_concurrently
from reachline.operators.frames import literal_table
from reachline.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text
from tests.llm.test_pii import REFERENCE_PATTERNS, find_reference_spans
from tests.llm.test_simhash import brute_force_groups

QUERIES = [
    queries.personal_data,
    queries.piece_round_trip,
    queries.near_duplicates,
    queries.token_file_index,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.repeated_lines,
    queries.shard_assignment,
    corpus_pipeline.run,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write_corpus(spark, folder, docs, labels=(), items=()):
    metadata_exprs = [
        "'xx' AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    ]
    tables = {
        "documents": make_docs_df(spark, docs).selectExpr("*", *metadata_exprs),
        "labels": literal_table(spark, labels, "doc_id long, quality int"),
        "benchmark": literal_table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(given_data):
    return str(given_data / "sf0.01")


@pytest.fixture(scope="module")
def sample(folder):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(queries.repeated_lines, queries_sql.REPEATED_LINES, id="lines"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(sql)
        actual_df = query(spark, folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_pii_report(spark, folder, sample):
    expected = []
    for doc_id, text in sample:
        spans = find_reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
            )
        )
    assert_same_rows(
        [row[:6] for row in queries.personal_data(spark, folder).collect()], expected
    )


def test_sentencepiece_report(spark, folder, sample):
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL_FILE)
    )
    actual = queries.piece_round_trip(spark, folder).collect()
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256, *row.ids) for row in actual],
        [
            (doc_id, sha256(text), *reference_tokenizer.encode(text))
            for doc_id, text in sample
        ],
    )


def test_near_duplicate_report(spark, folder, sample):
    fingerprints, representatives = brute_force_groups(sample)
    expected = [
        (doc[0], f"{fingerprints[doc]:016x}", representatives[doc][0]) for doc in sample
    ]
    assert_same_rows(queries.near_duplicates(spark, folder), expected)


def test_token_file_report(spark, folder, sample):
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    encodings = reference_tokenizer.encode_batch(
        [text for _, text in sample], add_special_tokens=False
    )
    token_ids = [[*encoding.ids, 0] for encoding in encodings]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(
            sample, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert_same_rows(queries.token_file_index(spark, folder), expected)


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_corpus_dir = write_corpus(spark, tmp_path, [])
    assert not any(
        map_concurrently(
            spark, lambda query: query(spark, empty_corpus_dir).collect(), QUERIES
        )
    )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    footer = make_random_text(100, 36)
    question = make_random_text(101, 20)
    long_text = make_random_text(102, 3000)
    docs = [
        (n, make_random_text(n, 80).upper() if n < 9 else make_random_text(n, 80))
        for n in range(30)
    ]
    docs += [
        (30, f"{make_random_text(30, 60)}\n{footer}"),
        (31, f"{make_random_text(31, 60)}\n{footer}"),
        (32, long_text),
        (33, long_text.replace("\n", " ") + " amended"),
        (34, f"{make_random_text(34, 60)} {question}"),
        (35, make_random_text(35, 80).upper()),
        *make_edge_case_docs(),
    ]
    labels = [(n, int(n >= 9)) for n in range(30)]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, labels, [(1, question), (None, None)]
    )

    expected_dropped_ids = {
        "quality_rules": [*range(9), 35, 9000, 9001, 9002, 9003, 9004, None],
        "line_dedup": [9008, None],
        "simhash_near_dedup": [33, 9006],
        "decontamination": [34],
    }
    docs_df = read(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        assert_same_rows(
            dropped_df, [(doc_id,) for doc_id in expected_dropped_ids[name]]
        )
        docs_df = filtered_df

    trimmed_row = docs_df.where("doc_id = 31").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        make_random_text(31, 60),
        len(make_random_text(31, 60)),
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL_FILE)
    )
    assert_same_rows(
        [
            (row.doc_id, *row.ids)
            for row in corpus_pipeline.run(spark, corpus_dir).collect()
        ],
        [
            (row.doc_id, *reference_tokenizer.encode(row.text))
            for row in docs_df.collect()
        ],
    )


def test_final_pipeline_stage_round_trips_text(spark, tmp_path):
    docs = [(1, make_random_text(1, 40)), (2, "日本語 \U0001f600"), (3, ""), (4, None)]
    encoded_df = corpus_pipeline.sentencepiece_encoding(
        spark, make_docs_df(spark, docs), str(tmp_path)
    )
    assert_same_rows(
        encoded_df.select("doc_id", "decoded_sha256"),
        [(doc_id, sha256(text or "")) for doc_id, text in docs],
    )
