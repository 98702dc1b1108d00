"""Test token IDs against the tokenizers library, Huffman code optimality and file round trips."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from reachline.llm.huffman import HuffmanCode, compute_code_lengths
from reachline.llm.tables import BYTE_BPE_FILE, get_vocabulary_path
from reachline.llm.token_files import read_token_files, write_token_files
from reachline.llm.token_ids import tokenize
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs


def create_packed_tokens_df(spark, docs, dtype):
    rows = [
        (doc_id, None if ids is None else np.array(ids, dtype).tobytes())
        for doc_id, ids in docs
    ]
    return literal_table(spark, rows, "doc_id long, ids binary")


def read_token_file(spark, path, dtype):
    rows = read_token_files(spark, str(path), dtype).collect()
    return [
        Row(doc_id=doc_id, start=start, ids=np.frombuffer(ids, dtype).tolist())
        for doc_id, start, ids in rows
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(5)
    fragments = [
        *"the I 's 'll ' s . ,. 12 é 語 \U0001f600 <|endoftext|> < | Ġ".split()
    ]
    fragments += [*" \n\n\t\r\x0b\x1c\x85  　", " ", " "]
    fragments += [*"èñßÿ×÷жЯλ٣\u0301\x00e-", "tion", "ré"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(4000)
    ]
    docs += make_edge_case_docs()
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    actual = tokenize(
        make_docs_df(spark, docs), get_vocabulary_path(name), end_id=0
    ).collect()
    assert_same_rows(
        [(doc_id, *np.frombuffer(ids, "<u2").tolist()) for doc_id, ids in actual],
        [
            (
                n,
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                0,
            )
            for n, text in docs
        ],
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_length):
    def count_encoded_bits(lengths):
        return sum(count * int(length) for count, length in zip(counts, lengths))

    candidates = product(range(1, max_length + 1), repeat=len(counts))
    decodable = [
        lengths for lengths in candidates if sum(2.0**-n for n in lengths) <= 1
    ]
    actual = tuple(compute_code_lengths(np.array(counts), max_length))
    assert actual in decodable and count_encoded_bits(actual) == min(
        map(count_encoded_bits, decodable)
    )


def test_codes_are_canonical():
    stream, checkpoints = HuffmanCode(np.array([2, 1, 0, 3, 3])).encode(
        np.array([0, 1, 3, 4]), 2
    )
    assert f"{int.from_bytes(stream):032b}" == ("10" + "0" + "110" + "111").ljust(
        32, "0"
    )
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=300), st.integers(1, 50))
def test_blocks_decode_independently(ids, block_size):
    code = HuffmanCode(compute_code_lengths(np.bincount(ids) ** 4, 9))
    stream, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(stream, checkpoints, block_size, len(ids)).tolist() == ids
    for n in range(len(checkpoints)):
        block = ids[n * block_size : (n + 1) * block_size]
        assert (
            code.decode(stream, checkpoints[n : n + 1], block_size, len(block)).tolist()
            == block
        )


def test_files_store_documents_in_doc_id_order(strained, tmp_path):
    rng = np.random.default_rng(5)
    lengths = [*rng.integers(0, 400, 150), 100_000]
    docs = [
        (int(n), (rng.zipf(1.3, lengths[n]) % 70_000).tolist())
        for n in rng.permutation(151)
    ]
    docs += [docs[0], (7, [1, 2]), (None, [69_999]), (-5, None), (200, [])]
    tokens_df = create_packed_tokens_df(strained, docs, "<u4").selectExpr(
        "*", "0 AS content", "0 AS part"
    )
    write_token_files(
        tokens_df, str(tmp_path), "<u4", 15, block_size=64, segment_tokens=2000
    )

    actual = sorted(read_token_file(strained, tmp_path, "<u4"), key=lambda r: r[1:])
    assert_same_rows(
        [(r.doc_id, *r.ids) for r in actual], [(n, *(ids or ())) for n, ids in docs]
    )
    assert [r.start for r in actual] == [
        0,
        *accumulate(len(r.ids) for r in actual[:-1]),
    ]

    sorted_doc_ids = [*sorted(n for n, _ in docs if n is not None), None]
    tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("segments/*.parquet"))
    ]
    segments = [segment for table in tables for segment in table.to_pylist()]
    assert len(segments) > len(tables) > 1
    assert [n for segment in segments for n in segment["doc_ids"]] == sorted_doc_ids
    assert sum(len(segment["stream"]) for segment in segments) < sum(lengths)


@pytest.mark.parametrize("docs", [[(1, [])], [(1, [0]), (2, [0, 0])]])
def test_round_trips_corpora_with_fewer_than_two_distinct_ids(spark, tmp_path, docs):
    write_token_files(create_packed_tokens_df(spark, docs, "<u2"), str(tmp_path))
    actual = read_token_file(spark, tmp_path, "<u2")
    assert sorted((row.doc_id, row.ids) for row in actual) == docs


def test_rejects_too_many_ids_for_max_code_length():
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(np.ones(9, int), 3)
