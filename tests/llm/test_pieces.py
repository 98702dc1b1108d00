"""Test that the Viterbi encoder matches SentencePiece token IDs and that decoding round-trips."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reachline.llm.pieces import SPACE_MARKER, decode_pieces, encode_pieces, load_model
from reachline.llm.tables import PIECE_MODEL_FILE, get_vocabulary_path
from reachline.operators.frames import literal_table
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_ids_match_sentencepiece_and_round_trip(spark, model_file, library):
    rng = random.Random(3)
    pieces = [library.id_to_piece(n) for n in range(259, len(library))]
    texts = [
        "".join(rng.choices(pieces[:limit], k=40)) for limit in (300, 3000, None) * 300
    ]
    texts += [
        " ".join(pieces),
        "<s> </s> <unk> <0x41>",
        "x" * 5000,
        "ab" * 700 + "\U000e0001",
    ]
    texts += [
        f"a{unit * count}b"
        for unit in (" ", "-", "=", "a", " \n")
        for count in range(70)
    ]
    docs = [*enumerate(texts), *make_edge_case_docs()]

    actual = decode_pieces(
        encode_pieces(make_docs_df(spark, docs), model_file), model_file
    ).collect()
    expected = [
        (doc_id, text or "", library.encode(text or "")) for doc_id, text in docs
    ]
    assert_same_rows(
        [(doc_id, count, text, *ids) for doc_id, count, ids, text in actual],
        [
            (doc_id, len(ids), text.replace(SPACE_MARKER, " "), *ids)
            for doc_id, text, ids in expected
        ],
    )


def test_unigram_model_selects_most_likely_segmentation(spark, model_file, tmp_path):
    # Give the public model's pieces synthetic log probabilities, in multiples of 1/8 so sums are exact.
    model = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(5)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.randrange(8, 120) / 8
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    docs = [(n, make_random_text(n, 40) + " \U0001f9ff  日本") for n in range(100)]
    actual = encode_pieces(make_docs_df(spark, docs), str(path)).collect()
    assert {row.doc_id: row.ids for row in actual} == {
        n: reference_tokenizer.encode(text) for n, text in docs
    }


def test_decodes_special_and_invalid_ids(spark, model_file, library):
    word_id, space_byte_id, lead_byte_id = map(
        library.piece_to_id, ["▁the", "<0x20>", "<0xE2>"]
    )
    in_vocab_sequences = [
        [1, word_id, word_id, 2],
        [space_byte_id, word_id],
        [word_id, lead_byte_id],
        [word_id, 0],
        [1, 2],
        [],
    ]
    cases = [(ids, library.decode(ids)) for ids in in_vocab_sequences]
    cases += [
        (None, ""),
        ([word_id, None, -1, 10**6], library.decode([word_id, 0, 0, 0])),
    ]
    encoded_df = literal_table(spark, cases, "ids array<int>, expected string")
    for row in decode_pieces(
        encoded_df.selectExpr("*", "0 AS text"), model_file
    ).collect():
        assert row.text == row.expected


def test_rejects_models_with_lossy_normalization(model_file, tmp_path):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalisation"):
        load_model(str(path))
