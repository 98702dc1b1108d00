"""SentencePiece encoding and decoding as shuffle-free scans.

The sentencepiece library is only used to parse the model file. Texts are split into words at the
character boundaries that no piece can span, and each task segments its distinct words with
``viterbi``.
"""

from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from reachline.llm.batches import (
    CachingWordEncoder,
    build_binary_array,
    byte_pair_indices,
    flatten_bytes,
    lists,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from reachline.llm.documents import with_doc_keys
from reachline.llm.viterbi import (
    MergeTransitions,
    PieceHashIndex,
    UnigramTransitions,
    segment,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_IDS_PER_DECODE = 2**20


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids)`` per document, with the same ids as SentencePiece.

    ``model_file`` is read on the driver; see ``load_model`` for the supported models. Edge cases
    follow the rules in ``documents``, so a null or empty text has no ids. With ``decode``, the same
    pass also adds ``text`` as in ``decode_pieces``, so the ids can be verified before use.
    """
    model = load_model(model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder = CachingWordEncoder(model.encode_words)
        for batch in slice_batches(batches, "text"):
            data, offsets = flatten_bytes(model.normalized(batch["text"]))
            ids = word_encoder.encode(data, offsets, model.word_starts(data))
            columns = [batch["doc_id"], ids.value_lengths().cast(pa.int64()), ids]
            encoded_batch = pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])
            if decode:
                encoded_batch = encoded_batch.append_column(
                    "text", model.decode(ids).cast(pa.string())
                )
            yield encoded_batch

    texts = with_doc_keys(docs).select("doc_id", make_valid_utf8("text").alias("text"))
    schema = "doc_id long, n_tokens long, ids array<int>" + (
        ", text string" if decode else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing any existing column of that name.

    This is the inverse of ``encode_pieces``, except that a literal U+2581 decodes to a space. Null
    arrays and control ids decode to an empty string, and invalid UTF-8 bytes become U+FFFD. Null
    and out-of-vocabulary ids are treated as the unknown piece.
    """
    model = load_model(model_file)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        rows_per_chunk = max(
            1, len(ids) * _IDS_PER_DECODE // max(len(ids.flatten()), 1)
        )
        texts = [
            model.decode(ids.slice(start, rows_per_chunk))
            for start in range(0, len(ids), rows_per_chunk)
        ]
        return pa.concat_arrays(texts).cast(pa.binary())

    decoded_bytes = decode(coalesce(col("ids"), array()).cast("array<int>"))
    return encoded_df.withColumn("text", make_valid_utf8(decoded_bytes.cast("string")))


def load_model(model_file: str) -> "PieceModel":
    """Load a BPE or unigram model with byte fallback and no text normalization.

    Other models are lossy and are rejected.
    """
    return _parse_model(Path(model_file).read_bytes())


@cache
def _parse_model(content: bytes) -> "PieceModel":
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = ModelProto.SentencePiece
    transitions_cls = {
        trainer.BPE: MergeTransitions,
        trainer.UNIGRAM: UnigramTransitions,
    }.get(trainer.model_type)
    normalizes_text = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    if (
        not transitions_cls
        or not trainer.byte_fallback
        or normalizes_text
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "need a BPE or unigram model with byte fallback and no normalisation"
        )

    piece_to_id = {}
    byte_ids = np.zeros(256, np.int32)
    surface_forms = []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            text = entry.piece.replace(SPACE_MARKER, " ")
            piece_to_id[text], surface_form = piece_id, text.encode()
        elif entry.type == piece_types.BYTE:
            surface_form = bytes([int(entry.piece.strip("<>"), 16)])
            byte_ids[surface_form[0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surface_form = (
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(
                f"user-defined and unused pieces are not supported: {entry.piece}"
            )
        surface_forms.append(surface_form)

    piece_index = PieceHashIndex(piece_to_id, trainer.unk_id)
    transitions = transitions_cls(
        piece_to_id, [entry.score for entry in model.pieces], piece_index
    )
    return PieceModel(
        piece_index, transitions, surface_forms, byte_ids, normalizer.add_dummy_prefix
    )


class PieceModel:
    """An array-backed SentencePiece vocabulary whose size is independent of the corpus."""

    def __init__(
        self,
        piece_index: PieceHashIndex,
        transitions: UnigramTransitions | MergeTransitions,
        surface_forms: list[bytes],
        byte_ids: np.ndarray,
        add_dummy_prefix: bool,
    ):
        self._keys = piece_index
        self._steps = transitions
        self._byte_ids = byte_ids
        self._leading_space = add_dummy_prefix
        self._size = len(surface_forms)

        # The second half of the table holds each piece as decoded at the start of a text, with the
        # dummy prefix space removed.
        initial_forms = [
            piece.removeprefix(b" " * add_dummy_prefix) for piece in surface_forms
        ]
        initial_forms[byte_ids[ord(" ")]] = b" "
        self._spellings = pa.array(surface_forms + initial_forms, pa.large_binary())
        self._silent = np.array([not piece for piece in surface_forms])

        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in surface_forms for pair in zip(piece, piece[1:])
        }:
            self._never_joined[left_byte, right_byte] = False

    def normalized(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " * self._leading_space)
        return pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the character starts that no piece can join to the preceding byte."""
        starts = np.ones(len(data), bool)
        # Unlike ``take``, indexing does not first upcast every index to eight bytes.
        starts[1:] = self._never_joined.ravel()[byte_pair_indices(data)]
        return starts

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        character_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_offsets = np.searchsorted(character_offsets, offsets)
        lengths = np.diff(word_offsets)

        is_piece_end = np.empty(len(code_points), bool)
        piece_ids = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            indices = word_offsets[:-1][lengths == length, None] + np.arange(length)
            is_piece_end[indices], piece_ids[indices] = segment(
                code_points[indices], self._keys, self._steps
            )

        # Byte fallback: an unknown character is encoded as one id per UTF-8 byte.
        unknown_indices = np.flatnonzero(
            is_piece_end & (piece_ids == self._keys.unknown)
        )
        counts = is_piece_end.astype(np.int64)
        counts[unknown_indices] = np.diff(character_offsets)[unknown_indices]
        ids = np.repeat(piece_ids, counts)
        unknown_bytes = data[
            concat_ranges(character_offsets[unknown_indices], counts[unknown_indices])
        ]
        ids[ids == self._keys.unknown] = self._byte_ids[unknown_bytes]
        return lists(ids, lengths_to_offsets(counts)[word_offsets])

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(self._keys.unknown).to_numpy()
        offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._keys.unknown)
        non_empty_indices = np.append(np.flatnonzero(~self._silent.take(ids)), len(ids))
        first_non_empty = non_empty_indices[
            np.searchsorted(non_empty_indices, offsets[:-1])
        ]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size
        data, piece_offsets = flatten_bytes(self._spellings.take(ids))
        return build_binary_array(data, piece_offsets[offsets])
