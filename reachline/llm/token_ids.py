"""Tokenization with the tokenizers library, cached to encode each distinct word once per task."""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reachline.llm.batches import (
    CachingWordEncoder,
    build_binary_array,
    byte_pair_indices,
    flatten_bytes,
    flatten_lists,
    lists,
    lengths_to_offsets,
    slice_batches,
)
from reachline.llm.documents import with_doc_keys

TOKEN_ID_DTYPE = "<u2"

_SLICE_BYTES = 8 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Latin, Greek and Cyrillic words, which the pre-tokenizer never splits in any Unicode version.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, dtype: str = TOKEN_ID_DTYPE
) -> DataFrame:
    """Return ``(doc_id, ids)`` with the library's encoding of each full text plus ``end_id``.

    ``ids`` holds the bytes of a NumPy array of ``dtype``. The library adds no special tokens.
    ``tokenizer_file`` is read on the driver. Edge-case rows are handled as described in
    ``documents``, so a null or empty text yields only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    if max(end_id, *vocabulary.values()) > np.iinfo(dtype).max:
        raise ValueError(f"the ids of {tokenizer_file} do not fit into {dtype}")
    settings = json.loads(tokenizer_json)
    word_tokenizer = (
        _ByteLevelWordTokenizer(settings, vocabulary)
        if _is_plain_byte_level_bpe(settings)
        else None
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_encoder = CachingWordEncoder(
            lambda uncached_words: word_tokenizer.encode(tokenizer, uncached_words)
        )
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            if word_tokenizer:
                data, offsets = flatten_bytes(batch["text"])
                encoded = word_encoder.encode(
                    data, offsets, word_tokenizer.starts(data, offsets)
                )
            else:
                texts = batch["text"].to_pylist()
                encoded = pa.array([_ids(tokenizer, [text]) for text in texts])
            ids, offsets = flatten_lists(encoded)
            ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            packed_ids = build_binary_array(
                ids.view(np.uint8), (offsets + np.arange(len(offsets))) * ids.itemsize
            )
            yield pa.record_batch(
                [batch["doc_id"], packed_ids.cast(pa.binary())], ["doc_id", "ids"]
            )

    return (
        with_doc_keys(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_batches, "doc_id long, ids binary")
    )


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE. Others must encode whole texts."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_model_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not settings["normalizer"]
        and all(
            token["content"].startswith("<")
            and token["content"].isascii()
            and not any(map(token.get, unsupported_token_options))
            for token in settings["added_tokens"]
        )
    )


def _ids(tokenizer: Tokenizer, inputs: Iterable, **options: bool) -> np.ndarray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False, **options)
    return np.fromiter(
        chain.from_iterable(encode([item])[0].ids for item in inputs), np.int32
    )


class _ByteLevelWordTokenizer:
    """Splits text at boundaries that do not change its byte-level BPE ids, and encodes the parts.

    The pre-tokenizer regex always splits before the last whitespace character preceding a word, and
    between an ASCII letter and an ASCII non-letter. Around an accented letter it behaves the same
    with or without an extra split, so one is made wherever no token contains the byte pair. Text is
    never split next to or inside a possible added token.
    """

    def __init__(self, settings: dict, vocabulary: dict[str, int]):
        # The vocabulary maps printable bytes to themselves and the rest to U+0100 onwards.
        byte_values = np.arange(256)
        is_remapped = ~np.isin(byte_values, list(map(ord, ByteLevel.alphabet())))
        self._symbols = np.where(
            is_remapped, 255 + np.cumsum(is_remapped), byte_values
        ).astype("<u2")
        symbols = list(map(chr, self._symbols))
        vocab_pairs = {pair for token in vocabulary for pair in zip(token, token[1:])}
        never_merged = np.array(
            [
                [(left, right) not in vocab_pairs for right in symbols]
                for left in symbols
            ]
        )

        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._separates = never_merged[0].all() and never_merged[:, 0].all()
        self._separator_id = vocabulary[symbols[0]]

        is_letter = np.array([bytes([value]).isalpha() for value in byte_values])
        is_visible = (byte_values > ord(" ")) & ~np.isin(
            byte_values, list(_UNICODE_SPACE_LEAD_BYTES)
        )
        split_before = np.outer(np.isin(byte_values, list(b" \t\n\r")), is_visible)
        split_between = is_letter[:, None] & (
            ~is_letter & (byte_values < 0x80)
            | never_merged & is_visible & (byte_values >= 0xC0)
        )
        split_after_accent = never_merged & is_visible & (byte_values != ord("'"))
        for token in settings["added_tokens"]:
            token_bytes = list(token["content"].encode())
            split_before[:, token_bytes[0]] = split_before[token_bytes] = split_between[
                token_bytes[:-1], token_bytes[1:]
            ] = False
        self._cuts = (split_before + 2 * split_between + 4 * split_after_accent).astype(
            np.uint8
        )

    def starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_flags = self._cuts.take(byte_pair_indices(data))
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = split_flags & 1
        # Ignore byte pairs that span two texts.
        is_start[offsets[offsets > 0] - 1] = False
        is_start[1:] |= split_flags & 2 > 0
        is_start[2:] |= (
            (split_flags[1:] & 4 > 0) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        return is_start

    def encode(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._separates
        parts = [
            self._merged(Tokenizer(tokenizer.model), words.filter(is_plain)),
            self._split_and_merged(tokenizer, words.filter(~is_plain)),
        ]
        take_indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(take_indices)

    def _merged(self, model: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode plain words in NUL-delimited batches; they need only the BPE merges."""
        data, offsets = flatten_bytes(words)
        symbol_text = (
            self._symbols.take(np.insert(data, offsets[1:], 0))
            .tobytes()
            .decode("utf-16-le")
        )
        bounds = [
            *(offsets + np.arange(len(offsets)))[:-1:32].tolist(),
            len(symbol_text),
        ]
        ids = _ids(model, (symbol_text[start:end] for start, end in pairwise(bounds)))
        separator_indices = np.flatnonzero(ids == self._separator_id)
        return lists(
            np.delete(ids, separator_indices),
            np.append(0, separator_indices - np.arange(len(separator_indices))),
        )

    def _split_and_merged(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        strings = words.cast(pa.large_string()).to_pylist()
        ids = _ids(tokenizer, map(list, batched(strings, 128)), is_pretokenized=True)
        return lists(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )
