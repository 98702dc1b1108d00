"""Helpers for processing Arrow batches of text with NumPy in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 16 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices that hold at most ``max_size`` bytes or list items of ``column``, plus one row.

    Unused memory is released to the OS after each slice. Arrow's pool would otherwise retain it,
    and since Spark keeps idle workers alive, it would count against the executor in later stages.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(length_fn(batch[column]).to_numpy(), dtype=np.int64)
        slice_starts = np.flatnonzero(np.diff(end_offsets // max_size, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a 256 by 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated items and the offsets of a numeric list array without nulls."""
    return values.flatten().to_numpy(), lengths_to_offsets(
        values.value_lengths().to_numpy()
    )


def lists(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from items and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the words, their start bytes, and offsets per text."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = build_binary_array(data[is_word_byte], lengths_to_offsets(ends - starts))
    return words, starts, np.searchsorted(starts, offsets)


class CachingWordEncoder:
    """Encodes texts word by word, caching the result of ``encode_words`` for each distinct word.

    The cache is cleared when its words exceed a fixed size. This affects speed but not results.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text. ``split_mask`` marks bytes that always start a token."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            uncached_words = words.take(misses)
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(uncached_words)]
            )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
