"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences yield every residue. For
any two start positions of a passage, there is therefore a shift smaller than the period that moves
both into the cover (Burkhardt and Kärkkäinen, CPM 2003). Hashing short *anchors* only at those
positions (4 out of 13 for 20-word windows) is enough to find every duplicate window.

1. Hash the anchors and keep those that occur more than once.
2. Extend each shared anchor to the full windows that contain it, and mark all but the first
   occurrence of each window. Text without a shared anchor is never hashed at every position.
3. Remove the marked words.

Occurrences are never joined pairwise. Each task resolves duplicates within its own batch and
shuffles only one occurrence per hash on that key, so even a passage that appears in a third of the
corpus causes no partition skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from reachline.llm.batches import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    split_words,
)
from reachline.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from reachline.sources.scratch import materialize, releasing_shuffles

WINDOW_WORDS = 20

# Minimal difference covers by period: each non-zero residue occurs as a difference exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Shorter anchors would match by chance too often to be worth extending.
_MIN_ANCHOR_WORDS = 6

# Anchors reference their document by a short hash tag. A collision only extends extra anchors.
_NUM_TAGS = 2**40


def dedup_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, text, n_words, n_removed)`` per document.

    A word is removed, along with its trailing whitespace, if it is part of ``window`` consecutive
    words that also occur in an earlier document or earlier in the same one. Windows are taken from
    the original input and compared by a 96-bit hash. Edge-case rows are handled as described in
    ``documents``; a null text is returned as an empty string.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    period = max(
        p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= _MIN_ANCHOR_WORDS
    )
    tag = pmod(xxhash64(*DOC_KEY_COLUMNS), lit(_NUM_TAGS))
    tagged_docs = with_doc_keys(docs).drop("row").withColumn("tag", tag)
    with releasing_shuffles(docs.sparkSession):
        anchors = materialize(_find_shared_anchors(tagged_docs, window, period))
    duplicates = _find_duplicate_windows(
        tagged_docs.join(anchors, "tag", "left"), window, period
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_windows(batch, window) for batch in slice_batches(batches, "text")
        )

    # Keep the tag as the only equi-join key so that both joins reuse one shuffle of the texts.
    duplicates = duplicates.select(
        tag.alias("owner_tag"), struct(*DOC_KEY_COLUMNS).alias("owner"), "starts"
    )
    same_document = struct(*DOC_KEY_COLUMNS).between(col("owner"), col("owner"))
    marked_docs = tagged_docs.join(
        duplicates, (col("tag") == col("owner_tag")) & same_document, "left"
    )
    return marked_docs.mapInArrow(
        remove_duplicates, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_shared_anchors(tagged_docs: DataFrame, window: int, period: int) -> DataFrame:
    """Return, per ``tag``, the ``starts`` of anchors that occur more than once in the corpus."""
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = _Words.of(batch["text"])
            indices = np.flatnonzero(
                in_cover[words.position % period] & (words.remaining >= anchor_length)
            )
            (hashes,) = words.hashes(indices, anchor_length, 1)
            _, first_index, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            is_local_dup = np.ones(len(indices), bool)
            is_local_dup[first_index] = False
            tags = batch["tag"].to_numpy()[words.row[indices]]
            is_shared = is_local_dup.copy()
            is_shared[first_index] = counts > 1
            # In-batch duplicates are already known to be shared, so partition them by document
            # rather than by hash.
            columns = [
                np.where(is_local_dup, tags, hashes),
                words.position[indices],
                tags,
                is_shared,
            ]
            anchor_batch = pa.record_batch(columns, ["hash", "start", "tag", "shared"])
            yield anchor_batch.filter(
                ~_find_redundant_indices(indices, is_local_dup, period, words.row)
            )

    schema = "hash long, start int, tag long, shared boolean"
    anchors = tagged_docs.select("tag", "text").mapInArrow(hash_anchors, schema)
    counted = anchors.withColumn("count", count("*").over(Window.partitionBy("hash")))
    shared_anchors = counted.where("shared OR count > 1")
    return shared_anchors.groupBy("tag").agg(collect_set("start").alias("starts"))


def _find_duplicate_windows(
    docs_with_anchors: DataFrame, window: int, period: int
) -> DataFrame:
    """Return, per document, the ``starts`` of windows around shared anchors that occur earlier."""

    def extend_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_batches = (
            batch.filter(batch["starts"].is_valid()) for batch in batches
        )
        for batch in slice_batches(candidate_batches, "text"):
            batch = batch.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS])
            words = _Words.of(batch["text"])
            is_candidate = words.covered(batch["starts"], 1 - period, 1)
            indices = np.flatnonzero(is_candidate & (words.remaining >= window))
            hashes, checksums = words.hashes(indices, window, 2)
            checksums = (checksums >> 32).astype(np.int32)
            location = [
                *(
                    batch[name].to_numpy()[words.row[indices]]
                    for name in DOC_KEY_COLUMNS
                ),
                words.position[indices],
            ]

            _, first_index, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            first_index = first_index[inverse]
            is_repeat = (checksums == checksums[first_index]) & (
                first_index != np.arange(len(indices))
            )
            is_local_dup = is_repeat & np.any(
                [column != column[first_index] for column in location], axis=0
            )
            partition_keys = [
                np.where(is_local_dup, location[0], hashes),
                np.where(is_local_dup, 0, checksums),
            ]
            windows = pa.record_batch(
                [*partition_keys, *location, is_local_dup], column_names
            )
            # A repeat at the same location comes from a duplicate input row and can be dropped.
            keep_mask = (is_local_dup | ~is_repeat) & ~_find_redundant_indices(
                indices, is_local_dup, window, words.row
            )
            yield windows.filter(keep_mask)

    column_names = ["hash", "check", *DOC_KEY_COLUMNS, "start", "later"]
    schema = (
        "hash long, check int, doc_key long, text_key long, start int, later boolean"
    )
    window_spec = Window.partitionBy("hash", "check").orderBy(*DOC_KEY_COLUMNS, "start")
    ranked = docs_with_anchors.mapInArrow(extend_anchors, schema).withColumn(
        "rank", rank().over(window_spec)
    )
    duplicates = ranked.where("later OR rank > 1")
    return duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("start").alias("starts")
    )


def _find_redundant_indices(
    indices: np.ndarray, selected: np.ndarray, span: int, row_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``selected`` indices that are redundant if each covers ``span`` words.

    Within the same row and block of ``span`` words, the first and last index cover the others.
    """
    same_block = (np.diff(indices[selected] // span) == 0) & (
        np.diff(row_ids[indices[selected]]) == 0
    )
    redundant = np.zeros(len(indices), bool)
    redundant[np.flatnonzero(selected)[1:-1]] = same_block[:-1] & same_block[1:]
    return redundant


def _remove_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    words = _Words.of(batch["text"])
    removed_indices = np.flatnonzero(words.covered(batch["starts"], 0, window))
    row_ids = words.row[removed_indices]
    starts = words.starts[removed_indices]
    sizes = (
        np.minimum(
            np.append(words.starts, len(data))[removed_indices + 1],
            offsets[row_ids + 1],
        )
        - starts
    )
    removed_bytes = np.bincount(row_ids, sizes, len(batch)).astype(np.int64)
    texts = build_binary_array(
        np.delete(data, concat_ranges(starts, sizes)),
        offsets - lengths_to_offsets(removed_bytes),
    )
    columns = {
        "doc_id": batch["doc_id"],
        "text": texts.cast(pa.string()),
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row_ids, minlength=len(batch)),
    }
    return pa.record_batch(columns)


@dataclass(frozen=True)
class _Words:
    """The words of a batch, each with its byte offset, row, position and remaining word count."""

    words: pa.Array
    starts: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    position: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        words, starts, offsets = split_words(texts)
        counts = np.diff(offsets)
        row = np.repeat(np.arange(len(texts)), counts)
        position = concat_ranges(0, counts).astype(np.int32)
        return cls(words, starts, offsets, row, position, counts[row] - position)

    def hashes(self, indices: np.ndarray, length: int, num_hashes: int) -> np.ndarray:
        """Compute ``num_hashes`` independent hashes of the ``length`` words from each index."""
        encoded = self.words.dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        word_hashes = dictionary_hashes.take(encoded.indices.to_numpy())
        totals = np.zeros((num_hashes, len(indices)), np.uint64)
        for step in range(length):
            values = word_hashes[step:].take(indices)
            for seed, total in enumerate(totals):
                total += values * np.uint64(
                    xxh3_64_intdigest(str(step).encode(), seed) | 1
                )
        return totals.view(np.int64)

    def covered(self, positions: pa.ListArray, begin: int, end: int) -> np.ndarray:
        """Return a mask of the words at offsets ``[begin, end)`` from any position in their row."""
        row = np.repeat(
            np.arange(len(positions)), positions.value_lengths().fill_null(0)
        )
        indices = self.offsets[row] + positions.flatten().to_numpy()
        start_counts, end_counts = (
            np.bincount(
                np.clip(indices + step, self.offsets[row], self.offsets[row + 1]),
                minlength=len(self.words) + 1,
            )
            for step in (begin, end)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0
