"""Vectorized Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

Words of equal length form the rows of a matrix and are processed one character position at a time.
At each position, the hashes of the substrings ending there are looked up in a sorted piece index,
and the highest-scoring match sets each word's backpointer.

A unigram model scores a transition by the piece's log probability. A BPE model has only merge
priorities, but its output is the unique segmentation in which no two adjacent pieces would have
merged across their boundary (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
A BPE transition therefore scores zero if the piece may follow the previous one, and -inf otherwise.
"""

from collections.abc import Mapping, Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 20

# A unigram model scores an unknown character this far below the rarest piece's log probability.
_UNKNOWN_PENALTY = 10


def _hash(text: str) -> int:
    value = 0
    for character in reversed(text):
        value = (value + ord(character) + 1) * _HASH_BASE % 2**64
    return value


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


class PieceHashIndex:
    """Sorted hash index of all pieces and their suffixes. A miss means no longer piece can match."""

    def __init__(self, ids: Mapping[str, int], unknown_id: int):
        suffixes = {piece[start:] for piece in ids for start in range(len(piece))}
        entries = sorted(
            (_hash(suffix), ids.get(suffix, unknown_id)) for suffix in suffixes
        )
        self._keys = np.array([key for key, _ in entries] + [2**64 - 1], np.uint64)
        self._ids = np.array(
            [piece_id for _, piece_id in entries] + [unknown_id], np.int32
        )
        self._first = np.searchsorted(
            _hash_to_slots(self._keys), np.arange(2**_SLOT_BITS)
        ).astype(np.int32)
        self.unknown = unknown_id

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hash is indexed, and its piece ID (``unknown`` if it is no piece)."""
        positions = self._first.take(_hash_to_slots(hashes)).astype(np.int64)
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < hashes[pending]]
        found = self._keys.take(positions) == hashes
        return found, np.where(found, self._ids.take(positions), self.unknown)


class UnigramTransitions:
    """Scores a piece by its log probability, independent of the previous piece."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], index: PieceHashIndex
    ):
        self._scores = np.array(scores, np.float32)
        self._scores[index.unknown] = (
            self._scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        )

    def score(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores.take(piece_ids)


class MergeTransitions:
    """Allows two adjacent pieces only if BPE on their concatenation yields exactly those two."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], index: PieceHashIndex
    ):
        self._keys = index
        self._priority = np.array(scores, np.float32)
        self._priority[index.unknown] = -np.inf
        self._hashes, self._powers = np.ones((2, len(scores)), np.uint64)

        # Merge history per piece: first symbol, last symbol and next merge priority at each step.
        history = [(index.unknown, index.unknown, -np.inf)]
        self._history_of = np.zeros(len(scores), np.int64)
        for piece, piece_id in ids.items():
            self._hashes[piece_id] = _hash(piece)
            self._powers[piece_id] = pow(_HASH_BASE, len(piece), 2**64)
            self._history_of[piece_id] = len(history)
            history += _trace_merges(piece, ids, scores, index.unknown)
        self._leftmost, self._rightmost, self._next_merge = map(np.array, zip(*history))
        self._asked = self._answers = None

    def score(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self._asked is None:
            self._asked = np.zeros(2**_SLOT_BITS, np.uint64)
            self._answers = np.zeros(2**_SLOT_BITS, np.float32)
        cache_keys = ((prev_ids.astype(np.int64) + 1) << 32 | piece_ids).view(
            np.uint64
        ) * np.uint64(_HASH_BASE)
        slots = _hash_to_slots(cache_keys)
        scores = self._answers.take(slots)
        misses = np.flatnonzero(self._asked.take(slots) != cache_keys)
        if len(misses):
            scores[misses] = np.where(
                self._stay_apart(prev_ids[misses], piece_ids[misses]), 0, -np.inf
            )
            self._asked[slots[misses]], self._answers[slots[misses]] = (
                cache_keys[misses],
                scores[misses],
            )
        return scores

    def _stay_apart(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces forms without a merge across its boundary.

        Replays both merge histories in priority order, leftmost first on ties.
        """
        compatible = np.zeros(len(piece_ids), bool)
        rows = np.arange(len(piece_ids))
        left = self._history_of[prev_ids]
        right = self._history_of[piece_ids]
        while len(rows):
            last = self._rightmost[left]
            first = self._leftmost[right]
            boundary_hashes = (
                self._hashes[last] + self._powers[last] * self._hashes[first]
            )
            _, merged_ids = self._keys.probe(boundary_hashes)
            known = (last != self._keys.unknown) & (first != self._keys.unknown)
            boundary_priority = np.where(known, self._priority[merged_ids], -np.inf)
            left_priority = self._next_merge[left]
            right_priority = self._next_merge[right]
            boundary_intact = (boundary_priority <= left_priority) | (
                boundary_priority < right_priority
            )
            has_next_merge = np.maximum(left_priority, right_priority) > -np.inf
            compatible[rows] = (
                boundary_intact & ~has_next_merge & (first == piece_ids[rows])
            )
            active = boundary_intact & has_next_merge
            left_first = (left_priority >= right_priority)[active]
            rows = rows[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return compatible


def _trace_merges(
    piece: str, ids: Mapping[str, int], scores: Sequence[float], unknown_id: int
) -> list[tuple[int, int, float]]:
    symbols, history = list(piece), []
    while True:
        bigrams = enumerate(map(str.__add__, symbols, symbols[1:]))
        merges = [(scores[ids[text]], -pos) for pos, text in bigrams if text in ids]
        priority, neg_pos = max(merges, default=(-np.inf, 0))
        history.append(
            (
                ids.get(symbols[0], unknown_id),
                ids.get(symbols[-1], unknown_id),
                priority,
            )
        )
        if not merges:
            return history
        symbols[-neg_pos : 2 - neg_pos] = [symbols[-neg_pos] + symbols[1 - neg_pos]]


def segment(
    words: np.ndarray,
    index: PieceHashIndex,
    transitions: UnigramTransitions | MergeTransitions,
) -> tuple[np.ndarray, np.ndarray]:
    """Segment a matrix of code points, one word per row.

    Returns two arrays shaped like ``words``: a mask of the positions where a piece on the best path
    ends, and the piece IDs at those positions. A character that no piece covers maps to ``unknown``.
    """
    num_words, length = words.shape
    characters = np.ascontiguousarray(words.T, np.uint64) + 1
    best_scores = np.full((length + 1, num_words), -np.inf, np.float32)
    best_scores[0] = 0
    last_piece = np.full((length + 1, num_words), index.unknown, np.int32)
    backpointers = np.zeros((length + 1, num_words), np.int32)
    all_rows = np.arange(num_words)

    for end in range(1, length + 1):
        rows = all_rows
        hashes = np.zeros(num_words, np.uint64)
        for start in range(end - 1, -1, -1):
            hashes = (hashes + characters[start].take(rows)) * np.uint64(_HASH_BASE)
            found, piece_ids = index.probe(hashes)
            candidates = np.flatnonzero(
                (piece_ids != index.unknown) | (start == end - 1)
            )
            word_idx = rows.take(candidates)
            piece_ids = piece_ids.take(candidates)
            scores = best_scores[start].take(word_idx) + transitions.score(
                last_piece[start].take(word_idx), piece_ids
            )
            improved = np.flatnonzero(scores >= best_scores[end].take(word_idx))
            word_idx = word_idx.take(improved)
            (
                best_scores[end][word_idx],
                last_piece[end][word_idx],
                backpointers[end][word_idx],
            ) = (scores[improved], piece_ids[improved], start)
            rows, hashes = rows[found], hashes[found]
            if not len(rows):
                break

    on_path = np.zeros((length + 1, num_words), bool)
    rows, ends = all_rows, np.full(num_words, length)
    while len(rows):
        on_path[ends, rows] = True
        ends = backpointers[ends, rows]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return on_path[1:].T, last_piece[1:].T
