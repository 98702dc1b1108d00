"""Length-limited canonical Huffman codes, with an encoder and a block decoder in NumPy.

Codes are assigned in order of length and then id, so the code lengths fully determine them. Bits
are written most significant first, and streams are zero-padded to a multiple of 32 bits.
"""

import numpy as np

# Bounds the decoder's lookup table, which has one entry per bit pattern of the longest code length.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, at most ``max_bits``, and 0 for unused ids.

    Uses the package-merge algorithm; see Larmore and Hirschberg, "A fast algorithm for optimal
    length-limited Huffman codes" (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} different ids in {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    leaf_flags, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_flags.append(order < len(leaves))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_flags):
        num_selected_leaves = is_leaf[:num_selected].sum()
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from the code length of each id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        pattern_counts = 1 << (self._bits - lengths[sorted_ids].astype(np.int64))

        # Each code is left-aligned in a 64-bit word.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_ids] = (np.cumsum(pattern_counts) - pattern_counts).astype(
            np.uint64
        ) << 64 - self._bits
        self._id_of_pattern = np.repeat(sorted_ids.astype(np.int32), pattern_counts)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids``; return the bitstream and the bit offset of each block."""
        lengths = self._lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths

        # A code spans at most two 32-bit words, and a code starts in every word except the last.
        offsets_in_word = starts.astype(np.uint8) & 31
        shifted_codes = self._codes.take(ids)
        shifted_codes >>= offsets_in_word
        is_first_in_word = np.append(True, offsets_in_word[:-1] + lengths[:-1] >= 32)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(is_first_in_word)
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words[: (ends[-1] + 31) // 32].astype(">u4").tobytes(),
            starts[::block_size],
        )

    def decode(
        self, stream: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the blocks at ``block_offsets`` in lockstep and return the first ``count`` ids."""
        words = np.frombuffer(stream + bytes(4), ">u4").astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]
        positions = block_offsets.astype(np.int64)
        ids = np.empty((min(block_size, count), len(positions)), np.int32)
        for step_ids in ids:
            lookahead = windows.take(positions >> 5, mode="clip") << (
                positions & 31
            ).view(np.uint64)
            step_ids[:] = self._id_of_pattern.take(
                (lookahead >> 64 - self._bits).view(np.int64)
            )
            positions += self._lengths.take(step_ids)
        return ids.T.reshape(-1)[:count]
