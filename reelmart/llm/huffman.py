"""Length-limited canonical Huffman codes for token ids, with batch encoding and decoding."""

from functools import cached_property

import numpy as np

from reelmart.llm.arrays import lengths_to_offsets, run_offsets

# Code length is capped because the decoding table has 2**length entries.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute the optimal code length of each id, limited to `max_bits`. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990). Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    sorted_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[sorted_ids]
    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[sorted_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_shares = 1 << (
            self._longest - lengths[self._ordered_ids].astype(np.int64)
        )

    @cached_property
    def _left_aligned_codes(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered_ids] = lengths_to_offsets(self._table_shares)[:-1]
        return codes << np.uint64(64 - self._longest)

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from each maximum-length bit pattern to the id and length of the code that prefixes it."""
        ids = np.repeat(self._ordered_ids, self._table_shares)
        return ids.astype("<u4"), self.lengths[ids]

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode rows of ids, most significant bit first, starting each row on a byte boundary.

        Returns the encoded bytes, the byte offsets of the rows, and the bit offset of each id's code.
        """
        ids = ids.astype(np.intp)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) >> 3)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], np.diff(offsets)
        )
        # Each code spans at most two 32-bit words. Codes never overlap, so summing them equals a bitwise OR.
        word_indices = bit_offsets >> 5
        run_starts = run_offsets(word_indices)[:-1]
        word_pairs = np.add.reduceat(
            self._left_aligned_codes[ids] >> (bit_offsets & 31).view(np.uint64),
            run_starts,
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[run_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[run_starts] + 1] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, data: bytes, block_starts: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks that begin at bit offsets `block_starts` and contain `block_sizes` ids.

        Blocks are independent, so each step decodes one id from every block in a single vectorized lookup.
        """
        ids_by_pattern, lengths_by_pattern = self._decoding_table
        n_steps = int(block_sizes.max(initial=0))
        # Shorter blocks read past their end; the extra ids are discarded before returning.
        words = np.frombuffer(
            data + bytes(4 * n_steps + 8 - len(data) % 4), ">u4"
        ).astype(np.uint64)
        word_pairs = words[:-1] << np.uint64(32) | words[1:]
        ids = np.empty((n_steps, len(block_sizes)), "<u4")
        bit_offsets = block_starts.astype(np.int64)
        for step in range(n_steps):
            lookahead = word_pairs[bit_offsets >> 5] << (bit_offsets & 31).view(
                np.uint64
            )
            patterns = (lookahead >> np.uint64(64 - self._longest)).view(np.int64)
            ids[step] = ids_by_pattern[patterns]
            bit_offsets += lengths_by_pattern[patterns]
        return ids.T[np.arange(n_steps) < block_sizes[:, None]]
