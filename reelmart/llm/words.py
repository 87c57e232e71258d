"""Vectorized tokenization and hashing of text batches, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import xxhash

from reelmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers from the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_SCRAMBLE = 0xBF58476D1CE4E5B9


class Words:
    """Tokenized texts. Word i is `data[starts[i]:stops[i]]`, and text t spans words `offsets[t]:offsets[t + 1]`."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = from_binary(texts)
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[:-1] & self.in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return to_binary(
            self.data[self.in_word], lengths_to_offsets(self.stops - self.starts)
        ).view(pa.large_string())

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, along with their byte offsets."""
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        joined = np.full(offsets[-1], 0x20, np.uint8)
        joined[is_word_byte] = self.data[self.in_word]
        return joined.tobytes(), offsets

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of n-grams of `length` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of each n-gram of `length` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], self.window_counts(length))


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that similar inputs produce uncorrelated outputs."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_SCRAMBLE)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_STEP)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hashes(left * np.uint64(_STEP) + right)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` consecutive hashes, indexed by start position."""
    sums, window_size = hashes, 1
    for bit in bin(length)[3:]:
        sums = (
            sums[:-window_size] * np.uint64(pow(_STEP, window_size, 1 << 64))
            + sums[window_size:]
        )
        window_size *= 2
        if bit == "1":
            sums = sums[:-1] * np.uint64(_STEP) + hashes[window_size:]
            window_size += 1
    return mix_hashes(sums)
