"""Per-document text statistics used by quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import count_true, from_lists, row_indices
from reelmart.llm.words import Words, mix_hashes, window_hashes

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines that have a word",
    "n_capitals": "letters from A to Z",
    "n_non_letters": "ASCII digits and punctuation",
}

_SYMBOL, _CAPITAL, _NON_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (
        "#*$%&|<>",
        string.ascii_uppercase,
        string.digits + string.punctuation,
    )
)
_REPEAT_WORDS = 3


def text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `STATISTICS` for each text, in declaration order. All counts are 0 for null text."""
    words = Words(texts)
    lines, distinct_lines = _line_counts(texts)
    excluded_bytes = count_true(
        ~words.in_word | (words.data >> 6 == 0b10), words.byte_offsets
    )
    symbols, capitals, non_letters = (
        count_true(char_class[words.data], words.byte_offsets)
        for char_class in (_SYMBOL, _CAPITAL, _NON_LETTER)
    )
    word_chars = np.diff(words.byte_offsets) - excluded_bytes
    dup_lines = lines - distinct_lines
    return [
        words.counts,
        word_chars,
        symbols,
        dup_lines,
        _count_repeated_words(words),
        lines,
        capitals,
        non_letters,
    ]


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines, offsets = from_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    line_keys = (
        row_indices(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return count_true(has_word, offsets), np.bincount(
        np.unique(line_keys[has_word]) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    # Include the text index in each word's hash, so n-grams only match within the same text.
    word_hashes = mix_hashes(
        (row_indices(words.offsets) << 32 | words.vocabulary()[1]).view(np.uint64)
    )
    starts = words.window_starts(_REPEAT_WORDS)
    ngram_hashes = window_hashes(word_hashes, _REPEAT_WORDS)[starts]
    ordered = np.sort(ngram_hashes)
    is_repeated = pc.is_in(
        ngram_hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)
    in_repeated_ngram = np.zeros(len(words), bool)
    in_repeated_ngram[starts[is_repeated, None] + np.arange(_REPEAT_WORDS)] = True
    return count_true(in_repeated_ngram, words.offsets)
