"""Dense features for toxicity classification, computed from only the text and a lexicon."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import count_true, reduce_rows, row_indices, run_offsets
from reelmart.llm.words import Words

_LEXICON_FEATURE_NAMES = (
    "strongest",
    "second_strongest",
    "weight",
    "density",
    "strong_density",
)
FEATURES = (
    *(
        f"{term_type}_{name}"
        for term_type in ("word", "stem")
        for name in _LEXICON_FEATURE_NAMES
    ),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "stretched_rate",
    "log_words",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = (
    """you your yours yourself youre u ur du dich dir dein deine ihr euch
    tu toi te ton ta tes vous votre tú ti usted ustedes vosotros""".split()
)
# Leetspeak substitutions used to evade content filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#%_.]+\pL"
_STEM_LENGTH = 5
_STRONG_WEIGHT_THRESHOLD = 0.7
_PROXIMITY_WINDOW = 4
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class Terms:
    """A batch's words normalized to lexicon terms: lowercased, with leetspeak decoded and non-letters removed.

    Each distinct word has a normalized form and a stem (a prefix plus a hyphen), which matches inflections not
    seen in the labelled texts. `places` maps each word occurrence to its index in the distinct-word vocabulary.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.text_of = row_indices(self.words.offsets)
        self.written, self.places = self.words.vocabulary()
        trimmed = pc.utf8_lower(pc.ascii_trim(self.written, string.punctuation))
        is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
        non_alpha = trimmed.filter(is_non_alpha)
        self.is_obfuscated = pc.replace_with_mask(
            is_non_alpha,
            is_non_alpha,
            pc.match_substring_regex(non_alpha, _OBFUSCATION_PATTERN),
        )
        for symbol, letter in _LEETSPEAK_MAP.items():
            non_alpha = pc.replace_substring(non_alpha, symbol, letter)
        self.plain = pc.replace_with_mask(
            trimmed, is_non_alpha, pc.replace_substring_regex(non_alpha, r"\PL+", "")
        )
        self.stems = pc.utf8_replace_slice(self.plain, _STEM_LENGTH, 1 << 31, "-")

    def distinct_by_text(self) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (text index, term) pairs as two parallel arrays."""
        encoded = pa.concat_arrays([self.plain, self.stems]).dictionary_encode()
        pairs = np.sort(
            (
                self.text_of << 32
                | encoded.indices.to_numpy().reshape(2, -1)[:, self.places]
            ).ravel()
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        return pairs >> 32, encoded.dictionary.take(pairs & 0xFFFFFFFF)

    def per_word(self, vocab_mask: pa.Array) -> np.ndarray:
        return vocab_mask.to_numpy(zero_copy_only=False)[self.places]


def dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Compute one row of `FEATURES` per text, given toxic term weights. Texts with no words get all zeros."""
    terms = Terms(texts)
    words, data = terms.words, terms.words.data
    lexicon_terms = pa.array(list(lexicon), pa.large_string())
    weights = np.array([*lexicon.values(), 0.0])
    word_weights, stem_weights = (
        weights[pc.index_in(forms, lexicon_terms).fill_null(-1).to_numpy()][
            terms.places
        ]
        for forms in (terms.plain, terms.stems)
    )
    is_second_person = terms.per_word(
        pc.is_in(terms.plain, pa.array(_SECOND_PERSON_PRONOUNS, pa.large_string()))
    )
    is_elongated = np.zeros(len(data) + 2, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_elongated[2:-2] = (
        is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )
    is_elongated[words.byte_offsets] = is_elongated[words.byte_offsets + 1] = False

    def word_rate(mask: np.ndarray) -> np.ndarray:
        return count_true(mask, words.offsets) / np.maximum(words.counts, 1)

    def byte_rate(mask: np.ndarray) -> np.ndarray:
        return count_true(mask, words.byte_offsets) / np.maximum(
            np.diff(words.byte_offsets), 1
        )

    columns = [
        *_lexicon_features(terms, word_weights),
        *_lexicon_features(terms, stem_weights),
        word_rate(is_second_person),
        _proximity(terms, np.maximum(word_weights, stem_weights), is_second_person),
        byte_rate(data - np.uint8(ord("A")) < 26),
        word_rate(
            terms.per_word(
                pc.and_(
                    pc.utf8_is_upper(terms.written),
                    pc.greater(pc.utf8_length(terms.plain), 2),
                )
            )
        ),
        byte_rate(_IS_PUNCTUATION[data]),
        byte_rate((data == ord("!")) | (data == ord("?"))),
        word_rate(terms.per_word(terms.is_obfuscated)),
        byte_rate(is_elongated),
        np.log1p(words.counts),
    ]
    return np.stack(columns, axis=1)


def _lexicon_features(terms: Terms, weights: np.ndarray) -> list[np.ndarray]:
    hits = np.flatnonzero(weights)
    offsets = np.searchsorted(hits, terms.words.offsets)
    n_words = np.maximum(terms.words.counts, 1)
    sorted_weights = np.append(
        weights[hits][np.lexsort((-weights[hits], terms.text_of[hits]))], [0, 0]
    )
    top_two = [
        np.where(np.diff(offsets) > rank, sorted_weights[offsets[:-1] + rank], 0)
        for rank in (0, 1)
    ]
    total = reduce_rows(np.add, weights[hits], offsets)
    return [
        *top_two,
        total,
        total / n_words,
        count_true(weights[hits] >= _STRONG_WEIGHT_THRESHOLD, offsets) / n_words,
    ]


def _proximity(
    terms: Terms, weights: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's maximum ratio of toxic term weight to distance from a nearby second-person pronoun."""
    hits = np.flatnonzero(weights)
    window_offsets = np.delete(
        np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1), _PROXIMITY_WINDOW
    )
    neighbors = np.clip(hits[:, None] + window_offsets, 0, len(weights) - 1)
    is_pronoun = is_second_person[neighbors] & (
        terms.text_of[neighbors] == terms.text_of[hits, None]
    )
    scores = weights[hits] * (is_pronoun / np.abs(window_offsets)).max(axis=1)
    return reduce_rows(np.maximum, scores, np.searchsorted(hits, terms.words.offsets))
