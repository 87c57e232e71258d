"""Word-level suffix automaton (Blumer et al., 1985) over the passages in one reference shard."""

from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import compress_integers, decompress, row_indices
from reelmart.llm.words import Words


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts the word sequences that occur within a passage of the shard. State 0 is the initial state.

    The transition from a state on the word at `vocabulary` index s has the key `state * (len(vocabulary) + 1) + s`.
    `length` is the length of a state's longest sequence. `link` is its suffix link, which points to the state of the
    longest suffix that also occurs elsewhere. `first_doc` is the lowest id of any document containing the last
    `window` words of the longest sequence.
    """

    vocabulary: pa.Array
    keys: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first_doc: np.ndarray

    @classmethod
    def of_passages(cls, passages: pa.Array, doc_ids: np.ndarray, window: int) -> Self:
        # Sort passages by document id, so a sequence's first occurrence is in the document with the lowest id.
        doc_order = np.argsort(doc_ids)
        words = Words(passages.take(doc_order))
        vocabulary, symbols = words.vocabulary()
        separator = len(vocabulary)
        transitions, *tables = _build_states(
            np.insert(symbols, words.offsets[1:], separator).tolist()
        )
        link, length, first_end = map(np.array, tables)

        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        keys = sources * (separator + 1) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64
        )
        key_order = np.argsort(keys)

        # A state's last `window` words belong to its farthest suffix-link ancestor with length >= `window`.
        ancestor = np.where(length[link] >= window, link, np.arange(len(link)))
        while not np.array_equal(ancestor, ancestor[ancestor]):
            ancestor = ancestor[ancestor]
        doc_id_by_position = doc_ids[doc_order][
            row_indices(words.offsets + np.arange(len(words.offsets)))
        ]
        return cls(
            vocabulary,
            keys[key_order],
            targets[key_order],
            link,
            length,
            doc_id_by_position[first_end[ancestor]],
        )

    def packed(self) -> list[bytes]:
        """Serialize and compress the automaton to about ten bytes per word in its shard."""
        vocabulary_bytes = np.frombuffer(
            " ".join(self.vocabulary.to_pylist()).encode(), np.uint8
        )
        tables = (self.keys, self.targets, self.link, self.length, self.first_doc)
        return [
            compress_integers(vocabulary_bytes),
            *(compress_integers(np.diff(table, prepend=0)) for table in tables),
        ]

    @classmethod
    def unpacked(cls, serialized: list[bytes]) -> Self:
        vocabulary = Words(
            pa.array([decompress(serialized[0], np.uint8).tobytes()])
        ).strings()
        return cls(
            vocabulary,
            *(np.cumsum(decompress(table, np.int64)) for table in serialized[1:]),
        )

    def matching_statistics(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match in the shard ending at each word.

        All texts traverse the automaton in lockstep. At each step, a text consumes a word or follows a suffix link.
        """
        symbols = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        lengths, states = np.zeros((2, len(words)), np.int64)
        position = words.offsets[:-1]
        stop = words.offsets[1:]
        state, match_length = np.zeros((2, len(position)), np.int64)
        while (active := position < stop).any():
            position = position[active]
            stop = stop[active]
            state = state[active]
            match_length = match_length[active]
            symbol = symbols[position]
            key = state * (len(self.vocabulary) + 1) + symbol
            transition = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            in_vocabulary = symbol >= 0
            has_transition = in_vocabulary & (self.keys[transition] == key)
            state = np.where(
                has_transition,
                self.targets[transition],
                self.link[state] * in_vocabulary,
            )
            match_length = np.where(
                has_transition, match_length + 1, self.length[state]
            )
            lengths[position], states[position] = match_length, state
            position = position + (has_transition | ~in_vocabulary)
        return lengths, states


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Build the automaton online, returning each state's transitions, suffix link, length and first end position."""
    transitions = [{}]
    link = [-1]
    length = [0]
    first_end = [0]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        link.append(0)
        length.append(position + 1)
        first_end.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_end.append(first_end[target])
        link[target] = link[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    link[0] = 0
    return transitions, link, length, first_end
