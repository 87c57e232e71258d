"""Byte-pair encoding and decoding using a pair occurrence index. Output matches the `tokenizers` library.

All new words in a partition's batch are processed together. An index maps the merge rank of each adjacent symbol pair
to every position where that pair occurs. Merges are applied in ascending rank order, each at all of its
positions at once, and only the pairs adjacent to a merge are reindexed.

The library loads the tokenizer file and provides the normalizer and pre-tokenizer, so Unicode handling is identical.
Merging and decoding are implemented here.
"""

import heapq
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    run_offsets,
    to_binary,
)
from reelmart.llm.tables import Columns, map_batches
from reelmart.llm.tokenizing import (
    ENCODED_SCHEMA,
    ChunkEncoder,
    make_worker_loader,
    preprocessing_steps,
)

# A byte-level vocabulary maps these bytes to the same code points, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# During merging, added tokens are single-character placeholders starting here, outside the byte-level alphabet.
_FIRST_UNUSED_CODE_POINT = 0x200
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id`, `n_tokens` and `ids` (32-bit little-endian).

    No special tokens are added, but any that appear in the text are mapped to their ids. Null or empty text
    yields no ids. If `decoded` is true, an extra `decoded` column holds the result of decoding the ids.
    """
    get_codec = make_worker_loader(docs.sparkSession, tokenizer_path, BpeCodec)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_codec().encode(batch["text"])
        columns = [batch["doc_id"], np.diff(offsets), to_binary(ids, offsets)]
        return [*columns, get_codec().decode(ids, offsets)] if decoded else columns

    schema = f"{ENCODED_SCHEMA}, decoded string" if decoded else ENCODED_SCHEMA
    return map_batches(docs.select("doc_id", "text"), encode_batch, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `text`. Special tokens are kept; unknown and null ids produce no text."""
    get_codec = make_worker_loader(encoded.sparkSession, tokenizer_path, BpeCodec)
    return map_batches(
        encoded.select("doc_id", "ids"),
        lambda batch: (
            batch["doc_id"],
            get_codec().decode(*from_binary(batch["ids"], "<u4")),
        ),
        "doc_id long, text string",
    )


class MergeRules:
    """BPE merge table. The rule at rank r merges `left[r]` and `right[r]` into `merged[r]`; lower ranks apply first."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.left, self.right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        rank_by_merged_id = dict(zip(self.merged.tolist(), range(len(rules))))
        if any(
            rank_by_merged_id.get(token_id, -1) > rank
            for rank, rule in enumerate(rules)
            for token_id in rule[:2]
        ):
            raise ValueError("a merge must come after the merges that make its parts")
        pairs = self.left << 32 | self.right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, -1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches or either id is -1."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


class PairIndex:
    """Position index of the mergeable pairs in a batch of words, each stored as a linked list of symbols."""

    def __init__(
        self, symbols: np.ndarray, word_offsets: np.ndarray, rules: MergeRules
    ):
        # A shared sentinel node with no symbol precedes and follows every word.
        sentinel = len(symbols)
        self._rules = rules
        self._symbols = np.append(symbols, -1)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[word_offsets - 1] = self._previous[word_offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._enter(np.arange(sentinel))

    def merge_all(self) -> np.ndarray:
        """Apply all matching rules and return the symbol at each position, or -1 if merged into an earlier one."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            positions = self._occurrences(rank)
            if len(positions):
                right_positions = self._next[positions]
                self._symbols[positions], self._symbols[right_positions] = (
                    self._rules.merged[rank],
                    -1,
                )
                self._next[positions] = successors = self._next[right_positions]
                self._previous[successors] = positions
                predecessors = self._previous[positions]
                # The pair between two adjacent merges is already in `positions`, so avoid indexing it twice.
                self._enter(
                    np.concatenate(
                        [
                            predecessors[:1],
                            predecessors[1:][predecessors[1:] != positions[:-1]],
                            positions,
                        ]
                    )
                )
        return self._symbols[:-1]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._rules.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, run in zip(ranks[offsets[:-1]].tolist(), row_slices(offsets)):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[run])

    def _occurrences(self, rank: int) -> np.ndarray:
        """Pop `rank` from the index and return the non-overlapping positions where its pair still occurs."""
        left = self._rules.left[rank]
        right = self._rules.right[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = np.sort(
            positions[
                (self._symbols[positions] == left)
                & (self._symbols[self._next[positions]] == right)
            ]
        )
        if left == right and len(positions):
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            runs = np.flatnonzero(
                np.concatenate(
                    [[True], self._next[positions[:-1]] != positions[1:], [True]]
                )
            )
            positions = positions[concat_ranges(0, np.diff(runs)) % 2 == 0]
        return positions


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or all(
        step["type"] != "ByteLevel" for step in preprocessing_steps(config)
    ):
        raise ValueError("the tokenizer must be a byte-level BPE")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer file: {', '.join(unsupported)}")


class BpeCodec:
    """Batch encoder and decoder built from a byte-level BPE definition in the `tokenizers` JSON format."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        )

        preprocessor_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added_letters = {
            token: chr(_FIRST_UNUSED_CODE_POINT + i)
            for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Token id of each character inside a word (row 0) and at the end of a word (row 1).
        self._letter_ids = np.tile(
            np.array([-1] * _FIRST_UNUSED_CODE_POINT + list(added_tokens.values())),
            (2, 1),
        )
        word_suffix = model["end_of_word_suffix"] or ""
        for char in _CHAR_TO_BYTE:
            self._letter_ids[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + word_suffix],
            )

        # Without a decoder, `tokenizers` joins the raw token strings with spaces.
        self._separator = "" if config["decoder"] else " "
        bytes_by_id = [b""] * (max((vocabulary | added_tokens).values()) + 2)
        for token, token_id in (vocabulary | added_tokens).items():
            is_byte_level = config["decoder"] and set(token) <= _CHAR_TO_BYTE.keys()
            token_bytes = (
                map(_CHAR_TO_BYTE.get, token)
                if is_byte_level
                else (token + self._separator).encode()
            )
            bytes_by_id[token_id] = bytes(token_bytes)
        self._spellings = pa.array(bytes_by_id, pa.large_binary())
        self._chunks = ChunkEncoder(config, self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets for `texts`."""
        return self._chunks.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        data, token_offsets = from_binary(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        texts = (
            str(data[span].data, "utf-8", "replace")
            for span in row_slices(token_offsets[offsets])
        )
        return [text.removesuffix(self._separator) for text in texts]

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(chunk):
            if part in self._added_letters:
                words.append(self._added_letters[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            words += self._words(chunk)
            chunk_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._letter_ids[0, code_points]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self._letter_ids[1, code_points[word_ends]]
        symbols = PairIndex(symbols, word_offsets, self._rules).merge_all()
        token_positions = np.flatnonzero(symbols >= 0)
        return symbols[token_positions], np.searchsorted(
            token_positions, word_offsets[chunk_offsets]
        )
