"""Tokenize text with a `tokenizers` tokenizer file, caching the encoding of each distinct word per worker.

Token ids are packed into one binary value per document as unsigned little-endian integers, so Spark can transfer
them with a plain copy. Unpack them with `numpy.frombuffer(row.ids, "<u4")`.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from reelmart.llm.arrays import from_binary, lengths_to_offsets, to_binary
from reelmart.llm.tables import MEGABYTE, Columns, map_batches

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"

_CACHE_BYTES = 48 * MEGABYTE
# Tokenizer steps known not to depend on context across the boundaries from `_chunk_boundaries`.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b".,!\n"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader[Built](
    spark: SparkSession, path: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer file so executors need no local copy, and return a loader caching `factory(contents)`."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> Built:
        # Each worker reuses its copy of the broadcast value across tasks and releases it when the job ends.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


def preprocessing_steps(config: dict) -> list[dict]:
    """Return the normalizers and pre-tokenizers of a tokenizer config, in order."""
    stages = [
        stage for stage in (config["normalizer"], config["pre_tokenizer"]) if stage
    ]
    return [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]


def _chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return safe split offsets in UTF-8 text: at the last space before a word, and at a word's trailing delimiter."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    candidates = np.flatnonzero((data[1:] <= ord(".")) & (data[1:] != 0x20)) + 1
    word_ends = candidates[
        _ENDS_WORD[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    ]
    return np.concatenate([spaces[~_MAY_START_SPACE[data[spaces + 1]]], word_ends])


def _encodes_word_by_word(config: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    def is_chunk_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return not is_context_sensitive and not any(
            delimiter in token["content"] for delimiter in " .,!\n"
        )

    steps = preprocessing_steps(config)
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and all(map(is_chunk_safe, config["added_tokens"]))
    )


class ChunkEncoder:
    """Caching encoder that splits texts into roughly word-sized chunks and calls `encode_chunks` on cache misses.

    If the tokenizer is not known to encode such chunks independently, each text is treated as a single chunk.
    """

    def __init__(
        self,
        config: dict,
        encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ):
        self._cuts_texts = _encodes_word_by_word(config)
        self._encode_chunks = encode_chunks
        self._known_chunks = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_texts:
            is_boundary[_chunk_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, boundaries).dictionary_encode()
        ids, chunk_offsets = from_binary(
            self._ids_of(chunks.dictionary).take(chunks.indices), "<u4"
        )
        return ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._known_chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_chunks) + np.arange(
            len(misses)
        )
        new_ids, offsets = self._encode_chunks(
            misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays(
            [self._known_ids, to_binary(new_ids.astype("<u4"), offsets)]
        )
        if self._known_chunks.nbytes + misses.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._known_chunks, self._known_ids = (
                pa.concat_arrays([self._known_chunks, misses]),
                ids,
            )
        return ids.take(cache_indices)


def _build_library_encoder(definition: str) -> ChunkEncoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(chunks), 256):
            id_lists = [
                enc.ids
                for enc in tokenizer.encode_batch_fast(
                    chunks[start : start + 256], False, False
                )
            ]
            ids += chain.from_iterable(id_lists)
            lengths += map(len, id_lists)
        return np.array(ids, np.uint32), lengths_to_offsets(lengths)

    return ChunkEncoder(json.loads(definition), encode_chunks)


def tokenize(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    id_bytes: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` per document, matching the `tokenizers` output for the full text.

    No special tokens are added, except that `end_id`, if set, is appended to every document, even empty or null ones.
    Each id is stored in `id_bytes` bytes (2 or 4); an id that overflows raises an error.
    """
    get_encoder = make_worker_loader(
        docs_df.sparkSession, tokenizer_path, _build_library_encoder
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder().encode(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        if ids.max(initial=0) >= 256**id_bytes:
            raise ValueError(f"id {ids.max()} does not fit {id_bytes} bytes")
        return (
            batch["doc_id"],
            np.diff(offsets),
            to_binary(ids.astype(f"<u{id_bytes}"), offsets),
        )

    return map_batches(
        docs_df.select("doc_id", "text"), encode_batch, ENCODED_SCHEMA, 8 * MEGABYTE
    )
