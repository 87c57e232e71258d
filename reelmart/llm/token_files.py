"""Store token ids in binary shard files, Huffman-encoded using corpus-wide token frequencies.

A folder contains the shards and a Parquet table, `manifest`, that lists each shard with its global token offset.
Readers only use files listed in the manifest, so orphaned files from failed tasks are harmless. Each shard is
self-contained, and all numbers are little-endian:

    header       "HUFTOK01", then as int64: vocabulary size, document count, block count, ids per block
    lengths      uint8 per vocabulary id: its canonical code length, or 0 if it has no code
    documents    per document: id (int64), null flag for the id (uint8), and token count (int64)
    checkpoints  int64 per block: its bit offset in the stream, plus one final end offset
    stream       the codes, most significant bit first; each document is byte-aligned and starts a new block
    checksum     uint32: CRC-32 of all preceding bytes
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from reelmart.llm.arrays import from_binary, lengths_to_offsets, split_rows, to_binary
from reelmart.llm.files import resolve_filesystem
from reelmart.llm.huffman import CanonicalCode, code_lengths
from reelmart.llm.tables import MEGABYTE, Columns, map_batches, checkpoint_table
from reelmart.operators.joins import get_shuffle_partitions
from reelmart.operators.ordering import sort_into_chunks, with_running_sum
from reelmart.paths import SharedPath
from reelmart.scratch import new_scratch_path, scratch_scope
from reelmart.session import setting

_MAGIC = b"HUFTOK01"
_HEADER_FORMAT = "<8s4q"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<i8")])
_COMPRESSED_SCHEMA = "doc_id long, n_tokens long, checkpoints binary, stream binary"
_SHARD_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"
_DECODE_BATCH_IDS = 1 << 20


def write_token_files(
    tokenized_df: DataFrame,
    folder: str,
    id_bytes: int = 4,
    max_code_bits: int = 18,
    block_ids: int = 128,
    shard_bytes: int = 32 * MEGABYTE,
) -> DataFrame:
    """Write each document's `ids` (`id_bytes` bytes per input id) to shards in a new folder, sorted by `doc_id`.

    Null `doc_id` values sort last. Rows with duplicate `doc_id` values are all written, with ties broken by content.
    Null `ids` are treated as an empty document. Returns the manifest, which is empty for empty input.
    """
    spark = tokenized_df.sparkSession
    output_dir = SharedPath(spark, folder)
    if (output_dir / "manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    output_dir.make_folder()
    with scratch_scope(spark):
        compressed_df, lengths = _compress_documents(
            tokenized_df, f"<u{id_bytes}", max_code_bits, block_ids
        )
        # Salt with the partition id to avoid skew from duplicates. It only orders equal rows, so output is unaffected.
        sort_keys = [
            col("doc_id").asc_nulls_last(),
            xxhash64("stream"),
            col("n_tokens"),
            col("origin"),
        ]
        partitioned_df = compressed_df.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(*sort_keys)
        write_shard = partial(
            _write_shard, folder=str(output_dir), lengths=lengths, block_ids=block_ids
        )
        shards_df = map_batches(
            partitioned_df.sortWithinPartitions(*sort_keys),
            write_shard,
            _SHARD_SCHEMA,
            shard_bytes,
        )
        with setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(1 << 20)
        ):
            shards_df = checkpoint_table(
                shards_df.withColumn("place", monotonically_increasing_id())
            )
        offsets_df = with_running_sum(
            sort_into_chunks(shards_df, ["place"]), "end", col("n_tokens")
        )
        manifest_df = offsets_df.selectExpr(
            "file", "n_docs", "n_tokens", "n_bytes", "end - n_tokens AS start"
        )
        return checkpoint_table(manifest_df, str(output_dir / "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and 32-bit `ids`.

    The read fails if a shard is missing or its checksum does not match.
    """
    location = str(SharedPath(spark, folder).required())

    def read_shards(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(location)
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            with filesystem.open_input_stream(f"{path}/{entry['file']}") as stream:
                content = stream.read_buffer()
            if zlib.crc32(content[:-4]) != int.from_bytes(content[-4:], "little"):
                raise ValueError(f"{entry['file']} is damaged")
            yield from TokenShard(pa.BufferReader(content)).batches(entry["start"])

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{location}/manifest")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_shards, schema
    )


class TokenShard:
    """Random-access shard reader that lets a data loader fetch a token range without reading the whole file."""

    def __init__(self, file: BinaryIO):
        magic, vocab_size, n_docs, n_blocks, block_ids = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self._code = CanonicalCode(np.frombuffer(file.read(vocab_size), np.uint8))
        self.documents = np.frombuffer(
            file.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])
        self._block_offsets = split_rows(self.offsets, block_ids)
        self._checkpoints = np.frombuffer(file.read(8 * (n_blocks + 1)), "<i8")
        self._file, self._stream_start = file, file.tell()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in `[start, stop)`, reading and decoding only the overlapping blocks."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(f"the shard has {self.offsets[-1]} ids")
        lo = self._block_offsets.searchsorted(start, "right") - 1
        hi = self._block_offsets.searchsorted(stop)
        block_offsets = self._block_offsets[lo : hi + 1]
        checkpoints = self._checkpoints[lo : hi + 1]
        first_byte = int(checkpoints[0]) // 8
        self._file.seek(self._stream_start + first_byte)
        data = self._file.read((int(checkpoints[-1]) + 7) // 8 - first_byte)
        ids = self._code.decode(
            data, checkpoints[:-1] - 8 * first_byte, np.diff(block_offsets)
        )
        return ids[start - block_offsets[0] : stop - block_offsets[0]]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents with the `read_token_files` schema, in batches of about one million tokens."""
        lo = 0
        while lo < len(self.documents):
            hi = max(
                np.searchsorted(
                    self.offsets, self.offsets[lo] + _DECODE_BATCH_IDS, "right"
                )
                - 1,
                lo + 1,
            )
            documents = self.documents[lo:hi]
            offsets = self.offsets[lo : hi + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                    ),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(
                        self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ).cast(pa.binary()),
                }
            )
            lo = hi


def _compress_documents(
    tokenized_df: DataFrame, id_dtype: str, max_code_bits: int, block_ids: int
) -> tuple[DataFrame, np.ndarray]:
    """Compress each document separately so the sort shuffles only compressed bytes. Return rows and code lengths."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(from_binary(batch["ids"], id_dtype)[0])
        return np.flatnonzero(counts), counts[counts > 0]

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = from_binary(batch["ids"], id_dtype)
        stream, byte_offsets, bit_offsets = codec.encode(ids, offsets)
        block_counts = -(-np.diff(offsets) // block_ids)
        checkpoints = bit_offsets[split_rows(offsets, block_ids)[:-1]] - np.repeat(
            8 * byte_offsets[:-1], block_counts
        )
        binary_columns = to_binary(
            checkpoints, lengths_to_offsets(block_counts)
        ), to_binary(stream, byte_offsets)
        return batch["doc_id"], np.diff(offsets), *binary_columns

    path = new_scratch_path(tokenized_df.sparkSession, "coded")
    with scratch_scope(tokenized_df.sparkSession):
        ids_df = checkpoint_table(tokenized_df.select("doc_id", "ids"))
        # Safe to collect: at most one row per vocabulary id, regardless of corpus size.
        counts_df = (
            map_batches(
                ids_df.select("ids"), count_tokens, "id long, n long", 16 * MEGABYTE
            )
            .groupBy("id")
            .sum("n")
        )
        token_ids, frequencies = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
        counts[token_ids] = frequencies
        codec = CanonicalCode(code_lengths(counts, max_code_bits))
        # Small batches stay in the CPU cache across the encoder's many passes.
        compressed_df = map_batches(
            ids_df, compress_batch, _COMPRESSED_SCHEMA, MEGABYTE // 4
        )
        return checkpoint_table(compressed_df, path), codec.lengths


def _write_shard(
    batch: pa.RecordBatch, folder: str, lengths: np.ndarray, block_ids: int
) -> Columns:
    stream, byte_offsets = from_binary(batch["stream"])
    doc_checkpoints, block_offsets = from_binary(batch["checkpoints"], np.int64)
    checkpoints = np.append(
        doc_checkpoints + np.repeat(8 * byte_offsets[:-1], np.diff(block_offsets)),
        8 * len(stream),
    )
    fields = [
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
        batch["n_tokens"],
    ]
    documents = np.rec.fromarrays(
        [field.to_numpy(zero_copy_only=False) for field in fields],
        dtype=_DOCUMENT_DTYPE,
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(lengths),
        len(documents),
        len(doc_checkpoints),
        block_ids,
    )

    filesystem, path = resolve_filesystem(folder)
    filename = f"tokens-{uuid.uuid4().hex}.huf"
    checksum = 0
    with filesystem.open_output_stream(f"{path}/{filename}") as file:
        for section in (
            header,
            lengths.data,
            documents.tobytes(),
            checkpoints.astype("<i8").tobytes(),
            stream.data,
        ):
            file.write(section)
            checksum = zlib.crc32(section, checksum)
        file.write(checksum.to_bytes(4, "little"))
        return (
            [filename],
            [len(documents)],
            [documents["n_tokens"].sum()],
            [file.tell()],
        )
