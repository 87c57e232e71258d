"""Compute corpus-wide n-gram counts for every token of every document, without exploding to one row per token.

Documents are stored in *blocks* of a few megabytes. Each block pre-aggregates its n-grams and sends each one once, as
a 64-bit hash with local counts, to the *bucket* for that hash range, so even the most frequent word produces only one
entry per block. Each bucket sums the counts and returns the totals to every block in request order.
Nothing is pruned: n-grams that occur only once are counted too.

Every n-gram has two counts: one over all training documents and one over the subset flagged `is_deleted`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, zeroifnull

from reelmart.llm.arrays import (
    compress_integers,
    decompress,
    from_binary,
    from_lists,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)
from reelmart.llm.tables import (
    MEGABYTE,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    checkpoint_table,
)
from reelmart.llm.words import Words, combine_hashes, hash_strings
from reelmart.operators.joins import get_shuffle_partitions

_BLOCK_SCHEMA = """documents array<struct<doc_id: long, n_tokens: long, trains: boolean, is_deleted: boolean>>,
    vocabulary binary, tokens binary"""
_COUNT_REQUEST_SCHEMA = (
    "bucket long, block long, ngrams binary, small binary, large binary"
)
_COUNT_RESPONSE_SCHEMA = (
    "bucket long, block long, small binary, large binary, distinct long"
)
# Counts below this value use one byte in the `small` column. The few that overflow go in `large`, in the same order.
_OVERFLOW_MARKER = 255
# Words never contain spaces, so these sentinels cannot be mistaken for words.
_START, _END = hash_strings(pa.array([" start", " end"]))


class TokenBlock:
    """A block of tokenized documents: ASCII-lowercased words, with an end token after each document."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.documents = from_lists(row["documents"])[0]
        self.sizes = self.documents.field("n_tokens").to_numpy()
        self.offsets = lengths_to_offsets(self.sizes)
        self._vocabulary = from_binary(row["vocabulary"], np.uint64)[0]
        self._tokens = decompress(row["tokens"][0].as_py(), np.uint32)

    def per_token(self, flag: str) -> np.ndarray:
        return (
            self.documents.field(flag).to_numpy(zero_copy_only=False).repeat(self.sizes)
        )

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and, for each token, the index of the n-gram ending at it."""
        if length == 1:
            distinct, inverse = np.unique(self._vocabulary, return_inverse=True)
            return distinct, inverse[self._tokens]
        hashes = word_hashes = self._vocabulary[self._tokens]
        for _ in range(length - 1):
            hashes = combine_hashes(self.previous(hashes, _START), word_hashes)
        return np.unique(hashes, return_inverse=True)


@dataclass(frozen=True)
class CorpusTotals:
    """Document and token counts for the training set and its `is_deleted` subset."""

    documents: int
    tokens: int
    deleted_documents: int
    deleted_tokens: int
    distinct_tokens: int


class CountedCorpus:
    """A corpus with n-gram counts up to `order`. Expects the columns `doc_id`, `text`, `trains` and `is_deleted`."""

    def __init__(
        self,
        docs: DataFrame,
        order: int,
        block_bytes: int = 6 * MEGABYTE,
        bucket_entries: int = 1 << 20,
    ):
        blocks = map_batches(docs, _tokenize, _BLOCK_SCHEMA, block_bytes)
        self._blocks = checkpoint_table(
            blocks.withColumn("block", monotonically_increasing_id())
        )
        self._order = order
        n_tokens, *train_counts = (
            self._blocks.selectExpr("inline(documents)")
            .selectExpr(
                "zeroifnull(sum(n_tokens))",
                "count_if(trains)",
                "zeroifnull(sum(n_tokens) FILTER (WHERE trains))",
                "count_if(is_deleted)",
                "zeroifnull(sum(n_tokens) FILTER (WHERE is_deleted))",
            )
            .first()
        )
        buckets = max(
            math.ceil(n_tokens / bucket_entries),
            4 * get_shuffle_partitions(docs.sparkSession),
        )
        # Process one n-gram length at a time, longest first, to minimize peak disk usage.
        responses = [
            checkpoint_table(self._answers(length, buckets))
            for length in range(order, 0, -1)
        ]
        self._all_answers = reduce(DataFrame.union, responses).drop("distinct")
        self.totals = CorpusTotals(
            *train_counts, responses[-1].agg(zeroifnull(F.sum("distinct"))).first()[0]
        )

    def _answers(self, length: int, buckets: int) -> DataFrame:
        build_requests = partial(_build_count_requests, length=length, buckets=buckets)
        requests = map_batches(
            self._blocks, build_requests, _COUNT_REQUEST_SCHEMA, max_bytes=1
        )
        responses = map_groups(
            requests, ["bucket"], _aggregate_bucket_counts, _COUNT_RESPONSE_SCHEMA
        )
        return responses.withColumn("length", lit(length))

    def map_blocks(
        self, func: Callable[[TokenBlock, Iterator[tuple]], Columns], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and its n-gram counts, and return the resulting rows.

        For each length starting at 1, `func` receives both counts of every distinct n-gram and each token's row
        index into those counts.
        """
        lengths = range(1, self._order + 1)

        def process_block(row: pa.Table, responses: pa.Table) -> Columns:
            block, responses = TokenBlock(row), responses.sort_by("bucket")
            by_length = (
                responses.filter(pc.equal(responses["length"], length))
                for length in lengths
            )
            return func(
                block,
                (
                    (_unpack_counts(rows), block.ngrams(n)[1])
                    for n, rows in zip(lengths, by_length)
                ),
            )

        return map_cogroups(
            self._blocks, self._all_answers, ["block"], process_block, schema
        )


def _tokenize(batch: pa.RecordBatch) -> Columns:
    words = Words(pc.ascii_lower(batch["text"]))
    vocabulary, tokens = words.vocabulary()
    fields = {"doc_id": batch["doc_id"], "n_tokens": words.counts + 1}
    fields |= {flag: batch[flag] for flag in ("trains", "is_deleted")}
    return (
        to_lists(
            pa.StructArray.from_arrays(fields.values(), fields),
            np.array([0, batch.num_rows]),
        ),
        [np.append(hash_strings(vocabulary), _END).tobytes()],
        [
            compress_integers(
                np.insert(tokens, words.offsets[1:], len(vocabulary)).astype(np.uint32)
            )
        ],
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    flat = counts.ravel()
    overflow_idx = np.flatnonzero(flat >= _OVERFLOW_MARKER)
    small = flat.astype(np.uint8)
    small[overflow_idx] = _OVERFLOW_MARKER
    return to_binary(small, 2 * offsets), to_binary(
        flat[overflow_idx], np.searchsorted(overflow_idx, 2 * offsets)
    )


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    small = from_binary(rows["small"])[0]
    flat = small.astype(np.int64)
    flat[small == _OVERFLOW_MARKER] = from_binary(rows["large"], np.int64)[0]
    return flat.reshape(-1, 2)


def _build_count_requests(row: pa.RecordBatch, length: int, buckets: int) -> Columns:
    """Partition a block's n-grams and their local counts into one request row per bucket."""
    block = TokenBlock(row)
    ngrams, inverse = block.ngrams(length)
    counts = [
        np.bincount(inverse[block.per_token(flag)], minlength=len(ngrams))
        for flag in ("trains", "is_deleted")
    ]
    bucket_ids = ((ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )
    bounds = run_offsets(bucket_ids)
    block_id = np.full(len(bounds) - 1, row["block"][0].as_py())
    return (
        bucket_ids[bounds[:-1]],
        block_id,
        to_binary(ngrams, bounds),
        *_pack_counts(np.stack(counts, axis=1), bounds),
    )


def _aggregate_bucket_counts(requests: pa.Table) -> Columns:
    """Return a bucket's totals for each block. The first row also holds its number of distinct training n-grams."""
    ngrams, offsets = from_binary(requests["ngrams"], np.uint64)
    inverse = np.unique(ngrams, return_inverse=True)[1]
    totals = np.stack(
        [np.bincount(inverse, counts) for counts in _unpack_counts(requests).T], axis=1
    ).astype(np.int64)
    distinct = np.zeros(requests.num_rows, np.int64)
    distinct[0] = np.count_nonzero(totals[:, 0])
    return (
        requests["bucket"],
        requests["block"],
        *_pack_counts(totals.take(inverse, axis=0), offsets),
        distinct,
    )
