"""Exact top-k inner-product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term. A shard's vectors are split into blocks by id range, and each block stores
the minimum and maximum of every term. The query-weighted sum of the maxima (minima for negative weights) is an
upper bound on the block's scores. Blocks are scored through their forward index in descending order of that bound,
until it falls below the current k-th best score.

Each query batch is cogrouped with each shard in a group of bounded size, then the per-shard top-k results are merged.
A shard is shuffled once per batch, so the batch count is kept as low as memory and cluster parallelism allow.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.arrays import from_lists, concat_ranges, row_indices
from reelmart.llm.tables import Columns, map_cogroups, checkpoint_table

# Vectors with a squared norm below this limit have inner products that fit in 64 bits.
_MAX_SQUARED_LENGTH = 9.2e18
# Bounds are summed in floating point and widened by this fraction of their terms, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_BLOCKS_PER_STEP = 256
# Approximate number of contiguous row runs per shard or batch. Assigning whole runs lets similar rows share a block.
_RUNS_PER_PART = 256
_GROUPS_PER_CORE = 2


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or would overflow 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_size: int = 8,
    shard_size: int = 16_384,
    batch_size: int = 16_384,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by lowest id. Duplicate queries are
    deduplicated, but duplicate candidates can occupy several ranks. Shorter vectors are zero-padded. Rows are
    dropped if the id, the vector or any component is null, or if the squared norm overflows 64 bits.
    The block, shard and batch sizes are measured in vectors and affect only performance, not the result.
    """
    if k < 1:
        raise ValueError(f"cannot return {k} matches")
    queries = checkpoint_table(_filter_valid_vectors(queries).distinct())
    candidates = checkpoint_table(_filter_valid_vectors(candidates))
    n_queries = queries.count()
    n_candidates = candidates.count()
    n_shards = n_candidates // shard_size + 1
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        n_queries // batch_size + 1,
        min(math.ceil(_GROUPS_PER_CORE * n_cores / n_shards), n_queries),
    )
    batched_queries = queries.select(
        "*",
        xxhash64("vector").alias("version"),
        _assign_partition(n_batches, n_queries, "batch"),
        _explode_partitions(n_shards, "shard"),
    )
    sharded_candidates = candidates.select(
        "*",
        _explode_partitions(n_batches, "batch"),
        _assign_partition(n_shards, n_candidates, "shard"),
    )
    search = partial(_search_shard, k=k, skip_own_id=skip_own_id, block_size=block_size)
    schema = "query_id long, version long, vec_id long, score long"
    matches = map_cogroups(
        batched_queries, sharded_candidates, ["batch", "shard"], search, schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "version").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )


def _assign_partition(n_partitions: int, n_rows: int, column_name: str) -> Column:
    """Hash-partition a checkpointed table by file position, which is stable and distinguishes duplicate rows."""
    run_index = expr(
        f"_metadata.row_index div {n_rows // (n_partitions * _RUNS_PER_PART) + 1}"
    )
    return pmod(xxhash64("_metadata.file_name", run_index), lit(n_partitions)).alias(
        column_name
    )


def _explode_partitions(n_partitions: int, column_name: str) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1))).alias(
        column_name
    )


class BlockIndex:
    """Forward index of one shard's vectors, sorted by id, with per-block minima and maxima for each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        # Pad the last block by repeating its last vector, which leaves its minima and maxima unchanged.
        positions = np.arange(math.ceil(len(ids) / block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.argsort(ids)[np.minimum(positions, len(ids) - 1)]
        self._is_real = positions < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._highest, self._lowest = self._forward.max(axis=1).astype(
            float
        ), self._forward.min(axis=1).astype(float)
        self._largest = np.abs(vectors).max(axis=0).astype(float)
        self.blocks_scored = 0

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        weights = query.astype(float)
        sums = np.einsum("bt,t->b", self._highest, weights.clip(min=0))
        sums += np.einsum("bt,t->b", self._lowest, weights.clip(max=0))
        return sums + _ROUNDING_TOLERANCE * (self._largest @ np.abs(weights))

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` matches, highest score first."""
        bounds = self._bounds(query)
        pending_blocks = np.argsort(-bounds)
        ids = scores = np.empty(0, np.int64)
        step, threshold = 1, np.iinfo(np.int64).min
        # Start with one block and double the step size, so queries with loose bounds need few iterations.
        while len(
            blocks := pending_blocks[:step][bounds[pending_blocks[:step]] >= threshold]
        ):
            new_ids = self._ids[blocks]
            new_scores = self._forward[blocks] @ query
            is_candidate = self._is_real[blocks] & (new_scores >= threshold)
            if exclude_id is not None:
                is_candidate &= new_ids != exclude_id
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1]
            self.blocks_scored += len(blocks)
            pending_blocks = pending_blocks[step:]
            step = min(2 * step, _MAX_BLOCKS_PER_STEP)
        return ids, scores


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = from_lists(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()), np.int64)
    matrix[row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values.to_numpy()
    return matrix


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool, block_size: int
) -> Columns:
    vectors = _pad_vectors(
        pa.chunked_array(queries["vector"].chunks + shard["vector"].chunks)
    )
    index = BlockIndex(
        shard["vec_id"].to_numpy(), vectors[queries.num_rows :], block_size
    )
    query_ids = queries["vec_id"].to_numpy()
    ids, scores = zip(
        *(
            index.search(query, k, query_id if skip_own_id else None)
            for query_id, query in zip(query_ids, vectors)
        )
    )
    counts = list(map(len, ids))
    versions = queries["version"].to_numpy()
    return (
        query_ids.repeat(counts),
        versions.repeat(counts),
        np.concatenate(ids),
        np.concatenate(scores),
    )
