"""Compute exact dot products between movie rating vectors using tiled sparse matrix multiplication.

A self-join on ratings would produce a row for every pair of movies per user, so one very active user would
dominate the job. Instead, movies are hashed into as few blocks as memory allows, and each pair of blocks forms
a tile. A rating is shuffled, in compressed packets, only to the tiles where its user has another rating. Each
task aggregates one tile at a time in bounded batches and emits only the candidate pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    floor,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.joins import get_shuffle_partitions, skew_join
from reelmart.scratch import materialize

_TILE = ("row_block", "column_block")
_ADDRESS = ["task", *_TILE, "part", "by_user"]
_RATING = np.dtype(
    [
        ("user_id", np.int64),
        ("movie_id", np.int64),
        ("value", np.float64),
        ("side", np.int8),
    ]
)
_PACKETS = "task int, row_block bigint, column_block bigint, part bigint, by_user boolean, size bigint, packet binary"
_PAIRS = "movie_id bigint, other_id bigint, shared_raters bigint, dot double"
_CELL = np.dtype(
    [("row", np.int64), ("column", np.int64), ("shared", np.int64), ("dot", np.float64)]
)
_PRODUCTS_AT_ONCE = 250_000
_PACKED_AT_ONCE = 500_000
# Split a tile when it exceeds its target size by this factor.
_OVERSIZE = 4
# Keep pairs within this tolerance of a threshold, since they may still qualify after the caller's rounding.
_SLACK = 1e-8
_SIZE_LEVELS = 8


@dataclass(frozen=True)
class PairCriteria:
    """Pruning criteria for movie pairs. Extra pairs may be returned, but none with fewer than `min_shared` raters.

    With `lowest_ids_win`, ties between a movie's pairs with equal dot products are broken by lowest ID.
    A pair may be pruned if the ratio of its movies' rater counts is below `min_size_ratio`. If such a pair is
    still returned, its sums may omit some users.
    """

    min_shared: int = 1
    min_dot: float = -math.inf
    best_per_movie: int | None = None
    lowest_ids_win: bool = False
    min_size_ratio: float = 0


def co_rating_products(
    ratings: DataFrame, wanted: PairCriteria, tile_rows: int = 2_000_000
) -> DataFrame:
    """Return (`movie_id`, `other_id`, `shared_raters`, `dot`) for co-rated movie pairs, with the lower ID first.

    `ratings` has one (`user_id`, `movie_id`, `value`, `raters`) row per user and movie and is scanned several times.
    Values must be nonzero, and `raters` is the movie's row count. A movie large enough to fill a block gets a
    dedicated one. Tiles far larger than `tile_rows` are split.
    """
    num_blocks = _block_count(ratings, tile_rows)
    routed = _route_to_tiles(ratings, num_blocks, tile_rows, wanted.min_size_ratio)
    tile_sizes = materialize(routed.groupBy(*_TILE).count())
    splits = tile_sizes.select(
        *_TILE, ceil(col("count") / tile_rows).alias("parts")
    ).filter(f"parts > {_OVERSIZE}")
    # Tiles are few and large, so assign them to tasks round-robin. Hash partitioning would distribute them unevenly.
    min_tasks = math.ceil(
        (tile_sizes.agg(F.sum("count")).first()[0] or 0) / (_OVERSIZE * tile_rows)
    )
    num_tasks = min(
        num_blocks * (num_blocks + 1) // 2,
        max(min_tasks, 4 * get_shuffle_partitions(ratings.sparkSession)),
    )
    row_block, col_block = (f"pmod({name}, {num_blocks})" for name in _TILE)
    task_id = expr(
        f"int(({col_block} * ({col_block} + 1) DIV 2 + {row_block} + part) % {num_tasks})"
    )

    def multiply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Tiles split by user produce partial sums, which cannot be used for pruning.
        *_, by_user = key
        return _multiply_tile(batches, PairCriteria() if by_user.as_py() else wanted)

    return (
        _partition_tiles(
            skew_join(routed, materialize(splits), _TILE, "left"), num_blocks
        )
        .withColumn("task", task_id)
        .withColumns(
            {name: col(name).cast("bigint") for name in ("user_id", "movie_id")}
        )
        .mapInArrow(_iter_packets, _PACKETS)
        .repartitionById(num_tasks, "task")
        .groupBy(_ADDRESS)
        .applyInArrow(multiply, _PAIRS)
        .groupBy("movie_id", "other_id")
        .agg(F.sum("shared_raters").alias("shared_raters"), F.sum("dot").alias("dot"))
        .filter(col("shared_raters") >= wanted.min_shared)
    )


def _route_to_tiles(
    ratings: DataFrame, num_blocks: int, tile_rows: int, min_size_ratio: float
) -> DataFrame:
    """Replicate each rating to the tiles that need it. `side` is -1 for rows, 1 for columns and 0 for both."""
    movie_hash = xxhash64("movie_id")
    block = when(col("raters") > tile_rows / 2, movie_hash).otherwise(
        pmod(movie_hash, lit(num_blocks))
    )
    # Bucket rater counts into log-scale levels, such that `min_size_ratio` spans just under `_SIZE_LEVELS` levels.
    levels_per_log = (
        _SIZE_LEVELS / (_SLACK - math.log(min(min_size_ratio, 1)))
        if min_size_ratio > 0
        else 0
    )
    level = floor(log("raters") * levels_per_log)
    entries = ratings.select(
        "user_id", "movie_id", "value", block.alias("block"), level.alias("level")
    )
    # Each user's list has at most one entry per block, so it stays bounded even for very active users.
    user_blocks = (
        entries.groupBy("user_id", col("block").alias("partner"))
        .agg(
            expr("count(*) > 1 AS repeated"),
            F.min("level").alias("lowest"),
            F.max("level").alias("highest"),
        )
        .groupBy("user_id")
        .agg(
            collect_list(struct("partner", "repeated", "lowest", "highest")).alias(
                "partners"
            )
        )
    )
    return (
        skew_join(entries, materialize(user_blocks), "user_id")
        .select(*entries.columns, inline("partners"))
        .filter("partner <> block OR repeated")
        .filter(f"level BETWEEN lowest - {_SIZE_LEVELS} AND highest + {_SIZE_LEVELS}")
        .selectExpr(
            "least(block, partner) AS row_block",
            "greatest(block, partner) AS column_block",
            "int(block > partner) - int(block < partner) AS side",
            "user_id",
            "movie_id",
            "value",
        )
    )


def _partition_tiles(routed: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each rating to every sub-partition (`part`) of its tile that needs it.

    A tile of two regular blocks is split by movie on both sides, like the full matrix, which keeps its sums complete
    and spreads out very active users. A tile with a single-movie block is split by user (`by_user`), and Spark
    aggregates the partial sums; each part yields at most one pair per movie.
    """
    has_dedicated_block = f"row_block < 0 OR column_block >= {num_blocks}"
    by_user = expr(f"parts IS NOT NULL AND ({has_dedicated_block})")
    flagged = routed.withColumn("by_user", by_user).fillna(1, ["parts"])
    replicated = flagged.selectExpr(
        "*",
        "pmod(xxhash64(movie_id, parts), parts) AS own",
        "explode(sequence(0L, if(by_user, 0, parts - 1))) AS other",
    )
    with_side = replicated.withColumn(
        "side", expr("if(side = 0, int(own > other) - int(own < other), side)")
    )
    movie_part_expr = "if(side > 0, other * parts + own, own * parts + other)"
    part_expr = f"if(by_user, pmod(xxhash64(user_id), parts), {movie_part_expr})"
    return with_side.withColumn("part", expr(part_expr)).drop("parts", "own", "other")


def _block_count(ratings: DataFrame, tile_rows: int) -> int:
    """Return the minimum block count that keeps the average tile within `tile_rows` and gives every task a tile.

    A rating is replicated to at most one tile per block, and at most one per other rating by the same user.
    """
    user_counts = ratings.groupBy("user_id").count()
    num_rows, sum_squares = user_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(sum(pow(count, 2)), 0)"
    ).first()
    min_blocks = min(2 * num_rows / tile_rows, math.sqrt(2 * sum_squares / tile_rows))
    return max(
        math.ceil(min_blocks),
        math.isqrt(2 * get_shuffle_partitions(ratings.sparkSession)),
    )


def _iter_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer a bounded number of routed ratings and emit one packet row per `_ADDRESS` key on each flush."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch)
        if num_buffered >= _PACKED_AT_ONCE:
            yield _pack_ratings(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _pack_ratings(buffer)


def _pack_ratings(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    routed = pa.Table.from_batches(batches)
    routed = routed.append_column("row", pa.array(np.arange(len(routed))))
    groups = routed.group_by(_ADDRESS, use_threads=False).aggregate([("row", "list")])
    users, movies, values, sides = (
        routed[name].to_numpy().astype(_RATING[name], copy=False)
        for name in _RATING.names
    )
    sizes, packets = [], []
    for group in groups["row_list"]:
        indices = group.values.to_numpy()
        indices = indices[np.argsort(users[indices])]
        # Delta-encode user IDs and byte-shuffle all IDs so that their zero bytes are contiguous and compress well.
        id_bytes = (
            np.column_stack([np.diff(users[indices], prepend=0), movies[indices]])
            .view(np.uint8)
            .T
        )
        raw_bytes = (
            id_bytes.tobytes() + values[indices].tobytes() + sides[indices].tobytes()
        )
        sizes.append(len(indices))
        packets.append(pa.compress(raw_bytes, "zstd", asbytes=True))
    group_keys = {name: groups[name].combine_chunks() for name in _ADDRESS}
    return pa.record_batch({**group_keys, "size": sizes, "packet": packets})


def _unpack_ratings(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Decode a tile's packets into a structured array of ratings."""
    packets = [
        packet
        for batch in batches
        for packet in zip(batch["size"].to_pylist(), batch["packet"].to_pylist())
    ]
    tile = np.empty(sum(size for size, _ in packets), _RATING)
    start = 0
    for size, packet in packets:
        raw_bytes = np.frombuffer(
            pa.decompress(packet, size * _RATING.itemsize, "zstd", asbytes=True),
            np.uint8,
        )
        id_bytes, values, sides = np.split(
            raw_bytes, [size * _RATING.fields[name][1] for name in ("value", "side")]
        )
        deltas, movies = id_bytes.reshape(-1, size).T.copy().view(np.int64).T
        for name, column in zip(
            _RATING.names,
            (deltas.cumsum(), movies, values.view(np.float64), sides.view(np.int8)),
        ):
            tile[name][start : start + size] = column
        start += size
    return tile


class _TileSide:
    """One block of a tile's ratings, selected by `mask` and sorted by `order`, with movies reindexed from 0."""

    def __init__(self, tile: np.ndarray, mask: np.ndarray, order: str):
        indices = np.flatnonzero(mask)[np.argsort(tile[order][mask])]
        self.users = tile["user_id"][indices].astype(np.int32)
        self.values = tile["value"][indices]
        self.movie_ids, self.movies = np.unique(
            tile["movie_id"][indices], return_inverse=True
        )

    def vector_of(self, user: int) -> np.ndarray:
        user_mask = self.users == user
        return np.bincount(
            self.movies[user_mask], self.values[user_mask], len(self.movie_ids)
        )


def _split_tile_sides(tile: np.ndarray) -> tuple[_TileSide, _TileSide, int, bool]:
    """Reindex users from 0 in place and return the row side, column side, user count and whether the sides differ."""
    user_ids, tile["user_id"] = np.unique(tile["user_id"], return_inverse=True)
    side = tile["side"]
    return (
        _TileSide(tile, side <= 0, "movie_id"),
        _TileSide(tile, side >= 0, "user_id"),
        len(user_ids),
        side.any(),
    )


def _multiply_tile(
    packets: Iterator[pa.RecordBatch], wanted: PairCriteria
) -> Iterator[pa.RecordBatch]:
    # Release any memory that Arrow's pool still holds from earlier packing on this worker.
    pa.default_memory_pool().release_unused()
    rows, columns, num_users, is_off_diagonal = _split_tile_sides(
        _unpack_ratings(packets)
    )
    row_counts, col_counts = (
        np.bincount(side.users, minlength=num_users) for side in (rows, columns)
    )
    col_starts = np.cumsum(col_counts) - col_counts

    # A pair needs `min_shared` raters, so up to `min_shared - 1` heavy users can skip the pairwise expansion.
    # Their contributions are added to the pairs generated by the remaining users.
    pair_counts = row_counts * col_counts
    top_users = np.argsort(-pair_counts)[: wanted.min_shared - 1]
    heavy_users = top_users[
        pair_counts[top_users] > pair_counts.sum() / (2 * wanted.min_shared)
    ]
    heavy_vectors = [
        (rows.vector_of(user), columns.vector_of(user)) for user in heavy_users
    ]
    col_counts[heavy_users] = 0

    def iter_cells() -> Iterator[np.ndarray]:
        batches = _summed_products(
            rows, columns, col_starts[rows.users], col_counts[rows.users]
        )
        for row, column, shared, dot in batches:
            for row_vector, column_vector in heavy_vectors:
                product = row_vector[row] * column_vector[column]
                shared = shared + (product != 0)
                dot = dot + product
            mask = (
                (shared >= wanted.min_shared)
                & (dot >= wanted.min_dot - _SLACK)
                & (is_off_diagonal | (row < column))
            )
            yield np.rec.fromarrays(
                [row[mask], column[mask], shared[mask], dot[mask]], dtype=_CELL
            )

    for cells in (
        _top_k_cells(iter_cells(), len(columns.movie_ids), wanted)
        if wanted.best_per_movie
        else iter_cells()
    ):
        low_ids, high_ids = np.sort(
            [rows.movie_ids[cells["row"]], columns.movie_ids[cells["column"]]], axis=0
        )
        pairs = {
            "movie_id": low_ids,
            "other_id": high_ids,
            "shared_raters": cells["shared"],
            "dot": cells["dot"],
        }
        yield pa.record_batch(pairs)


def _top_k_cells(
    batches: Iterator[np.ndarray], num_columns: int, wanted: PairCriteria
) -> Iterator[np.ndarray]:
    """Yield the cells that are top-k candidates in their row or column, without duplicates.

    Batches contain complete rows, so row candidates are emitted immediately. Column candidates are accumulated
    across the tile.
    """
    col_top_k = np.empty(0, _CELL)
    emitted = np.empty(0, bool)
    col_thresholds = np.full(num_columns, -np.inf)
    for cells in batches:
        in_row_top_k = _top_k_candidates(
            cells["row"], cells["column"], cells["dot"], wanted
        )[0]
        yield cells[in_row_top_k]
        mask = cells["dot"] >= col_thresholds[cells["column"]]
        col_top_k = np.concatenate([col_top_k, cells[mask]])
        emitted = np.concatenate([emitted, in_row_top_k[mask]])
        in_col_top_k, thresholds = _top_k_candidates(
            col_top_k["column"], col_top_k["row"], col_top_k["dot"], wanted
        )
        col_thresholds[col_top_k["column"]] = thresholds
        col_top_k = col_top_k[in_col_top_k]
        emitted = emitted[in_col_top_k]
    yield col_top_k[~emitted]


def _summed_products(
    rows: _TileSide, columns: _TileSide, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Multiply each row entry by its slice of column entries and yield (row, column, count, sum) batches.

    A movie never spans batches, so each batch's sums are complete. A movie has at most one product per column entry.
    """
    movie_starts = np.flatnonzero(np.diff(rows.movies, prepend=-1))
    batch_ids = (np.cumsum(lengths) - lengths)[movie_starts] // _PRODUCTS_AT_ONCE
    for indices in np.split(
        np.arange(len(lengths)), movie_starts[1:][np.diff(batch_ids) > 0]
    ):
        sizes = lengths[indices]
        left_idx = np.repeat(indices, sizes)
        right_idx = np.arange(len(left_idx)) + np.repeat(
            starts[indices] - (np.cumsum(sizes) - sizes), sizes
        )
        cell_ids = (
            rows.movies[left_idx] * len(columns.movie_ids) + columns.movies[right_idx]
        )
        cell_ids, inverse, counts = np.unique(
            cell_ids, return_inverse=True, return_counts=True
        )
        if len(cell_ids):
            row, column = np.divmod(cell_ids, len(columns.movie_ids))
            yield row, column, counts, np.bincount(
                inverse, rows.values[left_idx] * columns.values[right_idx]
            )


def _top_k_candidates(
    groups: np.ndarray, other_ids: np.ndarray, scores: np.ndarray, wanted: PairCriteria
) -> tuple[np.ndarray, ...]:
    """Return a mask of each group's top-k candidates and, for each entry, its group's minimum qualifying score."""
    k = wanted.best_per_movie
    order = np.lexsort((other_ids, -scores, groups))
    start, end = (
        np.searchsorted(groups[order], groups, side) for side in ("left", "right")
    )
    thresholds = np.where(
        end - start >= k,
        scores[order][np.minimum(start + k, end) - 1] - _SLACK,
        -np.inf,
    )
    is_candidate = scores >= thresholds
    if wanted.lowest_ids_win:
        current, lagged = order[k:], order[:-k]
        is_candidate[
            current[
                (groups[current] == groups[lagged])
                & (scores[current] == scores[lagged])
            ]
        ] = False
    return is_candidate, thresholds
