"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled Hamming distance comparison.

Fingerprints are deduplicated first, so a large group of copies is processed only once. The distinct fingerprints
are sorted by popcount and split into tiles. Two tiles are compared exhaustively using XOR and popcount. A tile
pair is pruned if its popcounts differ by more than the radius, since it cannot contain a match.

To scale to a large corpus, tiles are built within LSH buckets (the `lane` column). Fingerprints within radius r
agree on at least one of r + 1 disjoint bit bands, so they share that band's bucket and no match is missed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from reelmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_slices,
    run_offsets,
    split_rows,
    to_binary,
)
from reelmart.llm.tables import (
    ROW_KEY_TYPE,
    Columns,
    as_record,
    map_batches,
    row_key,
    checkpoint_table,
)
from reelmart.llm.words import Words
from reelmart.operators.graph import connected_components
from reelmart.operators.joins import skew_join

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Number of tile rows compared at a time, so the XOR results fit in the CPU cache.
_STRIP_SIZE = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 2048,
    lane_size: int = 32_768,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (64-bit bigint) and `component_id` (its group's lowest id).

    A group is a connected component of the graph linking fingerprints within Hamming distance `radius`. Text is
    ASCII-lowercased before shingling. A text shorter than `shingle_words` forms a single shingle, and a text with
    no words gets fingerprint 0, which is matched like any other. Null ids sort last, so `component_id` is null
    only if the group has no other id. `tile_size` and `lane_size` affect performance only, not the result.
    """
    grouped_docs = _assign_duplicate_groups(
        docs, shingle_words, radius, tile_size, lane_size
    )
    return grouped_docs.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 2048,
    lane_size: int = 32_768,
) -> DataFrame:
    """Keep one full row per group in `near_duplicate_groups`: the lowest id, once even if that id is duplicated."""
    canonical_keys = (
        _assign_duplicate_groups(docs, shingle_words, radius, tile_size, lane_size)
        .filter("key = keeper")
        .select("key")
    )
    unique_docs = docs.select(row_key().alias("key"), as_record(docs)).dropDuplicates(
        ["key"]
    )
    return unique_docs.join(canonical_keys.distinct(), "key").select("record.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int, lane_size: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and `keeper` (the lowest key in its group)."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("a shingle needs a word, and the radius must be from 0 to 63")
    fingerprints = map_batches(
        docs.select(row_key().alias("key"), "text"),
        lambda batch: (
            batch["key"],
            compute_fingerprints(batch["text"], shingle_words).view(np.int64),
        ),
        f"key {ROW_KEY_TYPE}, fingerprint long",
    )
    fingerprints = checkpoint_table(fingerprints)
    distinct = checkpoint_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    tiles = checkpoint_table(
        _build_tiles(distinct.select("fingerprint"), radius, tile_size, lane_size)
    )
    edges = map_batches(
        _tile_pairs(tiles, radius),
        partial(_compare_tiles, radius=radius),
        "a long, b long",
    )
    components = connected_components(checkpoint_table(edges)).toDF(
        "fingerprint", "root"
    )
    labeled = checkpoint_table(
        distinct.join(components, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = labeled.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("size")
    )
    canonical_keys = checkpoint_table(
        skew_join(labeled, groups.filter("size > 1"), "root").select(
            "fingerprint", "keeper"
        )
    )
    return skew_join(fingerprints, canonical_keys, "fingerprint", "left").withColumn(
        "keeper", coalesce("keeper", "key")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    text_indices = row_indices(lengths_to_offsets(shingle_counts))
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.offsets[1:][text_indices])
    joined, byte_offsets = words.spaced()
    spans = zip(memoryview(byte_offsets[starts]), memoryview(byte_offsets[stops] - 1))
    hashes = np.array(
        [xxh64_intdigest(joined[start:stop], _SEED) for start, stop in spans], "<u8"
    )
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<u8")
        .ravel()
    )


def _lsh_buckets(num_fingerprints: int, radius: int, lane_size: int) -> Column:
    """Return a fingerprint's LSH bucket ids, using bands just wide enough for buckets of `lane_size`.

    Falls back to a single bucket when that is cheaper.
    """
    num_bands = radius + 1
    band_width = min(
        64 // num_bands, math.ceil(math.log2(max(num_fingerprints / lane_size, 1)))
    )
    buckets_per_band = 1 << band_width
    if buckets_per_band <= num_bands:
        return array(lit(0).cast("long"))
    bands = [
        shiftrightunsigned("fingerprint", i * band_width).bitwiseAND(
            buckets_per_band - 1
        )
        for i in range(num_bands)
    ]
    return array([band + i * buckets_per_band for i, band in enumerate(bands)])


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_size: int, lane_size: int
) -> DataFrame:
    """Pack distinct fingerprints into tiles of up to `tile_size` that share a bucket and popcount.

    Each row is one tile, with its lowest fingerprint as the `tile` id.
    """

    def split_into_tiles(batch: pa.RecordBatch) -> Columns:
        buckets, popcounts, values = (column.to_numpy() for column in batch.columns)
        offsets = split_rows(run_offsets(buckets, popcounts), tile_size)
        return (
            buckets[offsets[:-1]],
            popcounts[offsets[:-1]],
            values[offsets[:-1]],
            to_binary(values, offsets),
        )

    bucket = explode(_lsh_buckets(fingerprints.count(), radius, lane_size))
    bucketed = fingerprints.select(
        bucket.alias("lane"), bit_count("fingerprint").alias("ones"), "fingerprint"
    )
    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    return map_batches(
        ordered, split_into_tiles, "lane long, ones int, tile long, members binary"
    )


def _tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the `left` and `right` fingerprints of each candidate tile pair.

    Pairs are generated from tile ids. Fingerprints are then joined by tile, spreading a skewed bucket across tasks.
    """
    probes = tiles.selectExpr(
        "lane",
        "ones AS own",
        "tile AS a",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    )
    pairs = probes.join(
        tiles.selectExpr("lane", "ones", "tile AS b"), ["lane", "ones"]
    ).filter("own < ones OR a <= b")
    left = tiles.selectExpr("lane", "tile AS a", "members AS left")
    right = tiles.selectExpr("lane", "tile AS b", "members AS right")
    return (
        pairs.join(left, ["lane", "a"])
        .join(right, ["lane", "b"])
        .select("left", "right")
    )


def _compare_tiles(pairs: pa.RecordBatch, radius: int) -> Columns:
    """Return spanning edges that connect the fingerprints within Hamming distance `radius` in each tile pair."""
    (left_values, left_offsets), (right_values, right_offsets) = (
        from_binary(column, np.uint64) for column in pairs.columns
    )
    spanning_forests = []
    for left_slice, right_slice in zip(
        row_slices(left_offsets), row_slices(right_offsets)
    ):
        a, b = left_values[left_slice], right_values[right_slice]
        match_indices = [
            np.flatnonzero(
                np.bitwise_count(a[row : row + _STRIP_SIZE, None] ^ b) <= radius
            )
            + row * len(b)
            for row in range(0, len(a), _STRIP_SIZE)
        ]
        rows, columns = np.divmod(np.concatenate(match_indices), len(b))
        spanning_forests.append(_spanning_star_edges(np.stack([a[rows], b[columns]])))
    return list(_spanning_star_edges(np.hstack(spanning_forests).view(np.int64)))


def _spanning_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to a spanning forest linking each node to the lowest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, root[endpoints[0]] != root[endpoints[1]]]).size:
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
