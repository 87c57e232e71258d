"""Fuzzy title matching with MinHash LSH (Broder, 1997), avoiding an all-pairs comparison.

Only titles that share a bucket become candidate pairs, and each candidate is verified exactly. There are
no false positives, but a small fraction of pairs near the threshold is missed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    explode_outer,
    transform,
    xxhash64,
)

from reelmart.functions.titles import jaccard, trigrams
from reelmart.operators.joins import get_shuffle_partitions, skew_join
from reelmart.operators.matching import ANY_YEAR, near_years, offered_years, wanted_year
from reelmart.scratch import materialize

_HASH_SEED = 20_240_601


def _band_keys(trigram_hashes: Column, num_bands: int, band_size: int) -> Column:
    """Compute one key per band for a non-empty hash set. Keys collide with probability `similarity ** band_size`."""
    multipliers = (
        np.random.default_rng(_HASH_SEED).integers(
            2**64, size=(num_bands, band_size), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        keys = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for key, band in zip(keys, multipliers):
            for multiplier in band:
                key += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(0, keys.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return compute_band_keys(trigram_hashes)


def _with_trigram_hashes(df: DataFrame, year_col: str) -> DataFrame:
    """Add the title's trigram hashes (`pieces`) and a fingerprint of those hashes and the year (`spelling`)."""
    hashed = df.withColumn(
        "pieces", transform(trigrams(col("title")), lambda trigram: xxhash64(trigram))
    )
    return materialize(hashed.withColumn("spelling", xxhash64("pieces", year_col)))


def _spellings(df: DataFrame, year_col: str) -> DataFrame:
    """Deduplicate titles by fingerprint so each is compared only once, dropping those with no trigrams."""
    return (
        df.select("spelling", "pieces", year_col).filter("size(pieces) > 0").distinct()
    )


def _lsh_buckets(
    titles: DataFrame, years: Column, num_bands: int, band_size: int
) -> DataFrame:
    # Each title explodes into many buckets, so use more partitions than the input size suggests.
    df = titles.repartition(get_shuffle_partitions(titles.sparkSession), "spelling")
    return (
        df.select(
            "spelling",
            _band_keys(col("pieces"), num_bands, band_size).alias("keys"),
            years.alias("years"),
        )
        # With a plain explode, Spark would evaluate the UDF a second time just to check that the array is non-empty.
        .withColumn("key", explode_outer("keys"))
        .withColumn("year", explode("years"))
        .select("spelling", xxhash64("key", "year").alias("bucket"))
    )


def similar_titles(
    movies: DataFrame,
    catalog: DataFrame,
    threshold: float = 0.7,
    *,
    band_size: int = 6,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Return (`movie_id`, `imdb_id`, `similarity`) for each movie and catalog record with similar titles.

    Uses Jaccard similarity over word trigrams, ignoring case, punctuation and word order.
    Years may differ by one, and a movie without a year matches any year.

    :param band_size: hashes per LSH band; larger bands yield fewer false candidates but need more buckets per title.
    :param miss_rate: false negative rate for pairs exactly at the threshold; it drops quickly at higher similarity.
    """
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size)))
        if threshold < 1
        else 1
    )
    hashed_movies = _with_trigram_hashes(
        movies.select("movie_id", "title", "title_year"), "title_year"
    )
    hashed_catalog = _with_trigram_hashes(
        catalog.select("imdb_id", "title", "release_year"), "release_year"
    )
    movie_titles = _spellings(hashed_movies, "title_year")
    catalog_titles = _spellings(hashed_catalog, "release_year")

    catalog_buckets = _lsh_buckets(
        catalog_titles, offered_years(), num_bands, band_size
    ).toDF("record", "bucket")
    # Force a sort-merge join: Spark's size estimates ignore the bucket fan-out and could trigger a broadcast.
    hits = _lsh_buckets(movie_titles, near_years(), num_bands, band_size).join(
        catalog_buckets.hint("merge"), "bucket"
    )
    candidates = materialize(hits.select("spelling", "record").distinct())
    catalog_trigrams = catalog_titles.toDF("record", "record_pieces", "release_year")
    scored_pairs = materialize(
        skew_join(
            skew_join(candidates, movie_titles, "spelling"), catalog_trigrams, "record"
        )
        .filter(
            (wanted_year() == ANY_YEAR)
            | (F.abs(col("release_year") - wanted_year()) <= 1)
        )
        .select(
            "spelling",
            "record",
            jaccard(col("pieces"), col("record_pieces")).alias("similarity"),
        )
    )
    similar_pairs = scored_pairs.filter(col("similarity") >= threshold)
    matches = skew_join(
        hashed_catalog.selectExpr("imdb_id", "spelling AS record"),
        similar_pairs,
        "record",
    )
    # Salting handles skew from duplicate movie titles; AQE handles skew from duplicate catalog titles.
    return skew_join(
        hashed_movies.select("movie_id", "spelling"), matches, "spelling"
    ).drop("spelling", "record")
