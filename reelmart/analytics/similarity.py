"""Item-item similarity based on shared raters. Scores are exact, and highly active users are not excluded."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, row_number

from reelmart.functions.measures import is_rating_in_range
from reelmart.operators.co_ratings import PairCriteria, co_rating_products
from reelmart.operators.joins import skew_join
from reelmart.scratch import materialize

# Expected number of shared MinHash buckets for a pair at the overlap threshold. About 0.5% of such pairs share none.
_EXPECTED_BUCKETS = 6
# Skip the exact count for pairs whose estimated overlap is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 3
_LARGE_BUCKET_THRESHOLD = 32


def _audience_stats(interactions: DataFrame, min_raters: int) -> DataFrame:
    """Return the rater count (`raters`) and L2 norm (`length`) of each movie with at least `min_raters` raters."""
    stats = interactions.groupBy("movie_id").agg(
        count("*").alias("raters"), expr("sqrt(sum(value * value)) AS length")
    )
    return stats.filter(col("raters") >= min_raters)


def _cosine_similarities(
    interactions: DataFrame, audiences: DataFrame, criteria: PairCriteria
) -> DataFrame:
    unit_vectors = (
        skew_join(interactions, audiences, "movie_id")
        .withColumn("value", expr("value / length"))
        .drop("length")
    )
    return co_rating_products(materialize(unit_vectors), criteria)


def similar_movies(
    movies: DataFrame,
    ratings: DataFrame,
    *,
    k: int = 10,
    min_raters: int = 50,
    min_shared: int = 5,
) -> DataFrame:
    """Return the `k` nearest neighbours by cosine similarity of ratings for each movie with enough raters."""
    valid_ratings = ratings.filter(is_rating_in_range())
    interactions = materialize(
        valid_ratings.groupBy("user_id", "movie_id").agg(avg("rating").alias("value"))
    )
    audiences = materialize(
        _audience_stats(interactions, min_raters).join(movies, "movie_id", "left_semi")
    )
    symmetric_pairs = _cosine_similarities(
        interactions, audiences, PairCriteria(min_shared, best_per_movie=k)
    ).selectExpr(
        "stack(2, movie_id, other_id, other_id, movie_id) AS (movie_id, other_id)",
        "shared_raters",
        "dot AS similarity",
    )
    similarity_window = Window.partitionBy("movie_id").orderBy(
        F.round("similarity", 9).desc(), "other_id"
    )
    rank = row_number().over(similarity_window).alias("place")
    return symmetric_pairs.select(
        "movie_id", rank, "other_id", "shared_raters", "similarity"
    ).filter(col("place") <= k)


def _binary_interactions(ratings: DataFrame) -> DataFrame:
    return materialize(ratings.select("user_id", "movie_id").distinct()).withColumn(
        "value", lit(1.0)
    )


def _shared_audiences_by_product(
    interactions: DataFrame, audiences: DataFrame, min_raters: int, min_overlap: float
) -> DataFrame:
    # A Jaccard similarity of J implies a cosine similarity of at least 2J / (1 + J), and that the smaller
    # audience is at least J times the size of the larger.
    min_cosine = 2 * min_overlap / (1 + min_overlap)
    criteria = PairCriteria(
        max(1, math.floor(min_cosine * min_raters)),
        min_cosine,
        min_size_ratio=min_overlap,
    )
    return _cosine_similarities(interactions, audiences, criteria).drop("dot")


def _filter_by_overlap(
    pairs: DataFrame, audiences: DataFrame, min_overlap: float
) -> DataFrame:
    rater_counts = audiences.select("movie_id", "raters")
    return (
        pairs.join(rater_counts, "movie_id")
        .join(rater_counts.toDF("other_id", "other_raters"), "other_id")
        .withColumn(
            "overlap", expr("shared_raters / (raters + other_raters - shared_raters)")
        )
        .select("movie_id", "other_id", "shared_raters", "overlap")
        .filter(col("overlap") >= min_overlap)
    )


def shared_audiences(
    ratings: DataFrame, *, min_raters: int = 20, min_overlap: float = 0.25
) -> DataFrame:
    """Return all movie pairs whose rater sets have a Jaccard similarity of at least `min_overlap`."""
    interactions = _binary_interactions(ratings)
    audiences = materialize(_audience_stats(interactions, min_raters))
    return _filter_by_overlap(
        _shared_audiences_by_product(interactions, audiences, min_raters, min_overlap),
        audiences,
        min_overlap,
    )


def likely_shared_audiences(
    ratings: DataFrame, *, min_raters: int = 20, min_overlap: float = 0.25
) -> DataFrame:
    """Approximate `shared_audiences` with about 99% recall and exact scores, at a cost independent of user activity.

    Uses MinHash LSH, with each pair of adjacent hashes as a bucket key. Shared raters are counted for movies that
    share a bucket, have similar audience sizes and match on enough hashes. Oversized buckets skip the self-join:
    their movies fall back to the exact matrix product.
    """
    if not 0.1 <= min_overlap <= 1:
        raise ValueError("sketches suit overlaps of 0.1 or more; use shared_audiences")
    num_hashes = math.ceil(_EXPECTED_BUCKETS / min_overlap**2)
    interactions = _binary_interactions(ratings)
    minhash_exprs = ", ".join(
        f"min(xxhash64({seed}, user_id))" for seed in range(num_hashes)
    )
    sketches = interactions.groupBy("movie_id").agg(
        count("*").alias("raters"), expr(f"array({minhash_exprs}) AS sketch")
    )
    sketches = materialize(sketches.filter(col("raters") >= min_raters))

    bucket_expr = f"explode(transform(sketch, (least, at) -> xxhash64(least, sketch[(at + 1) % {num_hashes}]))) AS bucket"
    buckets = sketches.selectExpr("movie_id", bucket_expr)
    buckets = materialize(
        skew_join(
            buckets, buckets.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
    )
    is_large_bucket = col("count") > _LARGE_BUCKET_THRESHOLD
    pairs = _count_shared_raters(
        interactions,
        _candidate_pairs(
            buckets.filter(~is_large_bucket), sketches, num_hashes, min_overlap
        ),
    )
    if not buckets.filter(is_large_bucket).isEmpty():
        fallback_movies = sketches.join(
            buckets.filter(is_large_bucket), "movie_id", "left_semi"
        )
        fallback_movies = materialize(
            fallback_movies.selectExpr("movie_id", "raters", "sqrt(raters) AS length")
        )
        pairs = pairs.union(
            _shared_audiences_by_product(
                interactions, fallback_movies, min_raters, min_overlap
            )
        ).distinct()
    return _filter_by_overlap(pairs, sketches, min_overlap)


def _candidate_pairs(
    buckets: DataFrame, sketches: DataFrame, num_hashes: int, min_overlap: float
) -> DataFrame:
    """Return LSH candidate pairs (`movie_id`, `other_id`), with the smaller audience first."""
    other_buckets = buckets.selectExpr("bucket", "movie_id AS other_id")
    collisions = buckets.join(other_buckets, "bucket").filter("movie_id < other_id")
    min_matches = num_hashes * min_overlap - _STANDARD_ERRORS * math.sqrt(
        num_hashes * min_overlap * (1 - min_overlap)
    )
    return (
        collisions.select("movie_id", "other_id")
        .distinct()
        .join(sketches, "movie_id")
        .join(sketches.toDF("other_id", "other_raters", "other_sketch"), "other_id")
        .filter(
            f"least(raters, other_raters) / greatest(raters, other_raters) >= {min_overlap}"
        )
        .filter(f"size(array_intersect(sketch, other_sketch)) >= {min_matches}")
        .selectExpr(
            "if(raters <= other_raters, array(movie_id, other_id), array(other_id, movie_id)) AS pair"
        )
        .selectExpr("pair[0] AS movie_id", "pair[1] AS other_id")
    )


def _count_shared_raters(interactions: DataFrame, pairs: DataFrame) -> DataFrame:
    raters = skew_join(interactions.drop("value"), materialize(pairs), "movie_id")
    shared = raters.join(
        interactions.selectExpr("user_id", "movie_id AS other_id"),
        ["user_id", "other_id"],
    )
    ordered = shared.selectExpr(
        "least(movie_id, other_id) AS movie_id",
        "greatest(movie_id, other_id) AS other_id",
    )
    return ordered.groupBy(ordered.columns).agg(count("*").alias("shared_raters"))
