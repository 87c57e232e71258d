"""Approximate distinct counts, quantiles and heavy hitters using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from reelmart.functions.measures import has_valid_timestamp, rating_day
from reelmart.operators.joins import skew_join

# 2**13 HyperLogLog registers give a standard error of about 1 percent in 8 KiB.
_HLL_PRECISION = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_500
# Pre-merge sketches in this many groups so that no single task receives one from every partition.
_MERGE_GROUPS = 128


def audience_sketches(
    ratings: DataFrame, genres: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct raters per genre and `rating_year`."""
    dated_ratings = ratings.filter(has_valid_timestamp()).select(
        "user_id", "movie_id", year(rating_day()).alias("rating_year")
    )
    return (
        skew_join(dated_ratings, links, "movie_id")
        .groupBy("genre_id", "rating_year")
        .agg(hll_sketch_agg("user_id", _HLL_PRECISION).alias("sketch"))
        .join(genres, "genre_id")
        .select("genre", "rating_year", "sketch")
    )


def audience_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year. Rows with a null key are totals, which count each user once."""
    return sketches.cube("genre", "rating_year").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_raters")
    )


def rating_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the per-user and per-movie rating counts and means."""

    def compute_measures(entity: str) -> DataFrame:
        entity_stats = ratings.groupBy(f"{entity}_id").agg(
            count("*").cast("double").alias(f"{entity}_count"),
            avg("rating").alias(f"{entity}_mean"),
        )
        return entity_stats.unpivot(
            [], [f"{entity}_count", f"{entity}_mean"], "measure", "value"
        )

    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_measures("user")
        .union(compute_measures("movie"))
        .groupBy("measure")
        .agg(
            count("*").alias("population"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("spread"),
        )
        .select(
            "measure", "population", explode("spread").alias("percentile", "estimate")
        )
        .select("measure", "percentile", "population", "estimate")
    )


def most_rated_movies(ratings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find movies with at least roughly `min_support` of all rows, in one pass using frequent-item sketches.

    The count error, as a fraction of all rows, is less than a quarter of `min_support`. Every movie above
    `min_support` is returned, and none below half of it.
    """
    max_tracked = round(20 / min_support)
    max_reported = round(2 / min_support)
    sketches = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(movie_id, {max_tracked}) AS summary"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = f"inline(approx_top_k_estimate(summary, {max_reported})) AS (movie_id, approx_rows)"
    return merged.selectExpr(estimates, "total_rows").filter(
        col("approx_rows") >= 0.75 * min_support * col("total_rows")
    )
