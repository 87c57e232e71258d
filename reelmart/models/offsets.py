"""Baseline rating model: global mean plus a movie bias and a user bias (Koren, 2009)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelmart.operators.joins import CachedSkewedTable, skew_join
from reelmart.scratch import materialize

# Iterations between materializations, which bound the query plan size and the recomputation after an executor loss.
_ITERATIONS_PER_PLAN = 5


@dataclass(frozen=True)
class BiasModel:
    """A fitted model; `mean` is None if there were no ratings."""

    mean: float | None
    movies: DataFrame
    """(`movie_id`, `offset`)"""
    users: DataFrame
    """(`user_id`, `offset`)"""


def fit_bias_model(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> BiasModel:
    """Fit movie and user biases by alternating updates, with user biases initialized to 0.

    `damping` is a pseudo-count of zero-residual ratings that shrinks biases based on few ratings toward 0.
    """
    global_mean = ratings.agg(avg("rating")).first()[0]
    df = ratings.select("user_id", "movie_id", "rating")
    bias = (
        F.sum(col("rating") - lit(global_mean) - col("offset")) / (count("*") + damping)
    ).alias("offset")
    movie_biases = df.withColumn("offset", lit(0.0)).groupBy("movie_id").agg(bias)
    with CachedSkewedTable(df, "user_id") as by_user, CachedSkewedTable(
        df, "movie_id"
    ) as by_movie:
        for iteration in range(1, iterations):
            if iteration % _ITERATIONS_PER_PLAN == 0:
                movie_biases = materialize(movie_biases)
            user_biases = by_movie.join(movie_biases).groupBy("user_id").agg(bias)
            movie_biases = by_user.join(user_biases).groupBy("movie_id").agg(bias)
        movie_biases = materialize(movie_biases)
    return BiasModel(
        global_mean,
        movie_biases,
        skew_join(df, movie_biases, "movie_id").groupBy("user_id").agg(bias),
    )


def bias_adjusted_ratings(ratings: DataFrame) -> DataFrame:
    """Return each movie's mean rating, both raw and adjusted for user bias."""
    bias_model = fit_bias_model(ratings)
    raw_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("num_ratings"), avg("rating").alias("raw_mean")
    )
    adjusted = bias_model.movies.select(
        "movie_id", (col("offset") + lit(bias_model.mean)).alias("adjusted_mean")
    )
    return raw_stats.join(adjusted, "movie_id")
