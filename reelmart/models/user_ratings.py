"""Predict a user's rating of a movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    map_from_entries,
    struct,
    zeroifnull,
)

from reelmart.functions.measures import RATING_MIDPOINT, clip_rating
from reelmart.models.offsets import fit_bias_model
from reelmart.operators.joins import SkewedTable, bounded_tasks
from reelmart.scratch import materialize


class RatingModel:
    """Predicts ratings as the global mean plus movie bias, user bias and the user's affinity for the movie's genres.

    Biases and affinities are damped means, so they are 0 for an unseen user or movie. The model is stored as a
    movie table and a user table, with at most one entry per genre in each row. Scoring takes two joins, and neither
    table has to fit on a single machine.
    """

    def __init__(
        self,
        ratings: DataFrame,
        links: DataFrame,
        iterations: int = 3,
        damping: float = 2,
        genre_damping: float = 5,
    ):
        with bounded_tasks(ratings.sparkSession, ratings.count()):
            self._fit(ratings, links, iterations, damping, genre_damping)

    def _fit(
        self,
        ratings: DataFrame,
        links: DataFrame,
        iterations: int,
        damping: float,
        genre_damping: float,
    ) -> None:
        bias_model = fit_bias_model(ratings, iterations, damping)
        self._mean = RATING_MIDPOINT if bias_model.mean is None else bias_model.mean
        genres = (
            links.dropna()
            .groupBy("movie_id")
            .agg(collect_set("genre_id").alias("genres"))
        )
        self._movies = materialize(
            bias_model.movies.toDF("movie_id", "movie_offset").join(
                genres, "movie_id", "full"
            )
        )
        user_biases = materialize(bias_model.users).toDF("user_id", "user_offset")

        residuals = self._with_baseline(ratings, user_biases).selectExpr(
            "user_id", "explode(genres) AS genre_id", "rating - baseline AS surprise"
        )
        score = F.sum("surprise") / (count("*") + genre_damping)
        by_genre = map_from_entries(collect_list(struct("genre_id", "taste"))).alias(
            "tastes"
        )
        affinities = (
            residuals.groupBy("user_id", "genre_id")
            .agg(score.alias("taste"))
            .groupBy("user_id")
            .agg(by_genre)
        )
        self._users = materialize(user_biases.join(affinities, "user_id", "left"))

    def _with_baseline(self, df: DataFrame, users: DataFrame) -> DataFrame:
        """Join the movie and user parameters and add `baseline`. Hot keys for both joins are counted on `df`."""
        with_movies = SkewedTable(df, "movie_id").join(self._movies, "left")
        joined = SkewedTable(df, "user_id").carried_to(with_movies).join(users, "left")
        return joined.withColumn(
            "baseline",
            self._mean + zeroifnull("movie_offset") + zeroifnull("user_offset"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted`, clipped to the rating scale, to a DataFrame with `user_id` and `movie_id` columns."""
        affinity = expr(
            "aggregate(genres, 0D, (total, genre) -> total + zeroifnull(tastes[genre])) / size(genres)"
        )
        predicted = clip_rating(col("baseline") + zeroifnull(affinity))
        return self._with_baseline(df, self._users).select(
            *df.columns, predicted.alias("predicted")
        )
