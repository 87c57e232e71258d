"""The standard reports and their underlying aggregates.

`totals` is always `compute_rating_totals(ratings, "movie_id")` or a saved table with the same schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, count, desc, row_number

from reelmart.functions.measures import (
    MISSING_METADATA_CONDITION,
    release_year,
    rounded_mean,
)
from reelmart.operators.ordering import top_k
from reelmart.operators.totals import roll_up

# Minimum number of ratings required to report a movie's or genre's average.
MIN_MOVIE_RATINGS = 50
MIN_GENRE_RATINGS = 10


def best_rated_order() -> list[Column]:
    """Return the sort order for top-movie lists. Ties are determined on the rounded mean, as displayed."""
    return [desc("avg_rating"), desc("num_ratings"), asc("movie_id")]


def most_rated_order() -> list[Column]:
    """Return the sort order for backfills, most-rated movies first."""
    return [desc("num_ratings"), asc("movie_id")]


def _average_ratings(
    totals: DataFrame, *key_columns: str, min_ratings: int = 1
) -> DataFrame:
    eligible_totals = totals.filter(col("num_ratings") >= min_ratings)
    return eligible_totals.select(
        *key_columns, rounded_mean().alias("avg_rating"), "num_ratings"
    )


def movie_averages(
    movies: DataFrame, totals: DataFrame, min_ratings: int = 1
) -> DataFrame:
    """Return the mean rating per movie. Movies with the same title are not merged."""
    return movies.select("movie_id", "title").join(
        _average_ratings(totals, "movie_id", min_ratings=min_ratings), "movie_id"
    )


def genre_averages(
    genres: DataFrame, links: DataFrame, totals: DataFrame, min_ratings: int = 1
) -> DataFrame:
    """Return the mean rating per genre. A rating has full weight in each of its movie's genres."""
    genre_totals = roll_up(links.join(totals, "movie_id"), "genre_id").join(
        genres, "genre_id"
    )
    return _average_ratings(genre_totals, "genre", min_ratings=min_ratings)


def director_counts(movies: DataFrame) -> DataFrame:
    """Count movies, rated or not, per `director` value. Joint credits are not split."""
    return (
        movies.filter("director IS NOT NULL")
        .groupBy("director")
        .agg(count("*").alias("movie_count"))
    )


def top_movies(
    movies: DataFrame,
    totals: DataFrame,
    min_ratings: int = MIN_MOVIE_RATINGS,
    k: int = 1,
) -> DataFrame:
    """Return the `k` best-rated movies with at least `min_ratings` ratings."""
    return top_k(movie_averages(movies, totals, min_ratings), best_rated_order(), k)


def top_genres(
    genres: DataFrame,
    links: DataFrame,
    totals: DataFrame,
    min_ratings: int = MIN_GENRE_RATINGS,
    k: int = 5,
) -> DataFrame:
    """Return the `k` best-rated genres with at least `min_ratings` ratings."""
    return top_k(
        genre_averages(genres, links, totals, min_ratings),
        [desc("avg_rating"), "genre"],
        k,
    )


def top_directors(movies: DataFrame, k: int = 1) -> DataFrame:
    """Return the `k` directors with the most movies."""
    return top_k(director_counts(movies), [desc("movie_count"), "director"], k)


def ratings_by_year(
    movies: DataFrame, totals: DataFrame, *, use_released: bool = True
) -> DataFrame:
    """Return the mean rating per release year. `place` numbers the years in ascending order, null first.

    If `use_released` is false, only the title year is used, and movies without one get a null year.
    """
    year = release_year() if use_released else col("title_year")
    year_totals = roll_up(movies.join(totals, "movie_id"), year.alias("year"))
    # The unpartitioned window is safe because there is only one row per year.
    return _average_ratings(year_totals, "year").select(
        row_number().over(Window.orderBy("year")).alias("place"), "*"
    )


def backlog(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Return rated movies that are missing metadata, with their `num_ratings`."""
    incomplete = movies.filter(MISSING_METADATA_CONDITION).select(
        "movie_id", "title", "title_year"
    )
    return incomplete.join(totals.select("movie_id", "num_ratings"), "movie_id")


def backfill_candidates(
    movies: DataFrame, totals: DataFrame, batch_size: int
) -> DataFrame:
    """Return the `batch_size` most-rated movies in the backlog, which have the highest lookup priority."""
    return top_k(backlog(movies, totals), most_rated_order(), batch_size)
