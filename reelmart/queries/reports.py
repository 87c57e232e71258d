"""Standard reports and their underlying statistics."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import reports
from reelmart.functions.measures import MISSING_METADATA_CONDITION
from reelmart.operators.totals import compute_rating_totals
from reelmart.plans import report
from reelmart.plans.backfill import DEFAULT_BATCH_SIZE
from reelmart.schemas import CORE_TABLES
from reelmart.sources.dataset import Dataset


def top_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie with the highest mean rating among those with at least 50 ratings."""
    dataset = Dataset(spark, data_dir)
    return reports.top_movies(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    ).drop("place")


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five genres with the highest mean rating among those with at least 10 ratings."""
    dataset = Dataset(spark, data_dir)
    return reports.top_genres(
        dataset["genres"],
        dataset["movie_genres"],
        compute_rating_totals(dataset["ratings"], "movie_id"),
    )


def top_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director with the most movies."""
    return reports.top_directors(Dataset(spark, data_dir)["movies"]).drop("place")


def ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by title year, falling back to the release year."""
    dataset = Dataset(spark, data_dir)
    return reports.ratings_by_year(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    )


def ratings_by_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by title year only, so metadata backfills do not affect the result."""
    dataset = Dataset(spark, data_dir)
    return reports.ratings_by_year(
        dataset["movies"],
        compute_rating_totals(dataset["ratings"], "movie_id"),
        use_released=False,
    )


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies with missing metadata that the next backfill would look up, most-rated first."""
    dataset = Dataset(spark, data_dir)
    return reports.backfill_candidates(
        dataset["movies"],
        compute_rating_totals(dataset["ratings"], "movie_id"),
        DEFAULT_BATCH_SIZE,
    )


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four standard reports for the store, and return their rows in one DataFrame."""
    store = Dataset(spark, data_dir).working_store(*CORE_TABLES)
    return report.run_reports(store, f"{store.folder}/reports").overview


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for each rated movie."""
    dataset = Dataset(spark, data_dir)
    return reports.movie_averages(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for each rated genre."""
    dataset = Dataset(spark, data_dir)
    return reports.genre_averages(
        dataset["genres"],
        dataset["movie_genres"],
        compute_rating_totals(dataset["ratings"], "movie_id"),
    )


def director_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count for each non-null director."""
    return reports.director_counts(Dataset(spark, data_dir)["movies"])


def incomplete_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies with a null `director` or `imdb_id`, including unrated ones."""
    movies = Dataset(spark, data_dir)["movies"]
    return movies.filter(MISSING_METADATA_CONDITION).select(
        "movie_id", "title", "title_year", "imdb_id", "director"
    )
