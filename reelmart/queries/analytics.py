"""Profiles, breakdowns, rankings, similarities and estimates."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import (
    breakdowns,
    duplicates,
    profiles,
    rankings,
    similarity,
    sketches,
)
from reelmart.models import offsets
from reelmart.operators.fuzzy_titles import similar_titles
from reelmart.operators.listings import get_valid_listings
from reelmart.operators.totals import compute_rating_totals
from reelmart.scratch import new_scratch_path, write_and_read
from reelmart.sources.dataset import Dataset


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide row per movie with its genres and rating statistics."""
    dataset = Dataset(spark, data_dir)
    profiles_df = profiles.movie_profiles(
        dataset["movies"],
        dataset["genres"],
        dataset["movie_genres"],
        dataset["ratings"],
    )
    return write_and_read(profiles_df, new_scratch_path(spark, "movie_profiles"))


def director_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare directors by movie count, ratings and box office."""
    dataset = Dataset(spark, data_dir)
    return profiles.director_scorecard(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    )


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing metadata by release year, with the rating volume of the affected movies."""
    dataset = Dataset(spark, data_dir)
    return profiles.metadata_coverage(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    )


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and first rating for each user and movie."""
    return profiles.latest_ratings(Dataset(spark, data_dir)["ratings"])


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, rating bias and favourite genre."""
    dataset = Dataset(spark, data_dir)
    return profiles.user_profiles(
        dataset["ratings"], dataset["genres"], dataset["movie_genres"]
    )


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with subtotals that do not double-count movies."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.genre_decade_cube(
        dataset["movies"],
        dataset["genres"],
        dataset["movie_genres"],
        dataset["ratings"],
    )


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's monthly rating volume and mean with its trailing year."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.genre_monthly_trend(
        dataset["ratings"], dataset["genres"], dataset["movie_genres"]
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies in each genre."""
    dataset = Dataset(spark, data_dir)
    totals = compute_rating_totals(dataset["ratings"], "movie_id")
    return rankings.top_movies_per_genre(
        dataset["movies"], dataset["genres"], dataset["movie_genres"], totals
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies, shrinking the scores of those with few ratings towards the global mean."""
    dataset = Dataset(spark, data_dir)
    return rankings.weighted_ranking(
        dataset["movies"], compute_rating_totals(dataset["ratings"], "movie_id")
    )


def movie_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score movies by PageRank over users' transitions from one rated movie to the next."""
    return rankings.rank_movies_by_pagerank(Dataset(spark, data_dir)["ratings"])


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, adjusted for user bias."""
    return offsets.bias_adjusted_ratings(Dataset(spark, data_dir)["ratings"])


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar movies for each widely rated movie, by item-item rating similarity."""
    dataset = Dataset(spark, data_dir)
    return similarity.similar_movies(dataset["movies"], dataset["ratings"])


def shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies, such as sequels, that are rated by largely the same users."""
    return similarity.shared_audiences(Dataset(spark, data_dir)["ratings"])


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `shared_audiences` with sketches, for data too large to process exactly. May miss a few pairs."""
    return similarity.likely_shared_audiences(Dataset(spark, data_dir)["ratings"])


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored and incoming movie ids that may refer to the same movie."""
    dataset = Dataset(spark, data_dir)
    return duplicates.duplicate_clusters(
        dataset["movies"],
        get_valid_listings(dataset["movies_raw"]),
        dataset["lookup_cache"],
    )


def approx_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match movies that have no `imdb_id` to provider records by title and year."""
    dataset = Dataset(spark, data_dir)
    return similar_titles(
        dataset["movies"].filter("imdb_id IS NULL"), dataset["provider_catalog"]
    )


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-user sketch per genre and year, and estimate all audience sizes from the saved sketches."""
    dataset = Dataset(spark, data_dir)
    sketches_df = sketches.audience_sketches(
        dataset["ratings"], dataset["genres"], dataset["movie_genres"]
    )
    return sketches.audience_sizes(
        write_and_read(sketches_df, new_scratch_path(spark, "audience_sketches"))
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-user and per-movie rating counts and means, to help set minimum count thresholds."""
    return sketches.rating_quantiles(Dataset(spark, data_dir)["ratings"])


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most-rated movies (heavy hitters) in the raw ratings before they are loaded."""
    return sketches.most_rated_movies(Dataset(spark, data_dir)["ratings_raw"])
