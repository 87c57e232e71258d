"""Operators for the genre lookup table and the movie-genre link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from reelmart.functions.genres import concat_genres
from reelmart.operators.joins import prefilter_by_keys, skew_join
from reelmart.operators.ordering import assign_row_numbers


def new_genres(genres: DataFrame, links: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the genres in `mentions` that are missing from `genres`, with IDs assigned in order of first mention.

    New IDs also start above those in `links`, so an orphaned link cannot end up referencing an unrelated genre.
    """
    first_mentions = mentions.groupBy("genre").agg(
        F.min(struct("src_pos", "position")).alias("first")
    )
    missing_genres = assign_row_numbers(
        first_mentions.join(genres, "genre", "left_anti"), ["first"], "number"
    )
    existing_ids = genres.select("genre_id").union(links.select("genre_id"))
    max_id = zeroifnull(existing_ids.agg(F.max("genre_id")).scalar())
    return missing_genres.select((max_id + col("number")).alias("genre_id"), "genre")


def build_genre_links(genres: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the distinct (`movie_id`, `genre_id`) pairs for mentions that exactly match a name in `genres`."""
    return (
        skew_join(mentions.select("movie_id", "genre"), genres, "genre")
        .select("movie_id", "genre_id")
        .distinct()
    )


def new_links(genres: DataFrame, links: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the mentioned movie-genre pairs missing from `links`. `genres` must already include any new genres."""
    # Force a sort-merge join: links compress so well that Spark would broadcast millions as a far larger hash table.
    existing_links = prefilter_by_keys(links, mentions, "movie_id").hint("merge")
    return build_genre_links(genres, mentions).join(
        existing_links, ["movie_id", "genre_id"], "left_anti"
    )


def named_links(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return (`movie_id`, `genre`) for each link to a known genre, preserving any other columns of `links`."""
    return skew_join(links, genres, "genre_id").drop("genre_id")


def genre_lists(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate genre names into one `genre_list` for each movie with at least one known genre."""
    return (
        named_links(links, genres)
        .groupBy("movie_id")
        .agg(concat_genres("genre").alias("genre_list"))
    )
