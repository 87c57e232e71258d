"""Validate that each stored `imdb_id` still identifies the right movie before using it to refresh metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    expr,
    isnull,
    least,
    size,
    try_divide,
    when,
)

from reelmart.functions.titles import trigrams

# Titles with a trigram overlap coefficient below this threshold are treated as different movies.
_MIN_TITLE_OVERLAP = 0.5


def audit_provider_ids(movies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a `verdict` per movie with an id: `dropped` by the provider, `other_title`, `other_year` or `confirmed`.

    `title_overlap` is the fraction of the shorter title's trigrams found in the longer one, so an edition
    suffix or a parenthesized alternate title does not lower the score. Years may differ by one.
    """
    stored_movies = movies.filter("imdb_id IS NOT NULL").select(
        "movie_id", "imdb_id", "title", "title_year"
    )
    provider_movies = catalog.selectExpr(
        "imdb_id", "title AS provider_title", "release_year", "true AS listed"
    )
    num_shared = array_size(array_intersect("pieces", "provider_pieces"))
    verdict = (
        when(isnull("listed"), "dropped")
        .when(col("title_overlap") < _MIN_TITLE_OVERLAP, "other_title")
        .when(
            expr("title_year <> 0 AND abs(bigint(title_year) - release_year) > 1"),
            "other_year",
        )
        .otherwise("confirmed")
    )
    return (
        stored_movies.join(provider_movies, "imdb_id", "left")
        .withColumns(
            {
                "pieces": trigrams(col("title")),
                "provider_pieces": trigrams(col("provider_title")),
            }
        )
        .withColumn(
            "title_overlap",
            try_divide(num_shared, least(size("pieces"), size("provider_pieces"))),
        )
        .select(
            "movie_id",
            "imdb_id",
            "title",
            "provider_title",
            "title_overlap",
            verdict.alias("verdict"),
        )
    )
