"""Transformations for listings: the rows of a source movie file, where `src_pos` is the position in the file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from reelmart.functions.genres import split_genres
from reelmart.functions.titles import strip_title_year, extract_title_year, lookup_key
from reelmart.operators.ordering import top_k

_VALID_LISTING_CONDITION = "movie_id IS NOT NULL AND title IS NOT NULL"


def limit_listings(raw: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` rows of the file, or all rows if `limit` is None or 0."""
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    return top_k(raw, ["src_pos"], limit).drop("place") if limit else raw


def get_rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a rejection `reason`."""
    reason = when(col("movie_id").isNull(), "no_id").otherwise("no_title")
    return raw.filter(f"NOT ({_VALID_LISTING_CONDITION})").withColumn("reason", reason)


def with_lookup_key(movies: DataFrame) -> DataFrame:
    """Add `lookup_key` to rows that already have separate `title` and `title_year` columns."""
    return movies.withColumn("lookup_key", lookup_key(col("title"), col("title_year")))


def split_titles(raw: DataFrame) -> DataFrame:
    """Split each raw title into `title` and `title_year`, and add its `lookup_key`."""
    title = col("title")
    return with_lookup_key(
        raw.withColumns(
            {"title": strip_title_year(title), "title_year": extract_title_year(title)}
        )
    )


def get_valid_listings(raw: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with their titles split."""
    return split_titles(raw.filter(_VALID_LISTING_CONDITION))


def get_distinct_lookups(listings: DataFrame) -> DataFrame:
    """Return one (`lookup_key`, `title`, `title_year`) row per key, even if several movies share it."""
    return listings.select("lookup_key", "title", "title_year").distinct()


def explode_listing_genres(listings: DataFrame) -> DataFrame:
    """Explode each listing's genre list into one row per genre, with its zero-based `position` in the list."""
    exploded_genres = posexplode(split_genres(col("genres"))).alias("position", "genre")
    return listings.select("src_pos", "movie_id", exploded_genres)


def get_known_movie_ids(movies: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the movie ids a rating may reference after the load: existing ids plus those of valid listings."""
    return (
        movies.select("movie_id")
        .union(raw.filter(_VALID_LISTING_CONDITION).select("movie_id"))
        .distinct()
    )
