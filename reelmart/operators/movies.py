"""Upserts, patches and `imdb_id` uniqueness enforcement for the movies table.

Functions take the current table and return rows for its next version; the jobs handle the writes.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelmart.functions.genres import concat_genres
from reelmart.operators.genres import named_links
from reelmart.operators.joins import prefilter_by_keys, skew_join, split_by_keys
from reelmart.operators.listings import explode_listing_genres
from reelmart.schemas import DETAIL_COLUMNS, METADATA_COLUMNS

_LISTING_COLUMNS = ("title", "title_year")


def last_non_null(column: str, order_col: str) -> Column:
    """Build an aggregate that returns the last non-null value of `column`, ordered by `order_col`."""
    return expr(f"max_by({column}, if({column} IS NULL, NULL, {order_col}))").alias(
        column
    )


def any_value(columns: Sequence[str]) -> Column:
    """Build a condition that is true if any of the columns is non-null."""
    return expr(" OR ".join(f"{column} IS NOT NULL" for column in columns))


def _null_if_empty(df: DataFrame, column: str) -> Column:
    is_string = (column, "string") in df.dtypes
    return expr(f"nullif({column}, '') AS {column}") if is_string else col(column)


def _has_changed(columns: Sequence[str], new_values: dict[str, Column]) -> Column:
    return ~struct(*columns).eqNullSafe(
        struct(*[new_values[name].alias(name) for name in columns])
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return one row per movie, with its latest title and year and the last non-null value of each detail column."""
    latest = max_by(struct(*_LISTING_COLUMNS), "src_pos").alias("last")
    detail_cols = [name for name in DETAIL_COLUMNS if name in listings.columns]
    deduplicated = listings.groupBy("movie_id").agg(
        latest, *[last_non_null(name, "src_pos") for name in detail_cols]
    )
    return deduplicated.select("movie_id", "last.*", *detail_cols)


def get_imdb_id_claims(listings: DataFrame) -> DataFrame:
    """Return each movie's claim: its latest `imdb_id`, with the position where it first listed it as `priority`."""
    position_ranges = (
        listings.filter("imdb_id IS NOT NULL")
        .groupBy("movie_id", col("imdb_id").alias("claimed_id"))
        .agg(F.min("src_pos").alias("priority"), F.max("src_pos").alias("last_pos"))
    )
    latest_claim = max_by(struct("claimed_id", "priority"), "last_pos").alias("claim")
    return (
        position_ranges.groupBy("movie_id")
        .agg(latest_claim)
        .select("movie_id", "claim.*")
    )


def select_claim_winners(movies: DataFrame, claims: DataFrame) -> DataFrame:
    """Select a `winner_id` per `claimed_id`: the current owner (`held`), else the claimant with the lowest `priority`.

    This uses an aggregation rather than a window, so even an id claimed by a third of all movies adds no cost.
    """
    owners = movies.filter("imdb_id IS NOT NULL").selectExpr(
        "imdb_id AS claimed_id", "movie_id AS holder_id"
    )
    candidates = claims.select("claimed_id", "movie_id", "priority")
    return (
        candidates.unionByName(
            prefilter_by_keys(owners, candidates, "claimed_id"),
            allowMissingColumns=True,
        )
        .groupBy("claimed_id")
        .agg(
            F.min("holder_id").alias("holder_id"),
            min_by("movie_id", "priority").alias("first_id"),
        )
        .filter("first_id IS NOT NULL")
        .selectExpr(
            "claimed_id",
            "coalesce(holder_id, first_id) AS winner_id",
            "holder_id IS NOT NULL AS held",
        )
    )


def get_granted_imdb_ids(movies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return (`movie_id`, `imdb_id`) for each successful claim."""
    winners = select_claim_winners(movies, claims).withColumnRenamed(
        "winner_id", "movie_id"
    )
    return claims.join(winners, ["movie_id", "claimed_id"], "left_semi").selectExpr(
        "movie_id", "claimed_id AS imdb_id"
    )


def get_claim_outcomes(movies: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each claim's `winner_id` and `outcome`, and the claimant's resulting `imdb_id`."""
    won = col("winner_id") == col("movie_id")
    owned = col("held")
    outcome = (
        when(won & owned, "confirmed")
        .when(won, "won")
        .when(owned, "lost_to_owner")
        .otherwise("lost_to_claim")
    )
    with_existing_id = claims.join(
        movies.select("movie_id", "imdb_id"), "movie_id", "left"
    )
    return skew_join(
        with_existing_id, select_claim_winners(movies, claims), "claimed_id"
    ).select(
        "movie_id",
        "claimed_id",
        "winner_id",
        outcome.alias("outcome"),
        when(won, col("claimed_id")).otherwise(col("imdb_id")).alias("imdb_id"),
    )


def upsert(
    movies: DataFrame, listings: DataFrame, created_at: datetime | None = None
) -> DataFrame:
    """Upsert listings into `movies`, recording each row's merge result in `action`.

    Title and year are always overwritten, even by a null year. Metadata columns present in `listings` are
    overwritten only by non-null values, and `imdb_id` only if the claim to it succeeds. New movies get the
    UTC timestamp `created_at`, which defaults to the current time.
    """
    incoming = get_latest_listings(listings)
    if "imdb_id" in listings.columns:
        incoming = incoming.join(
            get_granted_imdb_ids(movies, get_imdb_id_claims(listings)),
            "movie_id",
            "left",
        )
    update_cols = [name for name in incoming.columns if name != "movie_id"]
    candidates, unaffected = split_by_keys(movies, listings, "movie_id")
    merged = candidates.withColumn("stored", lit(True)).join(
        incoming.select("movie_id", struct(*update_cols).alias("new")),
        "movie_id",
        "full",
    )

    new_values = {
        name: expr(f"if(new IS NULL, {name}, new.{name})") for name in _LISTING_COLUMNS
    }
    new_values |= {
        name: coalesce(f"new.{name}", name)
        for name in METADATA_COLUMNS
        if name in update_cols
    }
    is_new = col("stored").isNull()
    action = (
        when(is_new, "inserted")
        .when(col("new").isNull(), "kept")
        .when(_has_changed(update_cols, new_values), "updated")
        .otherwise("unchanged")
    )
    insert_ts = lit((created_at or datetime.now(UTC)).isoformat()).cast("timestamp_ntz")
    new_values |= {
        "created_at": when(is_new, insert_ts).otherwise(col("created_at")),
        "action": action,
    }
    return (
        merged.withColumns(new_values)
        .select(*movies.columns, "action")
        .union(unaffected.select("*", lit("kept")))
    )


def patch(movies: DataFrame, patches: DataFrame, key: str = "movie_id") -> DataFrame:
    """Update metadata from `patches`, which must have one row per `key`, and record each row's `outcome`.

    A patch never inserts a movie or clears a value: nulls and empty strings leave the existing value unchanged.
    """
    update_cols = [
        name for name in METADATA_COLUMNS if name in patches.columns and name != key
    ]
    cleaned = struct(*[_null_if_empty(patches, name) for name in update_cols]).alias(
        "new"
    )
    updates = patches.select(key, cleaned)
    if key == "movie_id":
        merged = movies.join(updates, key, "left")
    else:
        # Any other join key can be skewed. Null keys are usually hot and never match, so they bypass the join.
        joined = skew_join(movies.filter(col(key).isNotNull()), updates, key, "left")
        merged = joined.unionByName(
            movies.filter(col(key).isNull()), allowMissingColumns=True
        )

    new_values = {name: coalesce(f"new.{name}", name) for name in update_cols}
    outcome = (
        when(col("new").isNull(), "no_record")
        .when(~any_value([f"new.{name}" for name in update_cols]), "empty_patch")
        .when(_has_changed(update_cols, new_values), "changed")
        .otherwise("same")
    )
    return merged.withColumns({**new_values, "outcome": outcome}).select(
        *movies.columns, "outcome"
    )


def get_patched_movies(movies: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply `patch` by `movie_id` and return only the changed rows."""
    return patch(prefilter_by_keys(movies, patches, "movie_id"), patches).filter(
        "outcome = 'changed'"
    )


def preview_changes(
    movies: DataFrame, genre_links: DataFrame, genres: DataFrame, listings: DataFrame
) -> DataFrame:
    """Diff a file against the existing movies and return the `new`, `unlisted` and `changed` ones, without writing.

    `genres_stale` holds existing genre links that the file no longer lists; a load would keep them.
    """
    incoming_genres = explode_listing_genres(listings).selectExpr(
        "movie_id", "genre", "true AS listed"
    )
    existing_genres = named_links(genre_links, genres).selectExpr(
        "movie_id", "genre", "false AS listed"
    )
    genre_changes = (
        incoming_genres.union(existing_genres)
        .groupBy("movie_id", "genre")
        .agg(bool_and("listed").alias("added"), (~bool_or("listed")).alias("stale"))
        .filter("added OR stale")
        .groupBy("movie_id")
        .agg(
            concat_genres(expr("if(added, genre, NULL)")).alias("genres_added"),
            concat_genres(expr("if(stale, genre, NULL)")).alias("genres_stale"),
        )
    )
    incoming = get_latest_listings(listings).selectExpr(
        "movie_id", "title AS new_title", "title_year AS new_year"
    )
    existing = movies.selectExpr(
        "movie_id", "title AS old_title", "title_year AS old_year"
    )
    diff_expr = """
        CASE WHEN old_title IS NULL THEN 'new'
             WHEN new_title IS NULL THEN 'unlisted'
             WHEN old_title <> new_title OR old_year IS DISTINCT FROM new_year
                  OR coalesce(genres_added, genres_stale) IS NOT NULL THEN 'changed'
        END AS difference"""
    return (
        existing.join(
            incoming.join(genre_changes, "movie_id", "left"), "movie_id", "full"
        )
        .selectExpr(
            "movie_id",
            diff_expr,
            "old_title",
            "new_title",
            "old_year",
            "new_year",
            "genres_added",
            "genres_stale",
        )
        .filter("difference IS NOT NULL")
    )
