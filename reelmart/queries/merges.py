"""Individual load steps, each run against the store in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull

from reelmart.functions.measures import rounded_mean
from reelmart.operators import genres, movies, ratings
from reelmart.operators.cache import with_metadata
from reelmart.operators.joins import bounded_tasks, estimate_narrow_rows
from reelmart.operators.listings import (
    get_valid_listings,
    explode_listing_genres,
    get_known_movie_ids,
)
from reelmart.operators.ordering import assign_row_numbers
from reelmart.plans.load import load_ratings, save_genres
from reelmart.plans.maintenance import refresh_metadata
from reelmart.plans.totals import movie_totals, init_movie_totals
from reelmart.schemas import RATINGS_RAW
from reelmart.scratch import materialize
from reelmart.sources.dataset import Dataset

# The built-in queries use a fixed load timestamp for new movies to keep results reproducible.
LOADED_AT = datetime(2025, 1, 1)


def _get_enriched_listings(dataset: Dataset) -> DataFrame:
    return with_metadata(
        get_valid_listings(dataset["movies_raw"].drop("genres")),
        dataset["lookup_cache"],
    )


def valid_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and incoming movie IDs that incoming ratings may reference."""
    dataset = Dataset(spark, data_dir)
    with bounded_tasks(
        spark, dataset["movies"].count() + dataset["movies_raw"].count()
    ):
        return materialize(
            get_known_movie_ids(dataset["movies"], dataset["movies_raw"])
        )


def drop_orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming ratings a load attempts to insert: those referencing a stored or incoming movie."""
    return ratings.filter_by_known_movies(
        Dataset(spark, data_dir)["ratings_raw"], valid_movie_ids(spark, data_dir)
    )


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies enriched with cached metadata, and flag the rows that changed."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("movies")
    with store.change() as change:
        merged = movies.upsert(
            store["movies"], _get_enriched_listings(dataset).drop("imdb_id"), LOADED_AT
        )
        return change.replace("movies", merged).drop("imdb_id")


def resolve_imdb_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve `imdb_id` conflicts for incoming movies, returning each claim's outcome and the ID's owner."""
    dataset = Dataset(spark, data_dir)
    return movies.get_claim_outcomes(
        dataset["movies"],
        materialize(movies.get_imdb_id_claims(_get_enriched_listings(dataset))),
    )


def movie_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the movie file and the store."""
    dataset = Dataset(spark, data_dir)
    listings = get_valid_listings(dataset["movies_raw"])
    return movies.preview_changes(
        dataset["movies"], dataset["movie_genres"], dataset["genres"], listings
    )


def patch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored movie metadata from the current provider catalog."""
    dataset = Dataset(spark, data_dir)
    patched = refresh_metadata(
        dataset.working_store("movies"), dataset["provider_catalog"]
    )
    return patched.drop("title", "title_year", "imdb_id", "created_at")


def extend_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new genres to the lookup table, and return all genres numbered in ID order."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("genres", "movie_genres")
    listing_genres = explode_listing_genres(get_valid_listings(dataset["movies_raw"]))
    with store.change() as change:
        added = change.append(
            "genres",
            genres.new_genres(store["genres"], store["movie_genres"], listing_genres),
        )
    existing_genres = dataset["genres"].selectExpr(
        "genre", "genre_id", "false AS is_new"
    )
    return assign_row_numbers(
        existing_genres.union(added.selectExpr("genre", "genre_id", "true")),
        ["genre_id"],
        "id_order",
    )


def resolve_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming movie-genre links whose genre already exists in the store."""
    dataset = Dataset(spark, data_dir)
    return genres.build_genre_links(
        dataset["genres"],
        explode_listing_genres(get_valid_listings(dataset["movies_raw"])),
    )


def link_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new genres and movie-genre links, and return all links with their genre names."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("genres", "movie_genres")
    with store.change() as change:
        _, added = save_genres(store, change, get_valid_listings(dataset["movies_raw"]))
    links = (
        dataset["movie_genres"]
        .withColumn("is_new", lit(False))
        .unionByName(added.withColumn("is_new", lit(True)))
    )
    return genres.named_links(links, store["genres"]).select(
        "movie_id", "genre", "is_new"
    )


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming ratings that are not already stored, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    movie_ids = valid_movie_ids(spark, data_dir)
    result = load_ratings(
        dataset.working_store("ratings"),
        dataset["ratings_raw"],
        "delivery",
        movies=movie_ids,
    )
    return result.added.select(RATINGS_RAW.names)


def rating_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings, and write an audit table with the reason for each rejected row."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("ratings")
    result = load_ratings(
        store,
        dataset["ratings_raw"],
        "delivery",
        movies=valid_movie_ids(spark, data_dir),
    )
    audit = ratings.classify_duplicates(
        result.left_out.drop("run_id"), dataset["ratings"], result.added
    )
    with store.change() as change:
        return change.replace("rating_audit", audit).select(
            "src_pos", "reason", "kept_rating", "differs"
        )


def reload_ratings_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the ratings file twice, and return per-movie counts showing that the second run adds no rows."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("ratings")
    movie_ids = valid_movie_ids(spark, data_dir)
    tagged_ratings = store["ratings"].selectExpr(
        "movie_id", "rating_ts", "'before' AS origin"
    )
    for run_id in ("first", "second"):
        added = load_ratings(
            store, dataset["ratings_raw"], run_id, movies=movie_ids, reload=True
        ).added
        tagged_ratings = tagged_ratings.union(
            added.select("movie_id", "rating_ts", lit(run_id))
        )
    return tagged_ratings.groupBy("movie_id").agg(
        expr("count_if(origin = 'before') AS rows_before"),
        expr("count_if(origin = 'first') AS added_first"),
        expr("count_if(origin = 'second') AS added_second"),
        expr("count_if(rating_ts IS NULL) AS untimed_after"),
    )


def refresh_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-movie rating totals, load the same batch twice, and compare the totals before and after."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("ratings")
    totals_before = init_movie_totals(store).toDF(
        "movie_id", "num_before", "sum_before"
    )
    movie_ids = valid_movie_ids(spark, data_dir)
    for _ in range(2):
        load_ratings(store, dataset["ratings_raw"], "delivery", movies=movie_ids)
    totals_after = movie_totals(store)
    with bounded_tasks(spark, estimate_narrow_rows(totals_before, totals_after)):
        comparison = materialize(totals_after.join(totals_before, "movie_id", "left"))
    return comparison.select(
        "movie_id",
        (col("num_ratings") - zeroifnull("num_before")).alias("num_added"),
        "num_ratings",
        "rating_sum",
        rounded_mean("sum_before", "num_before").alias("avg_before"),
        rounded_mean().alias("avg_rating"),
    )
