"""Deduplicate movies that are stored under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from reelmart.operators.joins import SkewedTable, skew_join
from reelmart.operators.totals import compute_rating_totals
from reelmart.plans.totals import MOVIE_TOTALS
from reelmart.schemas import METADATA_COLUMNS, RATINGS
from reelmart.scratch import materialize
from reelmart.sources.store import Store

MERGED_MOVIES = "merged_movies"


def merge_movies(store: Store, clusters: DataFrame) -> DataFrame:
    """Merge the stored movies of each cluster (`movie_id`, `cluster_id`) into the lowest id, in one transaction.

    Genre links and ratings are remapped to the survivor, and each null metadata field is filled from the lowest id
    that has a value. Ratings with the same user and timestamp are deduplicated, preferring the lowest original id,
    then the lowest rating. The `merged_movies` table maps each deleted `movie_id` to its `survivor_id`.

    Returns each survivor's `movie_id` with `ratings_dropped`, the number of duplicate ratings removed.
    """
    movies = store["movies"]
    members = materialize(
        clusters.select("movie_id", "cluster_id").join(movies, "movie_id")
    )
    metadata_exprs = [
        expr(f"min_by({name}, movie_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in METADATA_COLUMNS
    ]
    survivor_id = F.min("movie_id").alias("survivor_id")
    cluster_summary = members.groupBy("cluster_id").agg(
        survivor_id, count("*").alias("size"), *metadata_exprs
    )
    survivors = materialize(cluster_summary.filter("size > 1"))
    id_mapping = materialize(
        skew_join(members, survivors.drop(*METADATA_COLUMNS), "cluster_id").select(
            "movie_id", "survivor_id"
        )
    )

    movie_genres, ratings = (
        SkewedTable(store[name], "movie_id") for name in ("movie_genres", "ratings")
    )
    remapped_ratings = materialize(ratings.join(id_mapping))
    deduped_ratings = (
        remapped_ratings.filter("rating_ts IS NOT NULL")
        .groupBy("user_id", "survivor_id", "rating_ts")
        .agg(
            F.min(struct("movie_id", "rating"))["rating"].alias("rating"),
            (count("*") - 1).alias("dropped"),
        )
    )
    merged_ratings = deduped_ratings.unionByName(
        remapped_ratings.filter("rating_ts IS NULL").drop("movie_id"),
        allowMissingColumns=True,
    )
    merged_ratings = materialize(
        merged_ratings.withColumnRenamed("survivor_id", "movie_id")
    )
    survivors = survivors.selectExpr("survivor_id AS movie_id", *METADATA_COLUMNS)

    if not id_mapping.isEmpty():
        with store.change() as txn:
            survivor_movies = movies.drop(*METADATA_COLUMNS).join(survivors, "movie_id")
            txn.replace(
                "movies",
                movies.join(id_mapping, "movie_id", "left_anti").unionByName(
                    survivor_movies
                ),
            )
            remapped_genres = (
                movie_genres.join(id_mapping)
                .select("survivor_id", "genre_id")
                .distinct()
            )
            txn.replace(
                "movie_genres",
                movie_genres.join(id_mapping, "left_anti").union(remapped_genres),
            )
            unaffected_ratings = ratings.join(id_mapping, "left_anti")
            written_ratings = txn.replace(
                "ratings",
                merged_ratings.select(RATINGS.names).unionByName(unaffected_ratings),
            )
            txn.append(MERGED_MOVIES, id_mapping.filter("movie_id <> survivor_id"))
            if MOVIE_TOTALS in store:
                txn.replace(
                    MOVIE_TOTALS, compute_rating_totals(written_ratings, "movie_id")
                )
    dropped_counts = merged_ratings.groupBy("movie_id").agg(
        F.sum("dropped").alias("dropped")
    )
    return survivors.join(dropped_counts, "movie_id", "left").selectExpr(
        "movie_id", "zeroifnull(dropped) AS ratings_dropped"
    )


def merged_movies(store: Store) -> DataFrame:
    """Return every `movie_id` removed by a merge, with its `survivor_id` at the time of that merge."""
    return store.saved_or_empty(MERGED_MOVIES, "movie_id bigint, survivor_id bigint")
