"""Duplicate detection for movie ids that may refer to the same movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower

from reelmart.functions.answers import null_if_missing
from reelmart.operators.cache import with_metadata
from reelmart.operators.graph import connected_components
from reelmart.operators.joins import skew_join
from reelmart.operators.listings import with_lookup_key
from reelmart.scratch import materialize


def duplicate_clusters(
    movies: DataFrame, listings: DataFrame, cache: DataFrame
) -> DataFrame:
    """Cluster stored and listed movies that are transitively linked by title (with year) or provider id.

    The cluster id is its lowest `movie_id`. Movies sharing a match key are linked to that key's lowest id
    rather than pairwise, so the number of edges grows linearly with the number of duplicates.
    """
    keys = (
        with_lookup_key(movies)
        .select("movie_id", "lookup_key")
        .union(listings.select("movie_id", "lookup_key"))
    )
    provider_ids = (
        with_metadata(keys, cache)
        .select("movie_id", "imdb_id")
        .union(movies.select("movie_id", "imdb_id"))
    )
    title_keys = keys.select(
        "movie_id", lit("title").alias("kind"), lower("lookup_key").alias("mark")
    )
    id_keys = provider_ids.select(
        "movie_id", lit("provider_id"), null_if_missing(col("imdb_id"))
    )
    match_keys = materialize(title_keys.union(id_keys)).filter("mark IS NOT NULL")

    id_ranges = match_keys.groupBy("kind", "mark").agg(
        F.min("movie_id").alias("lowest"), F.max("movie_id").alias("highest")
    )
    edges = skew_join(
        match_keys, id_ranges.filter("lowest < highest"), ["kind", "mark"]
    ).select("movie_id", "lowest")
    components = connected_components(edges).toDF("movie_id", "cluster_id")

    members = (
        match_keys.select("movie_id").distinct().join(components, "movie_id", "left")
    )
    members = members.withColumn("cluster_id", coalesce("cluster_id", "movie_id"))
    with_counts = skew_join(
        members, components.groupBy("cluster_id").count(), "cluster_id", "left"
    )
    return with_counts.selectExpr(
        "movie_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )
