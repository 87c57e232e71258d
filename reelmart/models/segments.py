"""Cluster users into segments by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    map_from_entries,
    sort_array,
    struct,
)

from reelmart.operators.joins import skew_join
from reelmart.schemas import create_empty_df
from reelmart.scratch import materialize


def taste_profiles(
    ratings: DataFrame, genres: DataFrame, links: DataFrame, min_mentions: int
) -> DataFrame:
    """Return each active user's count of (rating, genre) pairs (`num_mentions`) and genre distribution (`profile`)."""
    valid_links = skew_join(links, genres.select("genre_id"), "genre_id", "left_semi")
    user_genre_counts = (
        skew_join(ratings.select("user_id", "movie_id"), valid_links, "movie_id")
        .groupBy("user_id", "genre_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("num_mentions"),
            map_from_entries(collect_list(struct("genre_id", "count"))).alias("counts"),
        )
        .filter(col("num_mentions") >= min_mentions)
        .withColumn("axes", genres.agg(sort_array(collect_list("genre_id"))).scalar())
    )
    profile_expr = "transform(axes, genre_id -> coalesce(counts[genre_id], 0) / num_mentions) AS profile"
    return user_genre_counts.selectExpr("user_id", "num_mentions", profile_expr)


def taste_segments(
    ratings: DataFrame,
    genres: DataFrame,
    links: DataFrame,
    *,
    segments: int = 8,
    min_mentions: int = 20,
) -> DataFrame:
    """Return each active user's k-means `segment` and the Euclidean `distance` from their profile to its centroid."""
    profiles = materialize(taste_profiles(ratings, genres, links, min_mentions))
    if profiles.isEmpty():
        return create_empty_df(
            ratings.sparkSession,
            "user_id bigint, num_mentions bigint, segment int, distance double",
        )
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    clustered = (
        KMeans(k=segments, seed=0, tol=1e-3, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
    )

    centroids = clustered.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (total, x) -> total + x))"
    # Safe to broadcast: there is only one centroid per segment.
    return clustered.join(broadcast(centroids), "segment").selectExpr(
        "user_id", "num_mentions", "segment", f"{distance_expr} AS distance"
    )
