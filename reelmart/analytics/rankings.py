"""Movie rankings: top-k per genre, Bayesian average and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from reelmart.analytics.reports import (
    MIN_MOVIE_RATINGS,
    best_rated_order,
    most_rated_order,
    movie_averages,
)
from reelmart.functions.measures import has_valid_timestamp
from reelmart.operators.genres import named_links
from reelmart.operators.graph import page_rank
from reelmart.operators.ordering import (
    get_consecutive_pairs,
    sort_into_chunks,
    assign_row_numbers,
)
from reelmart.scratch import materialize


def top_movies_per_genre(
    movies: DataFrame,
    genres: DataFrame,
    links: DataFrame,
    totals: DataFrame,
    min_ratings: int = MIN_MOVIE_RATINGS,
    k: int = 10,
) -> DataFrame:
    """Return the `k` best-rated movies per genre. Spark limits each partition to `k` per genre before the shuffle."""
    rank = row_number().over(Window.partitionBy("genre").orderBy(*best_rated_order()))
    eligible_movies = movie_averages(movies, totals, min_ratings)
    return (
        eligible_movies.join(named_links(links, genres), "movie_id")
        .select("genre", rank.alias("place"), *eligible_movies.columns)
        .filter(col("place") <= k)
    )


def weighted_ranking(
    movies: DataFrame, totals: DataFrame, prior_ratings: int = MIN_MOVIE_RATINGS
) -> DataFrame:
    """Rank all rated movies by Bayesian average, with a prior of `prior_ratings` ratings at the global mean."""
    rated = materialize(movies.select("movie_id", "title").join(totals, "movie_id"))
    global_mean = rated.selectExpr("sum(rating_sum) / sum(num_ratings)").scalar()
    score = (col("rating_sum") + prior_ratings * global_mean) / (
        col("num_ratings") + prior_ratings
    )
    scored = rated.select("movie_id", "title", "num_ratings", score.alias("score"))
    return assign_row_numbers(
        scored, [F.round("score", 9).desc(), *most_rated_order()], "place"
    ).select("place", *scored.columns)


def rank_movies_by_pagerank(ratings: DataFrame, iterations: int = 10) -> DataFrame:
    """Rank movies by PageRank over the transitions between each user's consecutive ratings.

    `in_weight` is the number of transitions into a movie (its weighted in-degree).
    """
    timestamped = ratings.filter(has_valid_timestamp()).select(
        "user_id", "rating_ts", "movie_id"
    )
    histories = sort_into_chunks(timestamped, timestamped.columns)
    transitions = get_consecutive_pairs(histories, "movie_id", ["user_id"]).filter(
        "earlier <> later"
    )
    edges = materialize(
        transitions.groupBy("earlier", "later")
        .count()
        .toDF("source", "target", "weight")
    )
    nodes = materialize(histories.select("movie_id").distinct().toDF("node"))
    in_weights = edges.groupBy("target").agg(F.sum("weight")).toDF("node", "in_weight")
    ranked = page_rank(nodes, edges, iterations).join(in_weights, "node", "left")
    return ranked.selectExpr(
        "node AS movie_id", "coalesce(in_weight, 0) AS in_weight", "score"
    )
