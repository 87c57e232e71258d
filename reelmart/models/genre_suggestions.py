"""Predict a movie's genre from its plot.

The model is one-vs-rest naive Bayes, stored as a table of per-genre word weights (`evidence`). Only words that
are significantly overrepresented in a genre are selected as features. Most plot words are uninformative, and
on a small training set their sampling noise would outweigh the informative ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    log,
    sqrt,
    struct,
    upper,
    when,
)

from reelmart.functions.titles import extract_words
from reelmart.operators.joins import skew_join
from reelmart.scratch import materialize

# Sentinel token appended to every plot. Its counts are the movie totals, and its weight is the genre prior.
_ALL_PLOTS_TOKEN = ""


def _plot_words(movies: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each full plot into one row per distinct word. Uppercasing first also folds letters such as sharp s."""
    words = array_append(array_distinct(extract_words(upper("plot"))), _ALL_PLOTS_TOKEN)
    return movies.select(*keep_cols, explode(words).alias("word"))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def learn_genre_evidence(
    movies: DataFrame,
    labels: DataFrame,
    *,
    damping: float = 3.0,
    min_z_score: float = 1.5
) -> DataFrame:
    """Fit (`word`, `genre`, `evidence`) weights on the `movies` that have a `plot` and `labels` (`movie_id`, `genre`).

    :param damping: pseudo-count, in movies, that smooths P(genre | word) toward the genre prior.
    :param min_z_score: minimum number of standard deviations by which a word must exceed its expected count in a genre.
    """
    labeled = movies.join(
        labels.groupBy("movie_id").agg(collect_set("genre").alias("genres")), "movie_id"
    )
    # A null genre represents the total across all genres.
    word_genres = _plot_words(labeled, "genres").select(
        "word", expr("explode(array_append(genres, NULL)) AS genre")
    )
    counts = materialize(word_genres.groupBy("word", "genre").count())
    joint_counts = counts.filter("genre IS NOT NULL")
    word_counts = counts.filter("genre IS NULL").selectExpr("word", "count AS uses")

    is_prior = col("word") == _ALL_PLOTS_TOKEN
    num_examples = word_counts.filter(is_prior).agg(F.max("uses")).scalar()
    genre_priors = joint_counts.filter(is_prior).select(
        "genre", (col("count") / (num_examples + 1)).alias("usual")
    )
    count = col("count")
    doc_freq = col("uses")
    prior = col("usual")
    z_score = (count - doc_freq * prior) / sqrt(doc_freq * prior * (1 - prior) + 1)
    log_odds_ratio = _log_odds(
        (count + damping * prior) / (doc_freq + damping)
    ) - _log_odds(prior)
    return materialize(
        skew_join(joint_counts, genre_priors, "genre")
        .join(word_counts, "word")
        .filter(is_prior | (z_score >= min_z_score))
        .select(
            "word",
            "genre",
            when(is_prior, _log_odds(prior))
            .otherwise(log_odds_ratio)
            .alias("evidence"),
        )
    )


def suggest_genres(word_weights: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the most likely genre for each movie's `plot` as (`movie_id`, `genre`, `confidence`)."""
    return (
        skew_join(_plot_words(movies, "movie_id"), word_weights, "word")
        .groupBy("movie_id", "genre")
        # Decimal sums are independent of row order, so identical plots always get the same genre.
        .agg((-F.sum(col("evidence").cast("decimal(8, 5)"))).alias("doubt"))
        .groupBy("movie_id")
        .agg(F.min(struct("doubt", "genre")).alias("best"))
        .selectExpr("movie_id", "best.genre", "1 / (1 + exp(best.doubt)) AS confidence")
    )
