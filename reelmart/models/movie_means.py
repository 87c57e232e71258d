"""Estimate the mean rating of cold-start movies, which have few or no ratings."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    tanh,
    zeroifnull,
)

from reelmart.functions.measures import RATING_MIDPOINT, clip_rating, release_year
from reelmart.operators.joins import skew_join
from reelmart.scratch import materialize

# Small enough to solve the regression exactly in a single pass over the data.
_NUM_HASH_FEATURES = 512
# The ridge penalty and director bias damping are both expressed as pseudo-counts of movies.
_RIDGE_PENALTY = 20.0
_DIRECTOR_DAMPING = 3.0
_USUAL_RUNTIME, _RUNTIME_SPREAD = 100, 60


def _with_features(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Add a feature vector of hashed genres and decade plus scaled runtime, imputing a typical runtime if missing."""
    genres = links.groupBy("movie_id").agg(
        expr("collect_list('genre ' || genre_id) AS genre_traits")
    )
    decade = concat_ws(" ", lit("decade"), floor(release_year() / 10))
    runtime = f"(coalesce(nullif(double(runtime_minutes), 0), {_USUAL_RUNTIME}) - {_USUAL_RUNTIME}) / {_RUNTIME_SPREAD}"
    enriched = movies.join(genres, "movie_id", "left").withColumns(
        {
            "traits": array_append(coalesce("genre_traits", array()), decade),
            "length": tanh(expr(runtime)),
        }
    )
    hashed = HashingTF(
        inputCol="traits", outputCol="trait_flags", numFeatures=_NUM_HASH_FEATURES
    ).transform(enriched)
    return VectorAssembler(
        inputCols=["trait_flags", "length"], outputCol="features"
    ).transform(hashed)


def predict_movie_means(
    labeled_movies: DataFrame, movies: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `predicted_mean`, clipped to the rating scale, to rows of the movies table.

    `labeled_movies` holds rows of the movies table with their `actual_mean`. A ridge regression is fit on genres,
    decade and runtime. Director is too high-cardinality for a feature, so its damped mean residual is added as a bias.
    """
    label = clip_rating(col("actual_mean")).alias("label")
    train_df = materialize(
        _with_features(labeled_movies, links).select("director", "features", label)
    )
    num_examples, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return movies.withColumn(
            "predicted_mean", lit(RATING_MIDPOINT if min_label is None else min_label)
        )

    model = LinearRegression(
        regParam=_RIDGE_PENALTY / num_examples, solver="normal"
    ).fit(train_df)
    bias = F.sum(col("label") - col("prediction")) / (count("*") + _DIRECTOR_DAMPING)
    directors = (
        model.transform(train_df)
        .filter("director IS NOT NULL")
        .groupBy("director")
        .agg(bias.alias("offset"))
    )
    predictions = model.transform(
        _with_features(skew_join(movies, directors, "director", "left"), links)
    )
    predicted_mean = clip_rating(col("prediction") + zeroifnull("offset"))
    return predictions.select(*movies.columns, predicted_mean.alias("predicted_mean"))
