"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from reelmart.models.genre_suggestions import learn_genre_evidence, suggest_genres
from reelmart.models.movie_means import predict_movie_means
from reelmart.models.segments import taste_segments
from reelmart.models.user_ratings import RatingModel
from tests.building import collect_sorted_rows
from tests.comparing import database

CUTOFF_TS = 1_640_995_200
EARLIER_RATING_FILTER = f"coalesce(rating_ts < {CUTOFF_TS}, true)"
EARLIER_MOVIE_FILTER = "coalesce(created_at < '2021-01-01', true)"


@pytest.fixture
def measure(spark, data_dir):
    """Return a helper that runs a query on the supplied data, registers its output as `result` and runs SQL on it."""

    def run(query, sql):
        connection = database(data_dir)
        connection.register("result", query(spark, data_dir).toArrow())
        return connection.sql(sql).fetchall()[0]

    return run


def test_cold_start_returns_predictions_even_without_training_data(table):
    links = table("movie_genres")
    test_df = table("ratings", (1, 1), (1, 1), (2, 2))
    assert (
        collect_sorted_rows(
            RatingModel(table("ratings", (9, 9, 4.0)), links).predict(test_df),
            "predicted",
        )
        == [(4.0,)] * 3
    )
    assert (
        collect_sorted_rows(
            RatingModel(table("ratings"), links).predict(test_df), "predicted"
        )
        == [(2.75,)] * 3
    )
    empty_train_df = table("movies").withColumn("actual_mean", lit(1.0))
    assert collect_sorted_rows(
        predict_movie_means(empty_train_df, table("movies", (1, "Bare")), links),
        "predicted_mean",
    ) == [(2.75,)]


def test_genre_suggestions_ignore_case_and_out_of_vocabulary_words(table):
    plot_schema = "movie_id bigint, plot string"
    train_df = table(
        plot_schema,
        *[(n, "the große dragon" if n < 20 else "the heist") for n in range(50)],
    )
    labels = table(
        "movie_id bigint, genre string",
        *[(n, "Fantasy" if n < 20 else "Crime") for n in range(50)],
    )
    test_df = table(
        plot_schema,
        (1, "filler " * 5000 + "große"),
        (2, "FILLER GROSSE"),
        (3, ""),
        (4, "unheard of"),
    )
    first, second, *fallback_rows = collect_sorted_rows(
        suggest_genres(learn_genre_evidence(train_df, labels), test_df)
    )
    assert first[1:] == second[1:]
    assert [first[1], *(row[1] for row in fallback_rows)] == [
        "Fantasy",
        "Crime",
        "Crime",
    ]


def test_identical_profiles_share_a_segment(table):
    ratings = table(
        "ratings",
        *[(user, user % 2, 1.0) for user in range(6) for _ in range(20 + user)],
        (9, 0, 1.0),
    )
    links = table("movie_genres", (0, 1), (1, 2), (1, 404))
    segments = collect_sorted_rows(
        taste_segments(ratings, table("genres", (1, "A"), (2, "B")), links)
    )
    assert [row[:2] for row in segments] == [(user, 20 + user) for user in range(6)]
    assert len({(user % 2, segment) for user, _, segment, _ in segments}) == 2
    assert np.allclose([row[3] for row in segments], 0)
