"""Test that larger inputs increase task count rather than task size, even with few configured shuffle partitions."""

import pyarrow.parquet as pq
import pytest

from reelmart.models.user_ratings import RatingModel
from reelmart.operators import joins
from reelmart.operators.ratings import classify_duplicates
from reelmart.queries import jobs, merges
from reelmart.scratch import materialize
from tests.measuring import (
    measure_max_task_shuffle_read_records,
)

ROWS_PER_TASK = 1000


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(joins, "_TASK_ROWS", ROWS_PER_TASK, raising=False)
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", 1)
    single_partition_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    return single_partition_session


@pytest.fixture
def ratings(session):
    columns = [
        "id AS src_pos",
        "id AS user_id",
        "id % 7 AS movie_id",
        "4.0D AS rating",
        "id AS rating_ts",
    ]
    return materialize(session.range(6 * ROWS_PER_TASK).selectExpr(*columns))


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a factory that writes a dataset with `num_movies` stored and raw movies and `catalog_size` catalog rows.

    Every 20th movie lacks a director. Each movie has a stored rating and, unless `batch_size` is smaller, a new one.
    """

    def build(num_movies, catalog_size=0, batch_size=None):
        movie_cols = ["id AS movie_id", "'Film ' || id AS title"]
        rating_cols = ["id AS user_id", "id AS movie_id", "4D AS rating"]
        catalog_cols = [
            "'tt' || id AS imdb_id",
            "'Film ' || id || ' Uncut' AS title",
            "'movie' AS kind",
            "'D' AS director",
        ]
        tables = {
            "movies": (
                num_movies,
                [
                    *movie_cols,
                    "'tt' || id AS imdb_id",
                    "if(id % 20 = 0, NULL, 'D') AS director",
                ],
            ),
            "movies_raw": (
                num_movies,
                ["id AS src_pos", *movie_cols, "'Drama' AS genres"],
            ),
            "genres": (1, ["1L AS genre_id", "'Drama' AS genre"]),
            "movie_genres": (num_movies, ["id AS movie_id", "1L AS genre_id"]),
            "ratings": (num_movies, [*rating_cols, "1L AS rating_ts"]),
            "ratings_raw": (
                batch_size or num_movies,
                ["id AS src_pos", *rating_cols, "2L AS rating_ts"],
            ),
            "lookup_cache": (0, ["'' AS lookup_key", "'' AS payload"]),
            "provider_catalog": (catalog_size, catalog_cols),
        }
        for name, (num_rows, columns) in tables.items():
            spark.range(num_rows).selectExpr(*columns).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return build


def run_query_with_skew_check(session, query, data_dir):
    """Collect a query's rows and assert that every task's shuffle read stays below 1.5x the target task size."""
    rows = []
    max_task_records = measure_max_task_shuffle_read_records(
        session, lambda: rows.extend(query(session, data_dir).collect())
    )
    assert max_task_records < 1.5 * ROWS_PER_TASK
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
    return rows


def test_classify_duplicates_bounds_task_size(session, ratings):
    def run_audit():
        audit = classify_duplicates(
            ratings.selectExpr("*", "'duplicate' AS reason"), ratings, ratings.limit(0)
        )
        assert (
            audit.filter("reason = 'already_stored' AND NOT differs").count()
            == 6 * ROWS_PER_TASK
        )

    assert (
        measure_max_task_shuffle_read_records(session, run_audit) < 2.5 * ROWS_PER_TASK
    )


def test_rating_model_training_bounds_task_size(session, ratings):
    links = session.range(7).selectExpr("id AS movie_id", "id % 2 AS genre_id")
    assert (
        measure_max_task_shuffle_read_records(
            session, lambda: RatingModel(ratings, links)
        )
        < 2.5 * ROWS_PER_TASK
    )


def test_append_ratings_bounds_task_size_with_small_batch_and_many_movies(
    session, dataset
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    added = run_query_with_skew_check(
        session, merges.append_ratings, dataset(3 * ROWS_PER_TASK, batch_size=5)
    )
    assert sorted(rating.src_pos for rating in added) == [0, 1, 2, 3, 4]


def test_offline_load_bounds_task_size_with_many_movies(session, dataset):
    [counts] = run_query_with_skew_check(
        session, jobs.load_offline, dataset(ROWS_PER_TASK)
    )
    assert (
        counts.movies_updated
        == counts.keys_skipped
        == counts.ratings_inserted
        == ROWS_PER_TASK
    )


def test_incremental_load_bounds_task_size_with_large_catalog(session, dataset):
    movies = run_query_with_skew_check(
        session, jobs.load_incremental, dataset(20, catalog_size=2 * ROWS_PER_TASK)
    )
    assert [movie.director for movie in movies] == ["D"] * 20


def test_incremental_load_bounds_task_size_with_many_movies(session, dataset):
    movies = run_query_with_skew_check(
        session, jobs.load_incremental, dataset(2 * ROWS_PER_TASK)
    )
    assert [(movie.num_links, movie.num_ratings) for movie in movies] == [
        (1, 2)
    ] * 2 * ROWS_PER_TASK


def test_backfill_and_reports_bound_task_size_with_many_movies(session, dataset):
    report_rows = run_query_with_skew_check(
        session, jobs.load_backfill_report, dataset(2 * ROWS_PER_TASK)
    )
    assert ("top_genres", 1, "Drama", 4.0, 4 * ROWS_PER_TASK) in report_rows


def test_restarted_load_bounds_task_size(session, dataset):
    table_counts = run_query_with_skew_check(
        session, jobs.load_restart, dataset(ROWS_PER_TASK, catalog_size=ROWS_PER_TASK)
    )
    assert ("movies", ROWS_PER_TASK, ROWS_PER_TASK, 0) in table_counts
    assert ("ratings", ROWS_PER_TASK, 2 * ROWS_PER_TASK, 0) in table_counts


def test_refresh_movie_stats_bounds_task_size_with_many_movies(session, dataset):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    totals = run_query_with_skew_check(
        session, merges.refresh_movie_stats, dataset(2 * ROWS_PER_TASK)
    )
    assert [(movie.num_added, movie.rating_sum) for movie in totals] == [
        (1, 8.0)
    ] * 2 * ROWS_PER_TASK


def test_trial_load_summary_bounds_task_size_with_many_ratings(session, dataset):
    movies = run_query_with_skew_check(
        session, jobs.load_first_movies, dataset(2 * ROWS_PER_TASK)
    )
    assert [(movie.ratings_read, movie.ratings_inserted) for movie in movies] == [
        (1, 1)
    ] * 2 * ROWS_PER_TASK
    assert sum(movie.state == "loaded" for movie in movies) == jobs.TRIAL_MOVIE_LIMIT
