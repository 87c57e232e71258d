"""Test how many passes jobs make over the ratings, and that optimized code paths return the same rows."""

import pyarrow.parquet as pq
import pytest

from reelmart.operators import joins
from reelmart.operators.ratings import classify_ratings
from reelmart.queries import jobs
from reelmart.schemas import INPUT_TABLES, STORE_TABLES
from reelmart.scratch import materialize
from tests.building import build_arrow_table, collect_sorted_rows
from tests.measuring import scanned_records, shuffled_records

ROWS_PER_TASK = 5000
NUM_ROWS = 6 * ROWS_PER_TASK


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with small tasks and a broadcast threshold that fits a few movies but not their ratings."""
    monkeypatch.setattr(joins, "_TASK_ROWS", ROWS_PER_TASK)
    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    low_threshold_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    return low_threshold_session


@pytest.fixture
def movies(session):
    return session.range(7).toDF("movie_id")


@pytest.fixture
def ratings(session):
    """Return a ratings batch in which the last 20% of rows duplicate the keys of the first 20%."""
    keys = session.range(NUM_ROWS).selectExpr(
        "id AS src_pos", f"id % {NUM_ROWS * 4 // 5} AS key"
    )
    columns = [
        "src_pos",
        "key AS user_id",
        "key % 7 AS movie_id",
        "4.0D AS rating",
        "key AS rating_ts",
    ]
    return materialize(keys.selectExpr(*columns))


@pytest.mark.parametrize(
    ("measure", "passes"), [(scanned_records, 3), (shuffled_records, 1)]
)
def test_duplicates_are_detected_without_an_extra_pass(
    session, ratings, movies, measure, passes
):
    def run_classification():
        assert (
            classify_ratings(ratings.limit(0), ratings, movies).left_out.count()
            == NUM_ROWS // 5
        )

    baseline_records = measure(session, ratings.count)
    assert (
        measure(session, run_classification) - baseline_records
        < (passes + 0.2) * NUM_ROWS
    )


@pytest.mark.parametrize("hot", [False, True])
def test_edge_case_classification_is_unaffected_by_hot_keys(table, monkeypatch, hot):
    # A task size of one row makes every key a hot key.
    monkeypatch.setattr(joins, "_TASK_ROWS", 1 if hot else ROWS_PER_TASK)
    existing = table(
        "ratings", *[(1, 1, 4.0, 100), (1, 1, 4.0, None), (None, 1, 4.0, 100)] * 2
    )
    duplicated_rows = [
        (1, 1, 1, 2.0, 100),
        (3, 1, 1, None, 200),
        (4, 1, 1, 3.0, 200),
        (5, 1, 1, 1.0, 200),
        (6, 1, 1, 4.0, None),
    ]
    unique_rows = [
        (2, 1, 1, 5.0, 100),
        (7, None, 1, 4.0, 100),
        (8, None, None, None, None),
        (9, 1, 1, None, 100),
    ]
    null_pos_rows = [
        (None, 1, 1, 0.5, 200),
        (None, 2, 1, 0.5, 200),
        (None, 3, 1, 0.5, None),
    ]
    raw = table(
        "ratings_raw", *duplicated_rows, *unique_rows, *null_pos_rows, *duplicated_rows
    )
    known_movies = table("movies", (1, "A"))

    classified = classify_ratings(existing, raw, known_movies)
    assert collect_sorted_rows(classified.added) == [
        (None, 2, 1, None, 200),
        (None, 3, 1, 0.5, None),
        (4, 1, 1, 3.0, 200),
        *[(6, 1, 1, 4.0, None)] * 2,
    ]
    assert collect_sorted_rows(classified.left_out, "src_pos", "reason") == [
        (1, "duplicate"),
        (2, "duplicate"),
        *[(3, "no_rating")] * 2,
        *[(5, "duplicate")] * 2,
        (7, "no_user"),
        (8, "unknown_movie"),
        (9, "no_rating"),
    ]
    empty_result = classify_ratings(existing, table("ratings_raw"), known_movies)
    assert (
        collect_sorted_rows(empty_result.added)
        == collect_sorted_rows(empty_result.left_out)
        == []
    )


def test_backfill_and_reports_share_one_ratings_scan(spark, tmp_path):
    edge_case_rows = [
        (None, None, 5.0, None),
        (1, 404, 5.0, 1),
        (1, 2, None, None),
        *[(None, 2, 3.0, None)] * 2,
    ]
    tables = {
        "movies": [(1, "Much rated", 1999), (2, "Oddly rated")],
        "ratings": [(user, 1, 4.0, 1) for user in range(NUM_ROWS)] + edge_case_rows,
        "ratings_raw": [(1, 1, 2, 2.0, 1)] * 2,
        "provider_catalog": [("tt1", "Much rated", 1999, "movie", 1, "Backfilled")],
    }
    for name, schema in (STORE_TABLES | INPUT_TABLES).items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            tmp_path / f"{name}.parquet",
        )
    report_rows = []

    num_scanned = scanned_records(
        spark,
        lambda: report_rows.extend(
            collect_sorted_rows(jobs.load_backfill_report(spark, str(tmp_path)))
        ),
    )
    assert report_rows == [
        ("ratings_by_year", 1, None, 2.0, 4),
        ("ratings_by_year", 2, "1999", 4.0, NUM_ROWS),
        ("top_director", 1, "Backfilled", None, 1),
        ("top_movie", 1, "Much rated", 4.0, NUM_ROWS),
    ]
    # The load adds two scans: one to bucket the existing ratings and one to compare their keys with the incoming batch.
    assert num_scanned < 3.1 * NUM_ROWS
