"""Test physical plan properties that matter only at scale and are not visible in query results."""

import re
from datetime import datetime

import pytest

from reelmart.operators.genres import new_links
from reelmart.operators.joins import skew_join
from reelmart.operators.listings import get_valid_listings
from reelmart.operators.movies import upsert
from reelmart.operators.ratings import BUCKET_KEY, _deduplicate_by_key
from reelmart.queries import analytics, cleaning, lookups, reports
from reelmart.scratch import materialize
from reelmart.sources.dataset import Dataset
from tests.building import collect_sorted_rows
from tests.measuring import shuffled_records


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operators_above_scan(plan, table_name):
    """Return the names of the operators above a table's scan, assuming a chain of single-child nodes."""
    scan = re.search(
        rf"\((\d+)\) Scan parquet \n(?:.+\n)*?Location: .*/{table_name}\.parquet", plan
    )
    names = dict(re.findall(r"^\((\d+)\) (\w+)", plan, re.MULTILINE))
    return [
        names[str(operator_id)]
        for operator_id in range(int(scan[1]) + 1, len(names) + 1)
    ]


@pytest.mark.parametrize(
    "query",
    [
        reports.top_movie,
        reports.top_genres,
        reports.ratings_by_year,
        reports.backfill_candidates,
        analytics.director_scorecard,
        analytics.metadata_coverage,
        analytics.genre_monthly_trend,
        analytics.top_movies_per_genre,
    ],
)
def test_reports_aggregate_ratings_before_any_join_or_shuffle(
    spark, data_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, data_dir))
    operators = [
        name
        for name in get_operators_above_scan(plan, "ratings")
        if name not in ("Filter", "Project")
    ]
    assert operators[:2] == ["HashAggregate", "Exchange"]
    assert "user_id" not in plan
    # With no tables eligible for auto-broadcast, only the bounded list of hot buckets may be broadcast.
    for columns in re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan):
        assert re.findall(r"(\w+)#", columns) == ["_bucket", "_slices"]


def test_top_k_avoids_global_sort(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_movie(spark, data_dir))
    assert "Partial" in plan_of(analytics.top_movies_per_genre(spark, data_dir))


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "Or(IsNull(director),IsNull(imdb_id))" in plan_of(
        reports.backfill_candidates(spark, data_dir)
    )
    assert "GreaterThanOrEqual(rating_ts,1)" in plan_of(
        analytics.genre_monthly_trend(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query", [cleaning.clean_metadata, cleaning.split_title_year, lookups.probe_cache]
)
def test_cleaning_avoids_python_udfs_and_parses_json_at_most_once(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    assert "Python" not in plan
    assert plan.count("from_json") <= 1


def test_deduplication_aggregates_batch_once_despite_duplicate_existing_keys(
    table, plan_of, as_if_large
):
    existing = table(
        "ratings", (1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, 4.0, 10), (2, 1, 3.0, None)
    )
    incoming = table(
        "ratings_raw", (1, 1, 1, 5.0, 10), (2, 2, 1, 2.0, 10), (3, 2, 1, 1.0, 10)
    )
    deduplicated = _deduplicate_by_key(incoming, existing.select(BUCKET_KEY))
    partial_and_final_aggregate_count = 2
    assert (
        plan_of(deduplicated).count(") HashAggregate")
        == partial_and_final_aggregate_count
    )
    assert collect_sorted_rows(
        deduplicated, "src_pos", "rating", "versions", "reason"
    ) == [(1, 5.0, 1, "duplicate"), (2, 2.0, 2, None)]


def test_hot_key_detection_does_not_recompute_upstream_aggregate(spark, as_if_large):
    left = spark.range(50_000).selectExpr("id % 3 AS k", "id").distinct()
    right = spark.range(3).toDF("k")
    records_in_two_shuffles = 2 * 50_000
    assert (
        shuffled_records(spark, lambda: skew_join(left, right, "k").toArrow())
        < 1.1 * records_in_two_shuffles
    )


def test_small_batch_upsert_avoids_shuffling_all_movies(spark, data_root, plan_of):
    def upsert_batch(session):
        large, small = (
            Dataset(session, str(data_root / name)) for name in ("sf0.1", "sf0.001")
        )
        return upsert(
            large["movies"],
            get_valid_listings(small["movies_raw"]),
            datetime(2025, 1, 1),
        )

    low_threshold_session = spark.newSession()
    low_threshold_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert "BroadcastHashJoin LeftAnti" in plan_of(upsert_batch(low_threshold_session))
    assert collect_sorted_rows(
        upsert_batch(low_threshold_session)
    ) == collect_sorted_rows(upsert_batch(spark))


def test_new_links_does_not_broadcast_existing_links(table, plan_of):
    genres = table("genres", (1, "Drama"))
    links = materialize(table("movie_genres", (1, 1), (3, 1)))
    listing_genres = table(
        "movie_id bigint, genre string", (1, "Drama"), (2, "Drama"), (2, "Drama")
    )
    added = new_links(genres, links, listing_genres)
    assert "SortMergeJoin LeftAnti" in plan_of(added)
    assert collect_sorted_rows(added) == [(2, 1)]
