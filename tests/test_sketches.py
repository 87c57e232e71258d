"""Compare sketch estimates with exact results on the supplied and edge-case datasets."""

from bisect import bisect_left, bisect_right

import pytest

from reelmart.analytics.sketches import most_rated_movies
from reelmart.queries import analytics
from reelmart.queries.common_sql import VALID_TIMESTAMP_CONDITION, RATING_TIME
from tests.building import collect_sorted_rows
from tests.comparing import database
from tests.odd_data import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="module", params=["supplied", "odd"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "odd":
        return write_dataset(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=2)
        )
    return str(data_root / "sf0.1")


def test_audience_sizes_are_within_five_percent(spark, folder):
    exact = database(folder).sql(
        f"""SELECT genre, year({RATING_TIME}) AS rating_year, count(DISTINCT user_id)
            FROM (FROM ratings WHERE {VALID_TIMESTAMP_CONDITION}) JOIN movie_genres USING (movie_id) JOIN genres USING (genre_id)
            GROUP BY CUBE (genre, rating_year)"""
    )
    estimates = {
        row[:2]: row.approx_raters
        for row in analytics.approx_audience_sizes(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {(genre, year): raters for genre, year, raters in exact.fetchall()}, rel=0.05
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    ratings = database(folder).view("ratings")
    values = {
        f"{entity}_{name}": sorted(
            value for (value,) in ratings.aggregate(sql, f"{entity}_id").fetchall()
        )
        for entity in ("user", "movie")
        for name, sql in (("count", "count(*)"), ("mean", "sum(rating) / count(*)"))
    }
    estimates = collect_sorted_rows(analytics.approx_rating_quantiles(spark, folder))
    assert len(estimates) == 4 * 6
    for measure, percentile, population, estimate in estimates:
        min_rank = bisect_left(values[measure], estimate) + 1
        max_rank = bisect_right(values[measure], estimate)
        tolerance = 0.002 * population + 1
        assert population == len(values[measure])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= population * percentile / 100
            <= max_rank + tolerance
        )


def assert_reports_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        movie_id for movie_id, count in exact_counts.items() if count >= 0.001 * total
    } <= {row.movie_id for row in estimates}
    for movie_id, approx_rows, total_rows in estimates:
        assert exact_counts[movie_id] >= 0.0005 * total
        assert abs(approx_rows - exact_counts[movie_id]) <= 0.0005 * total
        assert total_rows == total


def test_most_rated_movies(spark, folder):
    exact = database(folder).sql(
        "SELECT movie_id, count(*) FROM ratings_raw WHERE movie_id IS NOT NULL GROUP BY 1"
    )
    assert_reports_heavy_hitters(
        analytics.approx_most_rated_movies(spark, folder).collect(),
        dict(exact.fetchall()),
    )


def test_most_rated_movies_when_cardinality_exceeds_sketch_capacity(spark):
    ratings = spark.range(600_000).selectExpr(
        "if(id % 2 = 0, -bigint(sqrt(id * 7919 % 600000)), id) AS movie_id"
    )
    exact_counts = dict(
        zip(*ratings.groupBy("movie_id").count().toArrow().to_pydict().values())
    )
    assert_reports_heavy_hitters(most_rated_movies(ratings).collect(), exact_counts)
