from datetime import date

import pytest

from reelmart.analytics import reports
from reelmart.plans.report import run_reports
from reelmart.sources.store import Store
from tests.building import collect_sorted_rows

TOTALS_SCHEMA = "movie_id bigint, num_ratings bigint, rating_sum double"


def test_top_movies_requires_fifty_ratings_and_breaks_rounded_ties_by_count(table):
    movies = table("movies", (1, "Thin"), (2, "Same"), (3, "Same"), (4, "Same"))
    totals = table(
        TOTALS_SCHEMA,
        (1, 49, 245.0),
        (2, 2000, 8000.5),
        (4, 3000, 12000.0),
        (3, 3000, 12000.0),
        (404, 99, 495.0),
    )
    assert collect_sorted_rows(reports.top_movies(movies, totals, k=2)) == [
        (1, 3, "Same", 4.0, 3000),
        (2, 4, "Same", 4.0, 3000),
    ]


def test_genre_means_are_weighted_by_rating_count(table):
    genres = table("genres", (1, "B"), (2, "A"), (3, "Thin"))
    links = table("movie_genres", (1, 1), (2, 1), (1, 2), (2, 2), (1, 3), (1, 404))
    totals = table(TOTALS_SCHEMA, (1, 9, 45.0), (2, 1, 1.0))
    assert collect_sorted_rows(reports.top_genres(genres, links, totals)) == [
        (1, "A", 4.6, 10),
        (2, "B", 4.6, 10),
    ]


def test_co_directors_are_grouped_as_a_single_director(table):
    directors = ["A, B", "A, B", "A", None, None, None]
    movies = table("movies", *[{"director": director} for director in directors])
    assert collect_sorted_rows(reports.top_directors(movies)) == [(1, "A, B", 2)]


def test_null_title_year_falls_back_to_release_year(table):
    movie_rows = [
        (1, 0, date(1999, 1, 1)),
        (2, None, date(2005, 1, 1)),
        (3, None, None),
    ]
    movies = table("movie_id bigint, title_year int, released date", *movie_rows)
    totals = table(TOTALS_SCHEMA, (1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0))
    assert collect_sorted_rows(reports.ratings_by_year(movies, totals)) == [
        (1, None, 3.0, 1),
        (2, 0, 1.0, 1),
        (3, 2005, 2.0, 1),
    ]
    assert collect_sorted_rows(
        reports.ratings_by_year(movies, totals, use_released=False)
    ) == [(1, None, 2.5, 2), (2, 0, 1.0, 1)]


def test_unreadable_table_fails_only_dependent_reports(spark, table, tmp_path):
    table("movies", (1, "A", 1999, None, "D")).write.parquet(str(tmp_path / "movies"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "ratings").write_text("this is not Parquet")
    table_paths = {name: str(tmp_path / name) for name in ("movies", "ratings")}
    run = run_reports(
        Store(spark, tmp_path / "store").set_up(table_paths), str(tmp_path / "reports")
    )
    assert collect_sorted_rows(run.overview) == [("top_director", 1, "D", None, 1)]
    assert set(run.errors) == {"top_movie", "top_genres", "ratings_by_year"}


def test_run_reports_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_reports(Store(spark, tmp_path / "store"), str(tmp_path / "reports"))
    assert list(tmp_path.iterdir()) == []
