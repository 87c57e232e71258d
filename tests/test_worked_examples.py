"""Test built-in queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from reelmart.queries import analytics, lookups, merges
from tests.building import failed, build_success_response, collect_sorted_rows
from tests.odd_data import write_dataset

GENRES = [(1, "drama"), (2, "War")]
JANUARY_2020 = 1577836800
FEBRUARY_2020 = 1580515200
DECEMBER_2020 = 1606780800
JANUARY_2021 = 1609459200


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper, `result(query, movies=[...], ...)`, that queries those tables, rounding floats to 9 decimals."""

    def run(query, **tables):
        rows = collect_sorted_rows(query(spark, write_dataset(tmp_path, tables)))
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run


def test_movie_profiles(result):
    # The rated movies have means of +/-0.0625, which round half away from zero.
    assert result(
        analytics.movie_profiles,
        movies=[
            {
                "movie_id": 1,
                "title": "A",
                "title_year": 0,
                "released": date(1999, 1, 1),
            },
            {
                "movie_id": 2,
                "title": "B",
                "released": date(1999, 1, 1),
                "director": "D",
            },
            (3, "C"),
        ],
        genres=GENRES,
        movie_genres=[(1, 1), (1, 2), (2, 77)],
        ratings=[
            (7, 1, 0.0),
            (7, 1, 0.125),
            (7, 2, 0.0),
            (8, 2, -0.125),
            (7, 404, 5.0),
        ],
    ) == [
        (1, "A", 0, None, "War|drama", 2, 1, 0.063, 0.0625),
        (2, "B", 1999, "D", None, 2, 2, -0.063, 0.0625),
        (3, "C", None, None, None, 0, 0, None, None),
    ]


def test_user_profiles(result):
    # The movies' mean ratings are 3, 2 and 1. User 7 has one rating in each genre, and "War" sorts before "drama".
    ratings = [(7, 1, 5.0), (7, 2, 2.0), (8, 1, 2.0), (8, 1, 2.0), (9, 404, 1.0)]
    assert result(
        analytics.user_profiles,
        genres=GENRES,
        movie_genres=[(1, 1), (2, 2)],
        ratings=ratings,
    ) == [
        (7, 2, 2, 3.5, 2.5, "War", 1),
        (8, 2, 1, 2.0, 3.0, "drama", 2),
        (9, 1, 1, 1.0, 1.0, None, 0),
    ]


def test_director_scorecard(result):
    box_office_rows = [
        ("A, B", "$1,000"),
        ("A, B", "$20"),
        ("A, B", "€5"),
        ("A", "$1234567890123"),
        (None, "$1"),
    ]
    movies = [
        (n, "T", None, None, director, None, box_office)
        for n, (director, box_office) in enumerate(box_office_rows, 1)
    ]
    ratings = [(7, 2, 1.0), (7, 2, 1.0), (7, 1, 4.0), (8, 1, 9.0), (7, 5, 1.0)]
    assert result(analytics.director_scorecard, movies=movies, ratings=ratings) == [
        ("A", 1, 0, 0, None, None, None),
        ("A, B", 3, 2, 4, 3.75, 1, 1020),
    ]


def test_metadata_coverage(result):
    movies = [
        (1, "A", 0, "", "", "", "", date(1999, 1, 1), 0),
        (2, "B", 0, "tt2"),
        (3, "C", 0),
        (4, "D"),
    ]
    assert result(
        analytics.metadata_coverage,
        movies=movies,
        ratings=[*[(7, 1, 1.0)] * 3, (7, 2, 1.0)],
    ) == [
        (None, 1, 1, 1, 1, 1, 1, 1, 0, 0, None),
        (0, 3, 1, 2, 2, 2, 2, 2, 1, 4, 0.25),
    ]


def test_latest_ratings(result):
    ratings = [
        (7, 1, 5.0, None),
        (7, 1, 1.0, 9),
        (7, 1, 2.0, 9),
        (7, 1, 4.0, -1),
        *[(8, 404, 3.0, None)] * 2,
    ]
    assert result(analytics.latest_ratings, ratings=ratings) == [
        (7, 1, 2.0, 9, 5.0, 4),
        (8, 404, 3.0, None, 3.0, 2),
    ]


def test_genre_monthly_trend(result):
    timestamped_ratings = [
        (1.0, JANUARY_2020),
        (2.0, FEBRUARY_2020 - 1),
        (4.0, DECEMBER_2020),
        (5.0, JANUARY_2021),
        (9.0, 0),
    ]
    ratings = [
        (7, 404, rating, ts)
        for rating, ts in [*timestamped_ratings, (9.0, JANUARY_2021 * 1000)]
    ]
    assert result(
        analytics.genre_monthly_trend,
        genres=GENRES,
        movie_genres=[(404, 2)],
        ratings=ratings,
    ) == [
        ("War", date(2020, 1, 1), 2, 1.5, 0, 2, 1.5),
        ("War", date(2020, 12, 1), 1, 4.0, 0, 3, 2.333),
        ("War", date(2021, 1, 1), 1, 5.0, 1, 2, 4.5),
    ]


def test_top_movies_per_genre(result):
    # Movie 1 has the highest eligible mean but ties after rounding. Movie 4 is one rating short of the minimum count.
    rating_specs = {1: (50, 4.0004), 2: (51, 4.0), 3: (50, 4.0), 4: (49, 5.0)}
    assert result(
        analytics.top_movies_per_genre,
        movies=[(n, f"M{n}") for n in rating_specs],
        genres=GENRES,
        movie_genres=[*[(n, 2) for n in rating_specs], (4, 1)],
        ratings=[
            (7, n, rating)
            for n, (count, rating) in rating_specs.items()
            for _ in range(count)
        ],
    ) == [
        ("War", 1, 2, "M2", 4.0, 51),
        ("War", 2, 1, "M1", 4.0, 50),
        ("War", 3, 3, "M3", 4.0, 50),
    ]


def test_weighted_movie_ranking(result):
    # The global mean is 3, so the prior of 50 pseudo-ratings adds 150 to each movie's rating sum.
    ratings = [
        *[(7, 1, 4.0), (7, 2, 2.0)] * 50,
        (7, 3, 3.0),
        (7, 4, 1.0),
        (7, 4, 5.0),
        (7, 404, 5.0),
    ]
    assert result(
        analytics.weighted_movie_ranking,
        movies=[(n, "T") for n in range(1, 6)],
        ratings=ratings,
    ) == [
        (1, 1, "T", 50, 3.5),
        (2, 4, "T", 2, 3.0),
        (3, 3, "T", 1, 3.0),
        (4, 2, "T", 50, 2.5),
    ]


def test_bias_adjusted_ratings(result):
    # With one rating each, the movie and user biases both converge to x = (deviation - x) / 6, i.e. deviation / 7.
    ratings = [(7, 1, 8.0), (8, 2, -6.0)]
    assert result(analytics.bias_adjusted_ratings, ratings=ratings) == [
        (1, 1, 8.0, 2.0),
        (2, 1, -6.0, 0.0),
    ]


def test_provider_run_health(result):
    calls = [
        (1, "a", "title", build_success_response("tt1")),
        (1, "A", "search", build_success_response()),
        (1, "b", "search", failed("Request limit reached!")),
        (1, "b", "title", failed("Invalid API key!")),
        (1, "a", "title", None),
        (2, "a", "title", failed("Skipped because of the limit")),
    ]
    log = [
        (n, run, datetime(2024, 1, n), key, kind, 200, body)
        for n, (run, key, kind, body) in enumerate(calls, 1)
    ]
    assert result(lookups.provider_run_health, provider_responses=log) == [
        (1, 5, 3, 1, 1, 3, 2, datetime(2024, 1, 1), datetime(2024, 1, 5)),
        (2, 1, 1, 0, 0, None, 0, datetime(2024, 1, 6), datetime(2024, 1, 6)),
    ]


def test_movie_change_preview(result):
    listings = [
        (1, "Same (0000)", "War"),
        (2, "Old", "Zen|"),
        (2, "B", "Aria"),
        (2, None, "X"),
        (4, "New (1999)", None),
    ]
    assert result(
        merges.movie_change_preview,
        movies=[(1, "Same", 0), (2, "B", 1990), (3, "Unlisted")],
        genres=GENRES,
        movie_genres=[(1, 2), (1, 77), (2, 1), (3, 1)],
        movies_raw=[(n, *row) for n, row in enumerate(listings)],
    ) == [
        (2, "changed", "B", "B", 1990, None, "Aria|Zen", "drama"),
        (3, "unlisted", "Unlisted", None, None, None, None, None),
        (4, "new", None, "New", None, 1999, None, None),
    ]


def test_probe_cache(result):
    listings = [
        (1, "A (0000)"),
        (1, "A (0000)"),
        (2, "A (0000)"),
        (3, "a"),
        (4, "B"),
        (5, "C"),
        (None, "D"),
    ]
    cache = [
        ("A||0", build_success_response()),
        ("A||None", build_success_response()),
        ("B||None", None),
        ("C||None", failed("No API key: limit")),
    ]
    assert result(
        lookups.probe_cache,
        movies_raw=[(n, *row) for n, row in enumerate(listings)],
        lookup_cache=cache,
    ) == [
        ("A||0", 2, True, "ok"),
        ("B||None", 1, True, "error"),
        ("C||None", 1, True, "skipped"),
        ("a||None", 1, False, None),
    ]
