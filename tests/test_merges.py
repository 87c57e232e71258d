from datetime import datetime

import pytest

from reelmart.operators import genres, movies, ratings
from reelmart.operators.listings import limit_listings, explode_listing_genres
from tests.building import collect_sorted_rows

THEN = datetime(2020, 1, 1)
NOW = datetime(2025, 1, 1)
LISTINGS_SCHEMA = "src_pos bigint, movie_id bigint, title string, title_year int, imdb_id string, director string"
PATCHES_SCHEMA = "movie_id bigint, director string, plot string, runtime_minutes int"


def test_upsert_overwrites_titles_and_preserves_existing_metadata(table):
    existing = table(
        "movies",
        *[
            {
                "movie_id": n,
                "title": "Old",
                "title_year": 1990,
                "director": "X",
                "created_at": THEN,
            }
            for n in (1, 2)
        ],
        (3, "Untouched"),
    )
    listings = table(
        LISTINGS_SCHEMA,
        (1, 1, "New", None),
        (2, 2, "Old", 1990),
        (9, 4, "Last", None, None, None),
        (4, 4, "Middle", 2001, None, "Z"),
        (3, 4, "First", 2000, None, "Y"),
    )
    merged = movies.upsert(existing, listings, NOW)
    assert collect_sorted_rows(
        merged, "movie_id", "title", "title_year", "director", "created_at", "action"
    ) == [
        (1, "New", None, "X", THEN, "updated"),
        (2, "Old", 1990, "X", THEN, "unchanged"),
        (3, "Untouched", None, None, None, "kept"),
        (4, "Last", None, "Z", NOW, "inserted"),
    ]
    remerged = movies.upsert(merged.drop("action"), listings, datetime(2030, 1, 1))
    assert collect_sorted_rows(remerged.drop("action")) == collect_sorted_rows(
        merged.drop("action")
    )


def test_imdb_id_conflicts_prefer_existing_owner_then_first_claim(table):
    existing = table(
        "movies",
        (1, "A", None, "held"),
        (2, "B", None, "own"),
        (3, "C", None, "given_up"),
    )
    claims = zip(
        [2, 1, 3, 4, 7, 6, 5, 7],
        ["held", "held", "fresh", "given_up", "free", "free", "free", "other"],
    )
    listings = table(
        LISTINGS_SCHEMA,
        *[
            (pos, movie_id, "T", None, imdb_id, "D")
            for pos, (movie_id, imdb_id) in enumerate(claims)
        ],
    )
    outcomes = movies.get_claim_outcomes(existing, movies.get_imdb_id_claims(listings))
    assert collect_sorted_rows(outcomes) == [
        (1, "held", 1, "confirmed", "held"),
        (2, "held", 1, "lost_to_owner", "own"),
        (3, "fresh", 3, "won", "fresh"),
        (4, "given_up", 3, "lost_to_owner", None),
        (5, "free", 6, "lost_to_claim", None),
        (6, "free", 6, "won", "free"),
        (7, "other", 7, "won", "other"),
    ]
    merged = movies.upsert(existing, listings, NOW)
    assert collect_sorted_rows(merged, "movie_id", "imdb_id") == collect_sorted_rows(
        outcomes, "movie_id", "imdb_id"
    )
    assert collect_sorted_rows(merged, "director") == [("D",)] * 7


def test_patch_ignores_null_and_empty_values(table):
    existing = table(
        "movies",
        *[(n, "T", None, None, "X", "P", None, None, 90) for n in (1, 2, 3, 4)],
    )
    patches = table(
        PATCHES_SCHEMA,
        (1, "Y", "", 0),
        (2, "", None, None),
        (3, "X", None, 90),
        (9, "Y", "Q", 1),
    )
    assert collect_sorted_rows(
        movies.patch(existing, patches),
        "movie_id",
        "director",
        "plot",
        "runtime_minutes",
        "outcome",
    ) == [
        (1, "Y", "P", 0, "changed"),
        (2, "X", "P", 90, "empty_patch"),
        (3, "X", "P", 90, "same"),
        (4, "X", "P", 90, "no_record"),
    ]


def test_new_genre_ids_follow_source_order_and_skip_orphaned_link_ids(table):
    existing = table("genres", (3, "Drama"))
    links = table("movie_genres", (1, 3), (1, 40))
    listing_genres = explode_listing_genres(
        table(
            "movies_raw", (8, 2, "B", "Aria|Zen"), (5, 1, "A", "Zen|Drama|Drama |Zen")
        )
    )
    added = genres.new_genres(existing, links, listing_genres)
    assert collect_sorted_rows(added) == [(41, "Zen"), (42, "Drama "), (43, "Aria")]
    all_genres = existing.unionByName(added)
    assert genres.new_genres(all_genres, links, listing_genres).count() == 0
    assert collect_sorted_rows(genres.new_links(all_genres, links, listing_genres)) == [
        (1, 41),
        (1, 42),
        (2, 41),
        (2, 43),
    ]


def test_rating_deduplication_keeps_first_version_and_reports_rejection_reasons(table):
    known_movies = table("movies", (1, "A"))
    existing = table("ratings", (1, 1, 4.0, 100), (1, 1, 4.0, None))
    raw = table(
        "ratings_raw",
        (1, 1, 1, 2.0, 100),
        (2, 1, 1, None, 200),
        (3, 1, 1, float("nan"), 200),
        (5, 1, 1, 1.0, 200),
        (4, 1, 1, 3.0, 200),
        (6, 1, 1, 3.0, 200),
        (7, 1, 1, 4.0, None),
        (8, 1, 1, 4.0, None),
        (9, None, 1, None, 300),
        (10, None, 2, None, 300),
        (11, 1, None, 4.0, 300),
    )
    classified = ratings.classify_ratings(existing, raw, known_movies)
    assert collect_sorted_rows(classified.added) == [
        (4, 1, 1, 3.0, 200),
        (7, 1, 1, 4.0, None),
        (8, 1, 1, 4.0, None),
    ]
    audit = ratings.classify_duplicates(classified.left_out, existing, classified.added)
    assert collect_sorted_rows(
        audit, "src_pos", "reason", "kept_rating", "differs"
    ) == [
        (1, "already_stored", 4.0, True),
        (2, "no_rating", None, None),
        (3, "no_rating", None, None),
        (5, "repeat_in_file", 3.0, True),
        (6, "repeat_in_file", 3.0, False),
        (9, "no_user", None, None),
        (10, "unknown_movie", None, None),
        (11, "unknown_movie", None, None),
    ]


@pytest.mark.parametrize(
    ("stored_copies", "added_copies"), [(0, 2), (1, 1), (2, 0), (3, 0)]
)
def test_reload_adds_only_missing_copies_of_null_timestamp_ratings(
    table, stored_copies, added_copies
):
    existing = table("ratings", (1, 1, 2.0, None), *[(1, 1, 4.0, None)] * stored_copies)
    raw = table("ratings_raw", (1, 1, 1, 4.0, None), (2, 1, 1, 4.0, None))
    assert (
        ratings.classify_ratings(
            existing, raw, table("movies", (1, "A")), reload=True
        ).added.count()
        == added_copies
    )


def test_limit_listings_returns_first_rows_in_source_order(table):
    raw = table("movies_raw", (30, 1), (10, 2), (20, None))
    assert collect_sorted_rows(limit_listings(raw, 2), "src_pos") == [(10,), (20,)]
    assert limit_listings(raw, 0).count() == limit_listings(raw, None).count() == 3
    with pytest.raises(ValueError):
        limit_listings(raw, -1)
