from reelmart.analytics.id_audit import audit_provider_ids
from tests.building import collect_sorted_rows

BASE_EPOCH_SECONDS = 1_600_000_000


def test_provider_ids_are_validated_by_title_and_year(table):
    movies = table(
        "movies",
        *[(n, "Otter, The (Ottar)", 1999, f"tt{n}") for n in range(4)],
        (4, "Unmatched"),
    )
    catalog = table(
        "provider_catalog",
        ("tt0", "The Otter Uncut", 2000),
        ("tt1", "Moth", 1999),
        ("tt2", "Otter", 1950),
    )
    assert collect_sorted_rows(
        audit_provider_ids(movies, catalog), "movie_id", "verdict"
    ) == [
        (0, "confirmed"),
        (1, "other_title"),
        (2, "other_year"),
        (3, "dropped"),
    ]
