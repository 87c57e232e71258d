from reelmart.operators.cache import parse_metadata, with_status
from reelmart.plans.lookups import (
    merge_logged_responses,
    retry_failed_lookups,
    update_cache,
)
from tests.building import LOOKUPS_SCHEMA, failed, collect_sorted_rows

CATALOG = [
    ("tt1", "Öl Bay", 1999, "series", None),
    ("tt3", "öl bay", 1999, "movie", 5),
    ("tt2", "ÖL BAY", 1999, "episode", 5),
    ("tt4", "Öl Bay", None, "movie", 1),
    ("tt5", "The Bay of Öl", 2000, "movie", 9),
    ("tt6", "Bay, Öl", 2000, "movie", 1),
    ("tt7", None, 2000, "movie", 1),
]


def lookups(table, *pairs):
    return table(
        LOOKUPS_SCHEMA, *[(f"{title}||{year}", title, year) for title, year in pairs]
    )


def test_parse_metadata_ignores_fields_in_failed_responses(table):
    cache = table(
        "lookup_cache",
        ("failed", failed("x", imdbID="tt1", Director="D")),
        ("no flag", '{"imdbID": "N/A", "Director": "N/A", "More": {"Plot": "nested"}}'),
        ("null", None),
    )
    assert collect_sorted_rows(
        parse_metadata(cache), "lookup_key", "imdb_id", "director", "plot"
    ) == [
        ("failed", None, None, None),
        ("no flag", "N/A", None, None),
        ("null", None, None, None),
    ]
