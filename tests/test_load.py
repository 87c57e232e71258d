from datetime import datetime

import pytest
from reelmart.plans.file_load import (
    InputFiles,
    InputValidationError,
    load_files,
    validate,
)
from reelmart.schemas import STORE_TABLES
from reelmart.sources.store import Store
from tests.building import build_success_response, collect_sorted_rows, write_files
from tests.providers import SpyProvider

NOW = datetime(2025, 1, 1)
STORED_TABLES = {
    "movies": [(9, "Stored", 1980, "tt9", "Old")],
    "genres": [(1, "Drama")],
    "movie_genres": [(9, 1)],
    "ratings": [(1, 9, 4.0, 100)],
    "lookup_cache": [
        ("Cached||1990", build_success_response("tt9", Director="From cache"))
    ],
}


@pytest.fixture
def provider(table):
    records = [
        ("tt2", "Listed", 1991, "movie", 1, "By title"),
        ("tt3", "Searched II", 1992, "movie", 1, "By search"),
    ]
    return SpyProvider(table("provider_catalog", *records))


def snapshot_store(store):
    return {
        name: collect_sorted_rows(store[name])
        for name in (*STORE_TABLES, "rejected_movies", "rejected_ratings")
    }


@pytest.fixture
def files(tmp_path):
    return InputFiles(
        *(str(tmp_path / name) for name in ("movies", "ratings", "cache"))
    )


def test_missing_files_fail_before_any_write(spark, files, tmp_path):
    write_files(tmp_path, {"movies/a.csv": "movieId,title\n1,A\n"})
    (tmp_path / "ratings").mkdir()
    assert collect_sorted_rows(validate(spark, files)) == [
        ("movies/a.csv", 1, 0, None, None, False)
    ]
    with pytest.raises(FileNotFoundError):
        load_files(Store(spark, tmp_path / "store"), files)
    assert not (tmp_path / "store").exists()


def test_invalid_row_fails_strict_load_and_is_quarantined_otherwise(
    spark, files, tmp_path
):
    write_files(
        tmp_path,
        {
            "movies/a.csv": "movieId,title\n1,A\n2,",
            "ratings/a.csv": "userId,movieId,rating\n1,1,4",
        },
    )
    store = Store(spark, tmp_path / "store")
    with pytest.raises(InputValidationError) as exc_info:
        load_files(store, files, strict=True)
    assert collect_sorted_rows(exc_info.value.findings) == [
        ("movies/a.csv", 2, 1, 2, "no_title", False),
        ("ratings/a.csv", 1, 0, None, None, False),
    ]
    assert not (tmp_path / "store").exists()

    load_files(store, files, run_id="run")
    assert collect_sorted_rows(store["rejected_lines"]) == [
        ("run", "movies/a.csv", 2, "no_title", "2,")
    ]
    assert collect_sorted_rows(store["ratings"]) == [(1, 1, 4.0, None)]
