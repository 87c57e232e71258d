import json

import pytest

from reelmart.cli import API_KEY_VARIABLE, main
from tests.building import write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command on the test store, replacing `{}` with `tmp_path`; return its exit code and output."""

    def run_command(name, *args):
        exit_code = main(
            [name, str(tmp_path / "store"), *(arg.format(tmp_path) for arg in args)]
        )
        output = capsys.readouterr()
        return exit_code, " ".join((output.out + output.err).replace("|", " ").split())

    return run_command


def test_commands_run_end_to_end(run, table, database, tmp_path):
    write_files(
        tmp_path,
        {
            "movies.csv": "movieId,title,genres\n1,Cached (1990),War\n2,Later (1991),War\n",
            "ratings.csv": "userId,movieId,rating,timestamp\n1,1,4,5\n1,2,3,5\n",
            "cache.json": json.dumps(
                {"Cached||1990": {"imdbID": "tt1", "Director": "Vell"}}, indent=2
            ),
        },
    )
    table("provider_catalog", ("tt2", "Later", 1991, "movie", 1, "Vell")).write.parquet(
        str(tmp_path / "catalog")
    )
    file_args = [
        "--movies",
        "{}/movies.csv",
        "--ratings",
        "{}/ratings.csv",
        "--cache",
        "{}/cache.json",
    ]
    steps = [
        (["load", *file_args, "--strict", "--offline"], "ratings_inserted 2"),
        (["backfill", "--catalog", "{}/catalog", "--retry-failed"], "enriched 1"),
        (["report", "--out", "{}/reports"], "1 Vell 2"),
        (["sql", "SELECT sum(rating) FROM ratings"], "7.0"),
        (
            ["sql", "SELECT id FROM range(1000) ORDER BY id"],
            "id " + " ".join(map(str, range(1000))),
        ),
        (["check"], ""),
        (["purge"], ""),
        (["compact", "ratings"], "store/ratings/"),
        (["export", "--url", database.url], ""),
    ]
    for args, expected in steps:
        exit_code, output = run(*args)
        assert exit_code == 0
        assert expected in output
    assert run("report", "--out", "{}/reports") == (
        2,
        f"reelmart: {tmp_path}/reports is not empty",
    )
    assert run("sql", "SELECT nothing FROM movies")[0] == 2


def test_backfill_reports_missing_store_or_api_key(run, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    cases = [
        (["--offline"], "no store"),
        (["--provider-url", "https://provider.invalid"], API_KEY_VARIABLE),
    ]
    for args, expected_error in cases:
        exit_code, output = run("backfill", *args)
        assert exit_code == 2
        assert expected_error in output


def test_strict_load_reports_every_invalid_file(run, tmp_path):
    names = [f"movies/{number:03}.csv" for number in range(210)]
    write_files(
        tmp_path,
        dict.fromkeys(names, "movieId,title\nx,A\n")
        | {"ratings.csv": "userId,movieId,rating\n"},
    )
    exit_code, output = run(
        "load",
        "--movies",
        "{}/movies",
        "--ratings",
        "{}/ratings.csv",
        "--strict",
        "--offline",
    )
    assert exit_code == 1
    assert all(name in output for name in names)
