"""Tests for reading input files. All malformed lines and files are synthetic test data."""

import csv
import io
import json
import random

import pytest

from reelmart.sources.cache_files import read_cache_files
from reelmart.sources.csv_files import read_movie_files, read_rating_files
from reelmart.sources.text_files import TextFiles, extract_archive, list_files
from tests.building import collect_sorted_rows, write_files


def test_each_movie_file_is_parsed_using_its_own_header(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "movies/a.csv": '\ufeffmovieId,title,genres\r\n1,"Moth, ""The""",War\r\n\r\n2, NA ,\r\n3\r\n4,X,Y,\r\nx,Y',
            "movies/b.csv": "note,title,movieId\nignored,null,5\nnote,title,movieId\n",
            "movies/c.csv": "id,title\n6,Z\n",
            "movies/d.csv": "movieId,title\n",
        },
    )
    movies = read_movie_files(spark, str(tmp_path / "movies"))
    assert movies.orderBy("src_pos").drop("src_pos").collect() == [
        ("movies/a.csv", 1, 1, 'Moth, "The"', "War", None, None),
        ("movies/a.csv", 2, 2, " NA ", None, None, None),
        ("movies/a.csv", 3, None, None, None, "no_title", "3"),
        ("movies/a.csv", 4, None, None, None, "extra_cells", "4,X,Y,"),
        ("movies/a.csv", 5, None, None, None, "bad_id", "x,Y"),
        ("movies/b.csv", 1, 5, "null", None, None, None),
        ("movies/b.csv", 2, None, None, None, "bad_id", "note,title,movieId"),
        ("movies/c.csv", 1, None, None, None, "missing_column", "6,Z"),
    ]


def test_reads_single_rating_file_and_flags_invalid_rows(spark, tmp_path):
    lines = [
        "userId,movieId,rating,timestamp",
        "1,2,-1,0",
        "1,2,NaN",
        ",2,x,x",
        '1,2,"3,5",x',
        "1,2,4,soon",
    ]
    write_files(tmp_path, {"ratings.csv": "\n".join(lines)})
    ratings = read_rating_files(spark, str(tmp_path / "ratings.csv"))
    assert collect_sorted_rows(
        ratings, "file_name", "row_no", "user_id", "rating", "rating_ts", "problem"
    ) == [
        ("ratings.csv", 1, 1, -1.0, 0, None),
        ("ratings.csv", 2, 1, None, None, None),
        ("ratings.csv", 3, None, None, None, "bad_id"),
        ("ratings.csv", 4, None, None, None, "bad_rating"),
        ("ratings.csv", 5, None, None, None, "bad_time"),
    ]


def test_missing_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_movie_files(spark, str(tmp_path / "movies"))


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, as_if_large):
    lengths = {"in/a.txt": 700, "in/b.txt": 1, "in/c.txt": 3000}
    write_files(
        tmp_path,
        {
            name: "\n\n".join(map(str, range(length)))
            for name, length in lengths.items()
        },
    )
    lines = TextFiles(spark, str(tmp_path / "in")).lines()
    expected = [
        (name, number, str(number))
        for name, length in lengths.items()
        for number in range(length)
    ]
    assert collect_sorted_rows(lines, "src_pos", "file_name", "line_no", "line") == [
        (i, *row) for i, row in enumerate(expected)
    ]
    assert lines.select("_chunk").distinct().count() > len(lengths)


def test_extracted_archive_lines_round_trip(spark, table, tmp_path, as_if_large):
    names = ["in/a b+c%20.csv", "in/_x/[é]=1:*.csv", "in/file=y"]
    lines = [
        (name, number, f' "{number}"\t\\ ') for name in names for number in range(40)
    ]
    extract_archive(
        table("file_lines", *reversed(lines), ("other/z", 0, "z")),
        str(tmp_path / "out"),
        ["in", "none"],
    )
    extracted_dir = str(tmp_path / "out" / "in")
    assert collect_sorted_rows(
        TextFiles(spark, extracted_dir).lines(), "file_name", "line_no", "line"
    ) == sorted(lines)
    assert collect_sorted_rows(list_files(spark, extracted_dir)) == sorted(
        (name,) for name in names
    )
    assert [path.name for path in (tmp_path / "out").iterdir() if path.is_dir()] == [
        "in"
    ]


def test_cache_file_parsing_matches_stdlib_json(spark, tmp_path, as_if_large):
    responses = {
        f'K{number} "é" {{,\\||None': {"Plot": "]},", "List": [{"a": [1, 2]}, {}]}
        for number in range(150)
    }
    responses |= {
        "null": None,
        "text": 'a "b"',
        "number": 5,
        "list": [1, 2],
        "empty": {},
    }
    responses |= {
        "digits": "123",
        "bracketed": "[gateway timeout]",
        "quoted": '{"Response": "True"}',
        "blank": "",
    }
    newline_separators = {"separators": ("\n,", ":\n")}
    json_formats = [
        {"indent": 2},
        {"indent": "\t", "ensure_ascii": False},
        {"indent": 0},
        {},
        newline_separators,
    ]
    for number, json_options in enumerate(json_formats):
        file_entries = {
            f"{number}{key}": response for key, response in responses.items()
        }
        write_files(
            tmp_path,
            {
                f"cache/{number}.json": json.dumps(file_entries, **json_options)
                + "\n \n"
            },
        )
    files = read_cache_files(spark, str(tmp_path / "cache"))
    decoded = {
        key: payload and json.loads(payload)
        for key, payload in collect_sorted_rows(files.answers, "lookup_key", "payload")
    }
    assert decoded == {
        f"{number}{key}": response
        for number in range(len(json_formats))
        for key, response in responses.items()
    }
    assert files.undecodable.count() == 0


def test_cache_deduplication_keeps_last_entry_from_last_valid_file(spark, tmp_path):
    malformed_files = {
        "cache/blank.json": "\n\n",
        "cache/comma.json": '{\n"k": {"v": 0},\n}',
        "cache/cut.json": '{\n"k": {"v": 0},\n"j": {',
        "cache/gap.json": '{\n"k": {"v": 0},\n,\n"j": {}\n}',
        "cache/list.json": '[\n{"k": {"v": 0}},\n{}\n]',
        "cache/tail.json": '{\n"k": {"v": 0},\n"j": {}\n} more',
        "cache/text.json": "hello",
        "cache/value.json": '{\n"k": {"v": 0},\n"j": {"v": oops},\n"i": {}\n}',
    }
    valid_files = {
        "cache/a.json": '{\n"k": {"v": 1},\n"K": {"v": 2},\n"K": {"v": 3}\n}',
        "cache/b.json": '{"k": {"v": 4}, "\\u006b": {"v": 5}}',
        "cache/z.json": "{}",
    }
    write_files(tmp_path, malformed_files | valid_files)
    files = read_cache_files(spark, str(tmp_path / "cache"))
    assert collect_sorted_rows(files.answers) == [
        ("K", "cache/a.json", '{"v":3}'),
        ("k", "cache/b.json", '{"v":5}'),
    ]
    assert collect_sorted_rows(files.undecodable) == [
        (name,) for name in malformed_files
    ]


def test_missing_cache_is_read_as_empty(spark, tmp_path):
    assert read_cache_files(spark, str(tmp_path / "cache")).answers.count() == 0


def test_multiline_fields_across_input_splits_match_stdlib_csv(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    fields = [
        "plain",
        '5" disk',
        '"a,b"',
        '"a\n\nb"',
        '"\n"',
        '"""\n"",x"',
        '"1,x\r\n2,y"',
        '"' + "long\n" * 1500 + '"',
    ]
    movie_files = {
        f"movies/{name}.csv": "movieId,title,genres\n"
        + "".join(
            f"{n},{rng.choice(fields)},{rng.choice(fields[:-1])}{line_ending}"
            for n in range(40)
        )
        for name, line_ending in [("a", "\n"), ("b", "\r\n\r\n")]
    }
    write_files(
        tmp_path,
        movie_files | {"ratings.csv": 'note,userId,movieId,rating\n"a\nb",1,2,3\n'},
    )
    expected = [
        row
        for text in movie_files.values()
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
        if row
    ]
    movies = read_movie_files(spark, str(tmp_path / "movies"), multiline=True)
    rows = collect_sorted_rows(movies, "src_pos", "movie_id", "title", "genres")
    assert [[str(value) for value in row[1:]] for row in rows] == expected
    for multiline, expected_errors in [
        (True, [(None,)]),
        (False, [(None,), ("bad_id",)]),
    ]:
        ratings = read_rating_files(
            spark, str(tmp_path / "ratings.csv"), multiline=multiline
        )
        assert collect_sorted_rows(ratings, "problem") == expected_errors
