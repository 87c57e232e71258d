"""A small dataset sampled from small pools of edge-case values, so that key collisions and edge cases are frequent.

All titles, names, responses and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from reelmart.schemas import INPUT_TABLES, STORE_TABLES
from tests.building import build_arrow_table

TITLES = [
    "Otter",
    "otter",
    "ÖTTER Bay",
    "ötter bay",
    "Bay Otter",
    "The  Otter",
    "Otter, The",
    "the",
    "A||B",
    "Bar|",
    'Say "Moth"',
    "ろぬむ 🎬",
    "Moth (1990)",
    "",
    " ",
    "NA",
]
YEAR_SUFFIXES = [
    "",
    " (1999)",
    " (2000)",
    "\t(2000)",
    "\u00a0(1999)",
    " (0000)",
    " (0007)",
    " (1999) ",
    "(1999)",
]
YEARS = [None, 0, 7, 1999, 1999, 2000]
GENRE_LISTS = [
    None,
    "",
    "Drama",
    "Drama|Drama",
    "drama| Drama||Noir",
    "(no genres listed)",
    "Zen|Écho|Comedy",
    "|Aria",
]
IMDB_IDS = [f"tt{number}" for number in range(40)]
MOVIE_IDS = [-(2**63), -3, 0, *range(1, 40), 2**63 - 1]
USER_IDS = [-(2**63), *range(70), 2**63 - 1]
RATINGS = [0.5, 1.0, 2.5, 3.0, 3.25, 4.0, 4.5, 5.0, 5.0, 0.0, -1.0, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    0,
    -5,
    1,
    4_102_444_799,
    4_102_444_800,
    1_640_995_200_000,
    1_640_995_200_007,
    2**63 - 1,
]
DETAILS = {
    "Director": [
        None,
        "",
        "N/A",
        "Ada Vell",
        "ada vell",
        "Ada Vell, Bo Rask",
        " Bo Rask",
    ],
    "Plot": [
        None,
        "",
        "N/A",
        'A "quiet" {heist}, [then] \\ more,',
        "Ünï 🎬\nsecond line",
        "long " * 3000,
    ],
    "BoxOffice": [None, "N/A", "$1,250,000", "$7", "€5", "$9999999999999", "$1.5"],
    "Released": [
        None,
        "N/A",
        "07 Mar 1987",
        "7  mar\t1987",
        "31 Feb 2001",
        "1995-1-2",
        "0001-01-01",
        " 1995-01-02",
    ],
    "Runtime": [
        None,
        "N/A",
        "94 min",
        "0 min",
        "-3 min",
        " +5 minutes",
        "1 h 30 min",
        "90min",
        "9999999999 min",
    ],
}
ERRORS = [
    "Title Not Found.",
    "Request limit hit",
    "Burst limit",
    "Invalid API key",
    "limited: skipped",
    "HTTP 502",
]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "null",
    "[]",
    '[{"Response": "True"}]',
    "<html>",
    '{"Response": "True", "Pl',
    "{} x",
]
SEARCH_RESULT_LISTS = [[], [{}], [{"imdbID": ""}], *[[{"imdbID": "tt1"}, {}]] * 4]


def _generate_response_payload(rng: random.Random) -> dict:
    fields = {name: rng.choice(values) for name, values in DETAILS.items()}
    fields["imdbID"] = rng.choice([None, "", "N/A", *IMDB_IDS[:12]])
    fields["Response"] = rng.choice(
        ["True", "True", "True", "True", "False", "false", None]
    )
    if fields["Response"] != "True":
        fields["Error"] = rng.choice(ERRORS)
    return {name: value for name, value in fields.items() if value is not None} | {
        "More": [{"Plot": "nested"}]
    }


def _generate_response_body(rng: random.Random) -> str | None:
    return (
        rng.choice(MALFORMED_BODIES)
        if rng.random() < 0.2
        else json.dumps(_generate_response_payload(rng))
    )


def _key(rng: random.Random) -> str:
    return f"{rng.choice(TITLES)}||{rng.choice(YEARS)}"


def _generate_rating(rng: random.Random) -> tuple:
    movie_id = rng.choice(MOVIE_IDS[:7] if rng.random() < 0.7 else [*MOVIE_IDS, 404])
    typical_ts = (
        1_640_995_200
        + rng.randint(-3, 3) * 86_400 * 170
        + rng.randint(0, 4) * rng.choice([1800, 1801])
    )
    rating_ts = rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.2 else typical_ts
    return rng.choice(USER_IDS), movie_id, rng.choice(RATINGS), rating_ts


def _inject_nulls(rng: random.Random, row: tuple, null_rate: float = 0.05) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in row)


def _add_positions(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    positions = [-(2**62), 2**62, *rng.sample(range(-50, 100_000), len(rows) - 2)]
    return [(position, *row) for position, row in zip(positions, rows)]


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _generate_csv_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_movie_fields() -> list[str]:
        movie_id = rng.choice(
            [*map(str, MOVIE_IDS), "", "+7", "1.0", "9" * 20, "movieId"]
        )
        return [
            movie_id,
            _quote_csv_field(rng.choice(TITLES) + rng.choice(YEAR_SUFFIXES)),
            rng.choice(GENRE_LISTS) or "",
        ]

    def generate_rating_line() -> str:
        fields = [
            "" if value is None else str(value)
            for value in _inject_nulls(rng, _generate_rating(rng))
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(4)] = rng.choice(
                ["NaN", "x", '"3,5"', '"4"', "Infinity", "4d", ".5", "9" * 20]
            )
        return ",".join(fields[: rng.choice([2, 4, 4, 4, 4])]) + rng.choice(
            [""] * 12 + [",", ",x"]
        )

    def generate_cache_lines(**json_options: object) -> list[str]:
        responses = {
            _key(rng): rng.choice([None, {}, *[_generate_response_payload(rng)] * 8])
            for _ in range(20)
        }
        return json.dumps(responses, **json_options).split("\n")

    return {
        "movies/a b+100%.csv": [
            "",
            "\ufeffmovieId,title,genres",
            *[",".join(generate_movie_fields()) for _ in range(50)],
            " ",
        ],
        "movies/_hidden.csv": [
            '\ufeff"genres",title,movieId',
            *[",".join(generate_movie_fields()[::-1]) for _ in range(20)],
        ],
        "movies/deep/é=1.csv": ["movieId,title", "1,Otter", "2,Otter,", "3", '4,""'],
        "movies/wrong.csv": ["id,title", "1,Otter"],
        "movies/header.csv": ["movieId,title"],
        "movies/blank.csv": ["", ""],
        "ratings/[1].csv": [
            "userId,movieId,rating,timestamp",
            *[generate_rating_line() for _ in range(300)],
        ],
        "ratings/2.csv": [
            "rating,movieId,userId",
            "4,1,1",
            "4,1,1",
            "rating,movieId,userId",
        ],
        "cache/indented.json": generate_cache_lines(indent=2),
        "cache/flush.json": generate_cache_lines(indent=0, ensure_ascii=False),
        "cache/one-line.json": generate_cache_lines(),
        "cache/empty.json": ["{", "}"],
        "cache/z-cut-off.json": generate_cache_lines(indent=2)[:-3],
        "cache/z-list.json": ["[", *generate_cache_lines(indent=2), ",", "{}", "]"],
        "cache/z-twice.json": [
            *generate_cache_lines(indent=2),
            *generate_cache_lines(indent=2),
        ],
        "cache/z-notes.txt": ["no JSON,", "at all"],
        "other/readme.txt": ["ignored"],
    }


def _generate_stored_movies(rng: random.Random) -> list[tuple]:
    movie_ids = [*MOVIE_IDS[:6], *rng.sample(MOVIE_IDS[6:], 24)]
    movies = []
    for movie_id, imdb_id in zip(movie_ids, rng.sample(["", "N/A", *IMDB_IDS[6:]], 30)):
        text_fields = [
            rng.choice(DETAILS[name]) for name in ("Director", "Plot", "BoxOffice")
        ]
        release_date = date(rng.choice([1987, 2004]), 3, 7)
        created_at = datetime(rng.choice([2019, 2022]), 3, 10, 2)
        nullable_fields = _inject_nulls(
            rng, (imdb_id, *text_fields, release_date, 94, created_at), 0.3
        )
        movies.append(
            (movie_id, rng.choice(TITLES), rng.choice(YEARS), *nullable_fields)
        )
    return movies


def _record(rng: random.Random, imdb_id: str) -> tuple:
    title_and_year = _inject_nulls(
        rng, (rng.choice(TITLES) + rng.choice(["", "", " II"]), rng.choice(YEARS)), 0.1
    )
    search_fields = _inject_nulls(
        rng, (rng.choice(["movie", "movie", "series"]), rng.randint(1, 3)), 0.2
    )
    return (
        imdb_id,
        *title_and_year,
        *search_fields,
        *(rng.choice(values) for values in DETAILS.values()),
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    responses = []
    for _ in range(120):
        run_id, key = rng.randint(-2, 5), _key(rng)
        search_body = json.dumps(
            {"Response": "True", "Search": rng.choice(SEARCH_RESULT_LISTS)}
        )
        for kind, body in {
            "title": _generate_response_body(rng),
            "search": search_body,
            "detail": _generate_response_body(rng),
        }.items():
            if rng.random() < 0.8:
                called_at = datetime(2024, 3, 10) + timedelta(minutes=len(responses))
                responses.append(
                    (len(responses), run_id, called_at, key, kind, None, body)
                )
    return responses


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = [_generate_rating(rng) for _ in range(2000)]
    raw_ratings = [_inject_nulls(rng, _generate_rating(rng)) for _ in range(1200)] + [
        (1, 1, float("nan"), 5),
        (1, 1, 2.0, 5),
    ] * 2
    titles = [rng.choice(TITLES) + rng.choice(YEAR_SUFFIXES) for _ in range(90)]
    raw_movies = [
        _inject_nulls(rng, (rng.choice(MOVIE_IDS), title, rng.choice(GENRE_LISTS)))
        for title in titles
    ]
    cache = {
        key: _generate_response_body(rng)
        for key in [*(_key(rng) for _ in range(35)), "no key", "A||x"]
    }
    return {
        "movies": _generate_stored_movies(rng),
        "genres": [
            (-1, "Drama"),
            (4, " Drama"),
            (9, "Comedy"),
            (12, "Écho"),
            (13, "Unused"),
        ],
        "movie_genres": list(
            {
                (rng.choice([*MOVIE_IDS, 404]), rng.choice([-1, 4, 9, 12, 77]))
                for _ in range(70)
            }
        ),
        "ratings": ratings + ratings[:40],
        "lookup_cache": list(cache.items()),
        "movies_raw": _add_positions(rng, raw_movies),
        "ratings_raw": _add_positions(rng, raw_ratings),
        "file_lines": [
            (name, 3 * i, line)
            for name, lines in _generate_csv_files(rng).items()
            for i, line in enumerate(lines)
        ],
        "delete_requests": [
            (1, 2, None),
            (1, 2, None),
            (2, 2, 4),
            (3, 404, 77),
            (4, None, None),
            (5, -3, -1),
        ],
        "provider_catalog": [_record(rng, imdb_id) for imdb_id in IMDB_IDS],
        "provider_responses": _generate_responses(rng),
    }


def write_dataset(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet in random row order; tables missing from `tables` are written empty."""
    for name, schema in (STORE_TABLES | INPUT_TABLES).items():
        rows = tables.get(name, [])
        pq.write_table(
            build_arrow_table(schema, random.Random(0).sample(rows, len(rows))),
            folder / f"{name}.parquet",
        )
    return str(folder)
