from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from reelmart.functions import answers, genres, measures, numbers, titles
from tests.building import failed, build_success_response


@pytest.fixture
def check(table):
    """Assert that a column function maps each input string in `expected` to its expected value."""

    def assert_column_values(column_fn, expected):
        input_df = table("text string", *[(text,) for text in expected])
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return assert_column_values


def test_raw_titles_split_only_on_trailing_year(check):
    unchanged = [
        "Gamma",
        " Gamma ",
        "Delta (1999) ",
        "Eps(1999)",
        "Zeta (2006-2007)",
        "(1999)",
        "Eta (١٩٩٩)",
        "",
    ]
    check(
        lambda text: struct(
            titles.strip_title_year(text), titles.extract_title_year(text)
        ),
        {
            "Alpha (1995)": ("Alpha", 1995),
            "Beta, The (Le Beta) (2001)": ("Beta, The (Le Beta)", 2001),
            "Theta (1990) (1991)": ("Theta (1990)", 1991),
            " (1990) (1991)": ("(1990)", 1991),
            "  Eta\t  (1980)": ("Eta", 1980),
            "\u3000Iota\u00a0(1970)": ("Iota", 1970),
            " (1999)": ("", 1999),
            "Kappa (0000)": ("Kappa", 0),
            None: (None, None),
            **{text: (text, None) for text in unchanged},
        },
    )


def test_lookup_keys_preserve_case_and_encode_missing_year_as_none(check):
    check(
        lambda text: titles.lookup_key(
            titles.strip_title_year(text), titles.extract_title_year(text)
        ),
        {"Été (0987)": "Été||987", "A (0000)": "A||0", "a ": "a ||None", None: None},
    )


def test_lookup_keys_split_at_the_last_separator(check):
    check(
        lambda key: struct(titles.extract_key_title(key), titles.extract_key_year(key)),
        {
            "A||B||1999": ("A||B", 1999),
            "A|||None": ("A|", None),
            "||0": ("", 0),
            **dict.fromkeys(["A", "A||", "A||soon", "A||99999999999"], (None, None)),
        },
    )


def test_search_words_keep_punctuation(check):
    check(
        titles.search_words,
        {"The  Öl,\u00a0the": ["the", "öl,"], " \t": [], None: None},
    )


def test_trigrams_ignore_case_punctuation_and_word_order(check):
    trigrams = [" a ", " öl", "öl "]
    check(
        titles.trigrams,
        {"Öl, A": trigrams, "a öl a": trigrams, "𐐀": [" 𐐨 "], "?!": [], None: None},
    )


def test_split_genres_preserves_whitespace_and_case(check):
    check(
        genres.split_genres,
        {
            "Drama||Drama": ["Drama", "Drama"],
            "Drama| drama": ["Drama", " drama"],
            "(no genres listed)|War": ["War"],
            "": [],
            None: None,
        },
    )


def test_parses_runtime_minutes(check):
    invalid = [
        "1,440 min",
        "90min",
        "90.5 min",
        "90",
        "90 MIN",
        "2147483648 min",
        "٩٠ min",
        "N/A",
        "",
        None,
    ]
    valid = {
        "81 min": 81,
        "0 min": 0,
        " 90\u00a0minutes": 90,
        "1 h 30 min": 1,
        "-5 min": -5,
        "+07 min": 7,
    }
    check(answers.runtime_minutes, valid | dict.fromkeys(invalid))


def test_parses_release_dates(check):
    check(
        answers.release_date,
        {
            **dict.fromkeys(
                ["22 Nov 1995", "1995-11-22", "22  NOV\t1995"], date(1995, 11, 22)
            ),
            **dict.fromkeys(
                ["5 Jan 2001", "05 jan 2001", "2001-1-5"], date(2001, 1, 5)
            ),
            "29 Feb 2000": date(2000, 2, 29),
            **dict.fromkeys(
                [
                    "29 Feb 1900",
                    "2001-13-01",
                    "0 Jan 2001",
                    "5 Jxn 2001",
                    "0000-01-01",
                    "5 Jan 0000",
                ]
            ),
            **dict.fromkeys(
                [
                    "22 November 1995",
                    "Nov 1995",
                    "1995",
                    "5 Jan 01",
                    " 1995-11-22",
                    "5 Jan 2001\n",
                ]
            ),
            **dict.fromkeys(["N/A", "", None]),
        },
    )


def test_only_exact_placeholders_become_null(check):
    check(
        answers.null_if_missing,
        {"": None, "N/A": None, "n/a": "n/a", " N/A": " N/A", " ": " "},
    )


def test_parses_dollar_amounts(check):
    invalid = ["€5", "$1.5", "$", "$" + "9" * 13, None]
    check(answers.dollars, {"$1,250,000": 1_250_000, "$0": 0} | dict.fromkeys(invalid))


def test_parse_response_requires_a_single_valid_json_object(check):
    # Synthetic malformed responses.
    malformed = [
        "",
        "{} x",
        "{},{}",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        None,
    ]
    non_objects = ["null", "5", "[]", "[{}]"]
    valid = ["{}", ' {"Search": 5, "Error": {"a": []}}\n']
    expected = dict.fromkeys(malformed + non_objects, False) | dict.fromkeys(
        valid, True
    )
    check(lambda body: answers.parse_response(body).isNotNull(), expected)


def test_classifies_response_status_and_backfill_halt(check):
    def classify(body):
        response = answers.parse_response(body)
        return struct(
            answers.response_status(response), answers.halts_backfill(response)
        )

    check(
        classify,
        {
            build_success_response("tt1"): ("ok", False),
            failed("rate-limited: SKIPPED"): ("skipped", False),
            failed("No API key set"): ("skipped", False),
            failed("Invalid API key; limit"): ("bad_key", True),
            failed("Request limit reached!"): ("rate_limited", True),
            failed("Burst limit hit"): ("rate_limited", False),
            failed("Title Not Found."): ("not_found", False),
            **dict.fromkeys(
                [failed("HTTP 502"), '{"Response": "true"}', "{}", "<html>", None],
                ("error", False),
            ),
        },
    )


def test_parses_integer_and_decimal_fields(check):
    integers = {"-7": -7, "+07": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), "1.0", "1L", ""]
    check(numbers.as_integer, integers | dict.fromkeys(invalid))
    decimals = {".5": 0.5, "-1": -1.0, "4.": 4.0}
    invalid = ["NaN", "Infinity", "4d", "3,5", "."]
    check(numbers.as_decimal_number, decimals | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        (323.0, 80, 4.038),
        (-323.0, 80, -4.038),
        (0.1 + 0.7 + 0.1, 8, 0.113),
        (3.5005e12 - 1, 10**12, 3.5),
        (1e300, 1, 1e300),
        (0.0, 0, None),
        (None, 0, None),
    ],
)
def test_mean_rounds_half_away_from_zero(table, total, count, expected):
    totals = table("rating_sum double, num_ratings bigint", (total, count))
    assert totals.select(measures.rounded_mean()).first()[0] == expected
