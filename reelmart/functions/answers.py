"""Parse, classify and clean the metadata provider's JSON responses."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    when,
)

from reelmart.functions.numbers import extract_integer

# Top-level response fields to parse, using the provider's field names.
RESPONSE_FIELDS = (
    "Response",
    "Error",
    "imdbID",
    "Director",
    "Plot",
    "BoxOffice",
    "Released",
    "Runtime",
    "Search",
)
# The provider's sentinel values for success, failure and missing data.
SUCCESS = "True"
FAILURE = "False"
NOT_AVAILABLE = "N/A"

# Maps substrings of the lowercased error message to statuses. The first match takes precedence,
# because the message for a skipped key may also mention a limit.
STATUS_PHRASES = (
    ("skipped", "skipped"),
    ("no api key", "skipped"),
    ("invalid api key", "bad_key"),
    ("limit", "rate_limited"),
    ("not found", "not_found"),
)
# Statuses that stop API calls during a load, and the more specific phrases that stop them during a backfill.
FATAL_STATUSES = ("bad_key", "rate_limited")
BACKFILL_FATAL_PHRASES = ("request limit", "limit reached", "invalid api key")
# Terminal statuses that a retry would not change.
RESOLVED_STATUSES = ("ok", "not_found")

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_TEXT_DATE_PATTERN = r"(?U)^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})\z"
_NUMERIC_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_LEADING_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse `text` as a struct or map, returning null unless it is exactly one complete JSON object.

    Plain `from_json` returns a row of nulls for malformed input and ignores anything after the first value.
    To detect both, the text is wrapped as the first item of a two-element array, which must parse in full.
    """
    pair = from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return get(transform(array(pair), _extract_single_object), 0)


def _extract_single_object(pair: Column) -> Column:
    return when((array_size(pair) == 2) & get(pair, 1).isNull(), get(pair, 0))


def parse_response(body: Column) -> Column:
    """Parse a response body into a struct of `RESPONSE_FIELDS` strings; null if it is not a JSON object."""
    return parse_json_object(
        body, f"struct<{', '.join(f'{field}: string' for field in RESPONSE_FIELDS)}>"
    )


def search_hits(response: Column) -> Column:
    """Return the hits of a search response as JSON strings; null if it has no results array."""
    return from_json(response["Search"], "array<string>")


def response_status(response: Column) -> Column:
    """Classify a response as `ok`, a status from `STATUS_PHRASES`, or `error` for anything else."""
    error = lower(response["Error"])
    status = when(response["Response"] == SUCCESS, "ok")
    for phrase, error_status in STATUS_PHRASES:
        status = status.when(error.contains(phrase), error_status)
    return status.otherwise("error")


def halts_backfill(response: Column) -> Column:
    """Return whether the response should stop a backfill's API calls; never null."""
    return coalesce(
        lower(response["Error"]).rlike("|".join(BACKFILL_FATAL_PHRASES)), lit(False)
    )


def failure_payload(error: str) -> str:
    """Build the JSON payload for an error response."""
    return json.dumps({"Response": FAILURE, "Error": error}, separators=(",", ":"))


def null_if_missing(text: Column) -> Column:
    """Replace the provider's missing-value sentinels (empty string and `N/A`) with null."""
    return when(~text.isin("", NOT_AVAILABLE), text)


def release_date(text: Column) -> Column:
    """Parse a date formatted as `7 Mar 1987` or `1987-3-7`; null for other formats and invalid dates."""
    day, month, year = (
        regexp_extract(text, _TEXT_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = array_position(lit(_MONTHS), lower(month))
    numeric_date = when(text.rlike(_NUMERIC_DATE_PATTERN), text).when(
        text.rlike(_TEXT_DATE_PATTERN), concat_ws("-", year, month_number, day)
    )
    # Reject year zero, which Spark accepts even though it is not a valid calendar year.
    return regexp_replace(numeric_date, "^0000.*", "").try_cast("date")


def runtime_minutes(text: Column) -> Column:
    """Extract the leading integer from a runtime such as `94 min`; null if the text does not contain `min`."""
    return when(text.contains("min"), extract_integer(text, _LEADING_INTEGER_PATTERN))


def dollars(box_office: Column) -> Column:
    """Parse a box office amount such as `$1,250,000`; null for other currencies and formats."""
    return extract_integer(
        replace(box_office, lit(",")), r"^\$([0-9]{1,12})\z", "bigint"
    )


def metadata_columns(response: Column) -> list[Column]:
    """Extract the six typed metadata columns from a parsed response; all null if it failed or is missing."""
    is_usable = ~response["Response"].eqNullSafe(FAILURE)
    columns = {
        "imdb_id": response["imdbID"],
        "director": null_if_missing(response["Director"]),
        "plot": null_if_missing(response["Plot"]),
        "box_office": null_if_missing(response["BoxOffice"]),
        "released": release_date(response["Released"]),
        "runtime_minutes": runtime_minutes(response["Runtime"]),
    }
    return [when(is_usable, column).alias(name) for name, column in columns.items()]
