"""Definitions of averages, years and calendar periods shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    trunc,
    try_divide,
    year,
)

SECONDS_PER_DAY = 86_400
# Valid timestamps are epoch seconds through the end of 2099. This excludes zeros and millisecond timestamps.
MIN_VALID_TS = 1
MAX_VALID_TS = 4_102_444_799

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2

# SQL predicate for movies that still need a metadata lookup. Nulls in other columns do not trigger one.
MISSING_METADATA_CONDITION = "director IS NULL OR imdb_id IS NULL"


def rounded_mean(
    sum_column: str = "rating_sum", count_column: str = "num_ratings"
) -> Column:
    """Return `sum_column / count_column` to three decimals, rounding half away from zero; null for a count of 0.

    Uses decimal division so that floating-point error cannot affect how exact halves are rounded.
    Sums that overflow the decimal type fall back to double division.
    """
    exact_mean = F.round(
        try_divide(col(sum_column).try_cast("decimal(24, 8)"), count_column), 3
    ).cast("double")
    return coalesce(exact_mean, F.round(try_divide(sum_column, count_column), 3))


def release_year() -> Column:
    """Return a movie's title year, falling back to the year of its release date."""
    return coalesce("title_year", year("released"))


def has_rating() -> Column:
    """Return whether an input row's rating is neither null nor NaN. The result is never null."""
    return expr("rating IS NOT NULL AND NOT isnan(rating)")


def is_rating_in_range() -> Column:
    """Return whether a rating is within the valid range. This is not validated at load time."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def clip_rating(value: Column) -> Column:
    """Clip a value to the valid rating range."""
    return greatest(lit(MIN_RATING), least(lit(MAX_RATING), value))


def has_valid_timestamp() -> Column:
    """Return whether `rating_ts` is within the valid range of epoch seconds."""
    return col("rating_ts").between(MIN_VALID_TS, MAX_VALID_TS)


def rating_day() -> Column:
    """Return the UTC date of a valid rating timestamp, regardless of the session time zone."""
    return expr(f"date_from_unix_date(CAST(rating_ts DIV {SECONDS_PER_DAY} AS int))")


def rating_month() -> Column:
    """Truncate a valid rating timestamp to the first day of its UTC month."""
    return trunc(rating_day(), "month")
