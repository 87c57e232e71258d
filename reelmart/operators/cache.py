"""Lookup cache that stores one provider response (`payload`) per `lookup_key`, including failures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from reelmart.functions.answers import (
    RESOLVED_STATUSES,
    response_status,
    parse_response,
    metadata_columns,
)
from reelmart.operators.joins import prefilter_by_keys, skew_join


def parse_metadata(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Replace the JSON column `payload_col` with the six typed metadata columns."""
    parsed = df.withColumn(payload_col, parse_response(col(payload_col)))
    return parsed.select("*", *metadata_columns(col(payload_col))).drop(payload_col)


def with_status(df: DataFrame, col_name: str = "status") -> DataFrame:
    """Add the response status parsed from each row's `payload`."""
    return df.withColumn(col_name, parse_response(col("payload"))).withColumn(
        col_name, response_status(col(col_name))
    )


def transient_failures(cache: DataFrame) -> DataFrame:
    """Return the retryable cache entries with their `status`."""
    return with_status(cache).filter(~col("status").isin(*RESOLVED_STATUSES))


def cached_keys(
    cache: DataFrame, lookups: DataFrame, *, retry_failed: bool = False
) -> DataFrame:
    """Return a superset of the `lookups` keys that are cache hits. `retry_failed` excludes transient failures."""
    entries = prefilter_by_keys(cache, lookups, "lookup_key")
    if retry_failed:
        entries = with_status(entries).filter(col("status").isin(*RESOLVED_STATUSES))
    return entries.select("lookup_key")


def with_metadata(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Left-join cached metadata on `lookup_key`. Each response is parsed once, even if many rows share it."""
    return skew_join(
        df,
        parse_metadata(prefilter_by_keys(cache, df, "lookup_key")),
        "lookup_key",
        "left",
    )


def probe(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct movie count, `cached` flag and response `status` for each lookup key in `listings`."""
    key_counts = listings.groupBy("lookup_key").agg(
        count_distinct("movie_id").alias("num_movies")
    )
    statuses = with_status(prefilter_by_keys(cache, listings, "lookup_key"))
    return key_counts.join(statuses, "lookup_key", "left").selectExpr(
        "lookup_key", "num_movies", "status IS NOT NULL AS cached", "status"
    )
