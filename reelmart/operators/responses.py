"""Parse the raw provider response log, derive metadata and cache entries from it, and summarize run health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    expr,
    from_json,
    get,
    min_by,
    struct,
    when,
)

from reelmart.functions.answers import (
    FATAL_STATUSES,
    SUCCESS,
    response_status,
    parse_response,
    failure_payload,
    halts_backfill,
    search_hits,
)
from reelmart.operators.cache import parse_metadata
from reelmart.operators.joins import skew_join
from reelmart.scratch import materialize

# Calls that return metadata for a single movie; a search only returns a list of hits.
METADATA_CALL_KINDS = ("title", "detail")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response `body` into columns, including flags for whether further calls must halt."""
    parsed = col("answer")
    return (
        responses.withColumn("answer", parse_response(col("body")))
        .withColumns({"hits": search_hits(parsed), "status": response_status(parsed)})
        .select(
            *responses.columns,
            parsed.isNotNull().alias("decoded"),
            "status",
            parsed["Error"].alias("error_text"),
            parsed["imdbID"].alias("imdb_id"),
            array_size("hits").alias("num_hits"),
            from_json(get("hits", 0), "imdbID string")["imdbID"].alias("first_hit_id"),
            col("status").isin(*FATAL_STATUSES).alias("halts_load"),
            halts_backfill(parsed).alias("halts_backfill"),
        )
    )


def extract_response_metadata(responses: DataFrame) -> DataFrame:
    """Return `response_id`, `lookup_key` and the cleaned metadata for each successful title or detail response."""
    is_success = parse_response(col("body"))["Response"] == SUCCESS
    metadata_responses = responses.filter(
        col("call_kind").isin(*METADATA_CALL_KINDS) & is_success
    )
    return parse_metadata(
        metadata_responses.select("response_id", "lookup_key", "body"), "body"
    )


def get_first_title_calls(responses: DataFrame) -> DataFrame:
    """Return the `response_id` and `body` of the first title call for each run and lookup key."""
    return (
        responses.filter("call_kind = 'title'")
        .groupBy("run_id", "lookup_key")
        .agg(
            F.min("response_id").alias("response_id"),
            min_by("body", "response_id").alias("body"),
        )
    )


def build_cache_entries(responses: DataFrame) -> DataFrame:
    """Build one cache entry per lookup key, from the first run that made a title call for it.

    `origin` is `detail` if the title call had a non-fatal failure and the fallback search and detail calls
    found the movie. Otherwise it is `title`, and the title response is used even if it is a failure.
    """
    response = struct("body", "decoded", "status", "halts_load", "first_hit_id")
    first_responses = [
        min_by(response, when(col("call_kind") == kind, col("response_id"))).alias(kind)
        for kind in ("title", "search", "detail")
    ]
    found_by_search = expr(
        """title.status <> 'ok' AND NOT title.halts_load
           AND search.status = 'ok' AND search.first_hit_id <> '' AND detail.status = 'ok'"""
    )
    payload = (
        when(found_by_search, col("detail.body"))
        .when(col("title.decoded"), col("title.body"))
        .otherwise(failure_payload("undecodable"))
    )
    entry = struct(
        payload.alias("payload"),
        when(found_by_search, "detail").otherwise("title").alias("origin"),
    )
    return (
        decode_responses(responses)
        .groupBy("lookup_key", "run_id")
        .agg(*first_responses)
        .filter("title IS NOT NULL")
        .groupBy("lookup_key")
        .agg(min_by(entry, "run_id").alias("entry"))
        .select("lookup_key", "entry.*")
    )


def summarize_run_health(responses: DataFrame) -> DataFrame:
    """Summarize each lookup run: call counts, resolved keys, and calls made after it should have halted."""
    calls = materialize(
        decode_responses(responses).select(
            "run_id",
            "response_id",
            "lookup_key",
            "called_at",
            "halts_load",
            (col("status") == "error").alias("failed"),
            (
                (col("status") == "ok") & col("call_kind").isin(*METADATA_CALL_KINDS)
            ).alias("resolved"),
        )
    )
    first_halts = (
        calls.filter("halts_load")
        .groupBy("run_id")
        .agg(F.min("response_id").alias("first_halt_id"))
    )
    key_stats = (
        skew_join(calls, first_halts, "run_id", "left")
        .groupBy("run_id", "first_halt_id", "lookup_key")
        .agg(
            count("*").alias("calls"),
            bool_or("resolved").alias("resolved"),
            count_if("failed").alias("failures"),
            expr("count_if(response_id > first_halt_id)").alias("wasted"),
            F.min("called_at").alias("started_at"),
            F.max("called_at").alias("ended_at"),
        )
    )
    return key_stats.groupBy("run_id").agg(
        F.sum("calls").alias("num_calls"),
        count("*").alias("num_keys"),
        count_if("resolved").alias("keys_resolved"),
        F.sum("failures").alias("error_calls"),
        F.min("first_halt_id").alias("first_halt_id"),
        F.sum("wasted").alias("calls_after_halt"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
