"""Read lookup caches stored as JSON files, each a single object mapping lookup keys to responses.

A file may be too large for one task and may have no line breaks, so it is read as comma-delimited segments.
A running quote count identifies segments that end inside a string, and a running count of brackets outside
strings gives the nesting depth. Files are split at every comma of depth one, and each chunk is parsed independently.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_json,
    length,
    lit,
    map_values,
    posexplode,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from reelmart.functions.answers import parse_json_object
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import with_running_sum
from reelmart.paths import SharedPath
from reelmart.schemas import create_empty_df
from reelmart.scratch import materialize
from reelmart.sources.text_files import TextFiles, list_files

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ENTRIES_SCHEMA = "map<string, string>"


@dataclass(frozen=True)
class CacheFiles:
    """The parsed contents of a set of cache files."""

    answers: DataFrame
    """One row (`lookup_key`, `file_name`, `payload`) per key, deduplicated to the last entry of the last file."""
    undecodable: DataFrame
    """The `file_name` of each file that is not a single valid JSON object. These files are excluded from `answers`."""


def read_cache_files(spark: SparkSession, path: str) -> CacheFiles:
    """Read the cache file or directory at `path`. A missing path is treated as an empty cache."""
    if not SharedPath(spark, path).exists():
        responses_df = create_empty_df(
            spark, "lookup_key string, file_name string, payload string"
        )
        return CacheFiles(responses_df, responses_df.select("file_name"))

    chunks_df = materialize(
        _decode_chunks(TextFiles(spark, path, verbatim=True, separator=",").lines())
    )
    # In a valid file, every chunk parses and the last does not end at a split point. Only a sole chunk may be empty.
    is_valid_chunk = expr(
        "entries IS NOT NULL AND (size(entries) > 0 OR (piece = 0 AND NOT cut))"
    )
    file_validity_df = chunks_df.groupBy("file_name").agg(
        (bool_and(is_valid_chunk) & ~bool_and("cut")).alias("whole")
    )
    malformed_df = materialize(
        list_files(spark, path).join(
            file_validity_df.filter("whole"), "file_name", "left_anti"
        )
    )
    value = col("entry.value")
    responses_df = (
        skew_join(chunks_df, malformed_df, "file_name", "left_anti")
        .select("file_name", "piece", "outlines", posexplode("entries"))
        .withColumn("is_string", expr("outlines[pos] = ''"))
        .groupBy(col("key").alias("lookup_key"))
        .agg(
            F.max(struct("file_name", "piece", "pos", "value", "is_string")).alias(
                "entry"
            )
        )
        .select(
            "lookup_key",
            "entry.file_name",
            when(col("entry.is_string"), to_json(value.cast("variant")))
            .otherwise(value)
            .alias("payload"),
        )
    )
    return CacheFiles(responses_df, malformed_df)


def _decode_chunks(segments_df: DataFrame) -> DataFrame:
    """Group each file's segments into chunks and parse each chunk as a JSON object.

    `piece` is the zero-based chunk index, `cut` is true if the chunk ends at a split point, and `entries` is
    null if parsing fails.

    Spark returns JSON strings unquoted and all other values as JSON text. To distinguish them, `outlines` holds
    the values with every string literal emptied, so only string values have an empty outline.
    """
    delimited_df = segments_df.withColumn(
        "line", expr("if(is_last, line, line || ',')")
    )
    quote_count = regexp_count(regexp_replace("line", r"\\.", ""), lit('"'))
    quote_counts_df = materialize(
        with_running_sum(
            delimited_df.withColumn("own", quote_count),
            "quotes",
            col("own"),
            ["file_name"],
        )
    )
    # Add a quote where a segment starts or ends inside a string, so that all of its string literals are complete.
    padded_segment = expr(
        """repeat('"', (quotes - own) % 2) || line || repeat('"', quotes % 2)"""
    )
    without_strings = regexp_replace(padded_segment, _JSON_STRING_PATTERN, "")
    depth_delta = length(translate(without_strings, "]}", "")) - length(
        translate(without_strings, "[{", "")
    )
    depth_df = with_running_sum(
        quote_counts_df.withColumn("opened", depth_delta),
        "depth",
        col("opened"),
        ["file_name"],
    )
    flagged_df = materialize(
        depth_df.withColumn("cut", expr("depth = 1 AND quotes % 2 = 0 AND NOT is_last"))
    )

    # Files with a missing bracket or non-JSON text lack split points. Reject them before they aggregate into one row.
    zero_depth_count = count_if((col("depth") <= 0) & col("line").rlike(r"\S"))
    balance_df = flagged_df.groupBy("file_name").agg(
        ((F.sum("opened") == 0) & (zero_depth_count == 1)).alias("balanced")
    )
    unbalanced_df = balance_df.filter("NOT balanced").select("file_name")
    split_flag = col("cut").cast("int")
    sorted_segments = sort_array(collect_list(struct("line_no", "line")))
    chunk_json = concat(
        expr("if(piece > 0, '{', '')"),
        when(col("cut"), regexp_replace("text", r",\z", "}")).otherwise(col("text")),
    )
    return (
        with_running_sum(
            skew_join(flagged_df, unbalanced_df, "file_name", "left_anti"),
            "cuts",
            split_flag,
            ["file_name"],
        )
        .groupBy("file_name", (col("cuts") - split_flag).alias("piece"))
        .agg(
            array_join(sorted_segments["line"], "").alias("text"),
            bool_or("cut").alias("cut"),
        )
        .withColumn("entries", parse_json_object(chunk_json, _ENTRIES_SCHEMA))
        .withColumn(
            "outlines",
            map_values(
                from_json(
                    regexp_replace(chunk_json, _JSON_STRING_PATTERN, '""'),
                    _ENTRIES_SCHEMA,
                )
            ),
        )
        .drop("text")
        .unionByName(unbalanced_df, allowMissingColumns=True)
    )
