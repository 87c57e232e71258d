"""Read movie and rating CSV files as typed rows in file order.

Spark's CSV reader applies one header to all files and cannot detect an empty extra cell. Headers vary between
input files, so lines are read as text and parsed against their own file's header. Invalid rows are kept and
flagged in the `problem` column instead of failing the read.

Each line is one record unless `multiline` allows quoted cells to span lines. Files are split across tasks either way.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelmart.functions.numbers import as_decimal_number, as_integer
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import with_running_max, with_running_sum
from reelmart.scratch import materialize
from reelmart.sources.text_files import TextFiles

# Header columns of the input files, as (required, optional).
MOVIE_HEADER = (("movieId", "title"), ("genres",))
RATING_HEADER = (("userId", "movieId", "rating"), ("timestamp",))

_BYTE_ORDER_MARK = "\ufeff"
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def _split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes."""
    quote_aware_cells = regexp_extract_all(
        concat(line, lit(",")), lit(_CELL_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def _text(cell: Column) -> Column:
    """Unquote and unescape a cell, returning null if it is empty."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None).when(cell.like('"%"'), unquoted).otherwise(cell)
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge raw lines into CSV records with the same columns, where `line_no` becomes the record index.

    Whether a line ends inside quotes may depend on whether it started inside them. Each line either resets the
    quote state to a fixed value, preserves it or toggles it. The state after a line therefore follows from the
    last reset and the toggles since, which running aggregates compute without a sequential scan of the file.
    """
    opens_quote = col("line").rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_in_quote = concat(lit('"'), "line").rlike(_UNCLOSED_QUOTE_PATTERN)
    toggles_df = with_running_sum(
        lines_df, "flips", (opens_quote & ~stays_in_quote).cast("int"), ["file_name"]
    )
    reset_marker = when(
        opens_quote == stays_in_quote,
        2 * col("line_no") + (opens_quote.cast("int") + col("flips")) % 2,
    )
    last_reset_df = with_running_max(
        materialize(toggles_df), "last_fixed", reset_marker, ["file_name"]
    )
    flagged_df = last_reset_df.withColumn(
        "ends", 1 - (zeroifnull("last_fixed") + col("flips")) % 2
    )
    flagged_df = materialize(flagged_df.filter(r"ends = 0 OR line NOT IN ('', '\r')"))
    record_text = array_join(
        sort_array(collect_list(struct("src_pos", "line")))["line"], "\n"
    )
    return (
        with_running_sum(flagged_df, "ended", col("ends"), ["file_name"])
        .groupBy("file_name", (col("ended") - col("ends")).alias("line_no"))
        .agg(
            rtrim(record_text, lit("\r")).alias("line"),
            F.min("src_pos").alias("src_pos"),
        )
    )


def _read_cells(
    spark: SparkSession,
    path: str,
    multiline: bool,
    required_cols: Sequence[str],
    optional_cols: Sequence[str],
) -> DataFrame:
    """Read one row per record, with a `NAME_text` column per expected column and any structural error in `problem`."""
    files = TextFiles(spark, path, verbatim=multiline)
    records_df = (
        materialize(_merge_multiline_records(files.lines()))
        if multiline
        else files.lines()
    )
    headers_df = records_df.filter("line_no = 0") if multiline else files.first_lines()
    expected_cols = [*required_cols, *optional_cols]
    header = transform(
        _split_cells(regexp_replace("line", f"^{_BYTE_ORDER_MARK}", "")), _text
    )
    column_positions_df = headers_df.withColumn("header", header).selectExpr(
        "file_name",
        "array_size(header) AS width",
        *[
            f"CAST(array_position(header, '{name}') - 1 AS int) AS {name}_at"
            for name in expected_cols
        ],
    )
    error_code = when(
        expr(" OR ".join(f"{name}_at < 0" for name in required_cols)), "missing_column"
    ).when(array_size("cells") > col("width"), "extra_cells")
    return (
        skew_join(
            records_df.filter("line_no > 0"),
            materialize(column_positions_df),
            "file_name",
        )
        .withColumn("cells", _split_cells(col("line")))
        .select(
            "src_pos",
            "file_name",
            col("line_no").alias("row_no"),
            "line",
            error_code.alias("problem"),
            *[
                _text(get("cells", col(f"{name}_at"))).alias(f"{name}_text")
                for name in expected_cols
            ],
        )
    )


def _cast_and_validate(
    raw_df: DataFrame,
    typed_cols: Mapping[str, Column],
    error_conditions: Mapping[str, str],
) -> DataFrame:
    """Add `typed_cols`. Invalid rows get nulls instead, with the first matching error code in `problem`."""
    error_codes = [
        when(expr(condition), code) for code, condition in error_conditions.items()
    ]
    is_valid = col("problem").isNull()
    return (
        raw_df.withColumns(dict(typed_cols))
        .withColumn("problem", coalesce("problem", *error_codes))
        .select(
            "src_pos",
            "file_name",
            "row_no",
            *[when(is_valid, col(name)).alias(name) for name in typed_cols],
            "problem",
            when(~is_valid, col("line")).alias("bad_line"),
        )
    )


def read_movie_files(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the movie file or directory at `path`, raising `FileNotFoundError` if it is missing.

    For invalid rows, `problem` is `missing_column`, `extra_cells`, `bad_id` or `no_title`, and `bad_line` holds
    the raw record.
    """
    typed_cols = {
        "movie_id": as_integer(col("movieId_text")),
        "title": col("title_text"),
        "genres": col("genres_text"),
    }
    error_conditions = {"bad_id": "movie_id IS NULL", "no_title": "title IS NULL"}
    return _cast_and_validate(
        _read_cells(spark, path, multiline, *MOVIE_HEADER), typed_cols, error_conditions
    )


def read_rating_files(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read the rating file or directory at `path`, raising `FileNotFoundError` if it is missing.

    For invalid rows, `problem` is `missing_column`, `extra_cells`, `bad_id`, `bad_rating` or `bad_time`, and
    `bad_line` holds the raw record. An empty or `NaN` rating becomes null and is not flagged at this stage.
    """
    typed_cols = {
        "user_id": as_integer(col("userId_text")),
        "movie_id": as_integer(col("movieId_text")),
        "rating": as_decimal_number(col("rating_text")),
        "rating_ts": as_integer(col("timestamp_text")),
    }
    error_conditions = {
        "bad_id": "user_id IS NULL OR movie_id IS NULL",
        "bad_rating": "rating IS NULL AND rating_text <> 'NaN'",
        "bad_time": "rating_ts IS NULL AND timestamp_text IS NOT NULL",
    }
    return _cast_and_validate(
        _read_cells(spark, path, multiline, *RATING_HEADER),
        typed_cols,
        error_conditions,
    )
