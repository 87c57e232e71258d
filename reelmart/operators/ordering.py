"""Row numbers, running aggregates and consecutive pairs over ordered data that is too large for one task.

A window function processes each group in a single task. Here the sorted data is first split into evenly sized
*chunks*. Chunks are processed independently, and only one summary row per group and chunk crosses a boundary.

A chunked table has two extra columns: `CHUNK`, which orders the chunks, and `SEQ`, which increments by one
per row within a chunk.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    zeroifnull,
)

from reelmart.operators.joins import sized
from reelmart.scratch import materialize

CHUNK = "_chunk"
SEQ = "_seq"
_CARRY = "_carry"

# A chunk has at most 2**18 rows.
_CHUNK_BITS = 18
# Up to this k, the per-partition top-k results are merged in a single task.
_SMALL_K = 10_000

Order = Sequence[Column | str]


def sort_into_chunks(df: DataFrame, order: Order) -> DataFrame:
    """Sort `df` by `order` into a chunked table, materialized to keep the chunk boundaries stable."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # There are large gaps between the ids of different partitions, so a chunk never spans two partitions.
    sequenced = materialize(sorted_df.withColumn(SEQ, monotonically_increasing_id()))
    return sequenced.withColumn(CHUNK, shiftright(SEQ, _CHUNK_BITS))


def _preceding_chunks_window(within: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding chunks. Use it only on summaries with one row per group and chunk."""
    return (
        Window.partitionBy(*within)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _current_chunk_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within, CHUNK).orderBy(SEQ)


def with_row_number(
    chunked: DataFrame, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    chunk_stats = chunked.groupBy(*within, CHUNK).agg(
        count("*").alias("size"), F.min(SEQ).alias("start")
    )
    preceding_count = coalesce(
        F.sum("size").over(_preceding_chunks_window(within)), lit(0)
    )
    offsets = sized(
        chunk_stats.select(
            *within, CHUNK, (preceding_count - col("start") + 1).alias(_CARRY)
        )
    )
    return (
        chunked.join(offsets, [*within, CHUNK])
        .withColumn(name, col(SEQ) + col(_CARRY))
        .drop(_CARRY)
    )


def _with_running_aggregate(
    chunked: DataFrame,
    name: str,
    value: Column,
    within: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    chunk_totals = chunked.groupBy(*within, CHUNK).agg(aggregate(value).alias(_CARRY))
    prefix_aggs = chunk_totals.withColumn(
        _CARRY, aggregate(col(_CARRY)).over(_preceding_chunks_window(within))
    )
    running_window = _current_chunk_window(within).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked.withColumn(name, aggregate(value).over(running_window))
    return (
        local.join(prefix_aggs, [*within, CHUNK])
        .withColumn(name, combine(col(name), col(_CARRY)))
        .drop(_CARRY)
    )


def with_running_sum(
    chunked: DataFrame, name: str, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the running sum of the non-null `value` within each group, including the current row."""
    return _with_running_aggregate(
        chunked,
        name,
        value,
        within,
        F.sum,
        lambda local, prefix: local + zeroifnull(prefix),
    )


def with_running_max(
    chunked: DataFrame, name: str, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add the running maximum of `value` within each group, including the current row."""
    return _with_running_aggregate(chunked, name, value, within, F.max, greatest)


def get_consecutive_pairs(
    chunked: DataFrame, column: str, within: Sequence[str]
) -> DataFrame:
    """Return (`earlier`, `later`) for each pair of consecutive rows in a group. `column` must not be null."""
    intra_chunk = chunked.select(
        lag(column).over(_current_chunk_window(within)).alias("earlier"),
        col(column).alias("later"),
    )
    bounds = chunked.groupBy(*within, CHUNK).agg(
        min_by(column, SEQ).alias("later"), max_by(column, SEQ).alias("last")
    )
    cross_chunk = bounds.select(
        lag("last").over(Window.partitionBy(*within).orderBy(CHUNK)).alias("earlier"),
        "later",
    )
    return intra_chunk.unionByName(cross_chunk).filter("earlier IS NOT NULL")


def assign_row_numbers(
    df: DataFrame, order: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Assign 1-based row numbers by `order` within each group. The `within` columns must not be null."""
    return with_row_number(
        sort_into_chunks(df, [*within, *order]), name, within
    ).select(*df.columns, name)


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows by `order`, ranked from 1 in `place`. End `order` with a unique tiebreaker column."""
    if k < 0:
        raise ValueError(f"cannot take {k} rows")
    if k <= _SMALL_K:
        ranked = (
            df.orderBy(*order)
            .limit(k)
            .withColumn("place", row_number().over(Window.orderBy(*order)))
        )
    else:
        ranked = assign_row_numbers(df, order, "place").filter(col("place") <= k)
    return ranked.select(col("place").cast("int"), *df.columns)
