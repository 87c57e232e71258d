"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

Tables are broadcast only after their size is checked against `spark.sql.autoBroadcastJoinThreshold`.
Above that threshold, every function falls back to a shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from reelmart.scratch import materialize
from reelmart.session import setting

_BUCKET = "_bucket"
_SLICES = "_slices"
_SALT = "_salt"
# As fractions of an average shuffle partition: the bucket size without skew, the threshold above which a bucket
# is hot, and the target size of a hot bucket's salted slices.
_EVEN_BUCKET = 1 / 32
_HOT_BUCKET = 1 / 4
_SLICE = 1 / 16
_COSTLY_STEP = re.compile(
    r"^[ :+-]*(?:Join|Aggregate|Window|MapIn|FlatMap|ArrowEval)", re.MULTILINE
)
# A row of a few numeric columns takes under 10 bytes on disk, but about 100 in each of a task's sorts or hash tables.
_TASK_ROWS = 1_000_000
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_TASK_BYTES = {
    _SPLIT_BYTES: 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# Files split only at row group boundaries, so a task may read this multiple of its target before a shuffle pays off.
_UNEVEN_SPLIT = 2.5


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def planned_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle Spark cannot coalesce: the session setting, or else one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def estimate_narrow_rows(*tables: DataFrame) -> int:
    """Estimate the size of `tables` in narrow rows. Each string column uses about one extra row of task memory."""
    weights = [
        1 + sum(isinstance(field.dataType, StringType) for field in df.schema)
        for df in tables
    ]
    weighted_dfs = [
        df.select(lit(weight).alias("weight")) for df, weight in zip(tables, weights)
    ]
    return reduce(DataFrame.union, weighted_dfs).agg(F.sum("weight")).first()[0] or 0


def estimate_task_count(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or aggregate `row_count` narrow rows in memory."""
    return math.ceil(row_count / _TASK_ROWS)


def _get_capped_bytes_conf(spark: SparkSession, key: str, max_bytes: int) -> int:
    """Return a byte-size config value, capped at `max_bytes`."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return min(max_bytes, parse_bytes(spark.conf.get(key, str(max_bytes))))


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Cap task size within the block, scaling the number of tasks with `row_count` (in narrow rows)."""
    overrides = {
        key: _get_capped_bytes_conf(spark, key, max_bytes)
        for key, max_bytes in _TASK_BYTES.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), estimate_task_count(row_count)
    )
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.enter_context(setting(spark, key, value))
        yield


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Count the rows each task reads under `bounded_tasks`, giving both the total and the distribution in one pass."""
    with bounded_tasks(df.sparkSession, 0):
        return [
            row_count
            for _, row_count in df.groupBy(spark_partition_id()).count().collect()
        ]


@contextmanager
def bounded_scan(df: DataFrame, task_row_counts: Sequence[int]) -> Iterator[DataFrame]:
    """Yield the narrow rows of `df`, partitioned so that no task in the block reads far more than the target count.

    `task_row_counts` comes from `count_rows_per_task`. Files are split by row count, regardless of compression.
    Where that is not possible, such as within one large row group, the data is repartitioned first.
    """
    row_count = sum(task_row_counts)
    if row_count <= _TASK_ROWS:
        yield df
        return
    spark = df.sparkSession
    num_tasks = estimate_task_count(row_count)
    max_rows = _UNEVEN_SPLIT * _TASK_ROWS
    # Assume at least one byte per row, since the split size also applies to other tables read in the block.
    bytes_per_task = max(estimate_size_in_bytes(df), row_count) // num_tasks
    with setting(
        spark, _SPLIT_BYTES, _get_capped_bytes_conf(spark, _SPLIT_BYTES, bytes_per_task)
    ):
        # The new splits are no larger than the original ones, so recount only if one of those was oversized.
        is_balanced = (
            max(task_row_counts) <= max_rows or max(count_rows_per_task(df)) <= max_rows
        )
        yield df if is_balanced else materialize(df.repartition(num_tasks, *df.columns))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins with `df`. For a table, it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def sized(df: DataFrame) -> DataFrame:
    """Materialize `df` to give Spark accurate size statistics, unless it can already be broadcast.

    Use this for results that are often far smaller than estimated. Otherwise, the large side of a join to an
    aggregate is shuffled before Spark learns that it could have broadcast the aggregate.
    """
    return df if can_broadcast(df) else materialize(df)


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


class SkewedTable:
    """The large side of one or more equi-joins, in which any join key may be hot.

    Adaptive execution splits a skewed partition only when both sides come directly from a shuffle, which
    excludes joins to an aggregate. Instead, keys are hashed into buckets, one map-side count detects the hot
    buckets, and only those are salted. The other side grows by about half of the hot buckets' share of the rows.

    The count runs on a plain scan. The output of a join or aggregate is materialized first to avoid computing it
    twice, unless the source table's skew statistics are reused through `carried_to`.
    """

    def __init__(self, df: DataFrame, keys: str | Sequence[str]):
        self._rows = df
        self._keys = _normalize_keys(keys)
        self._counted = self

    def carried_to(self, derived: DataFrame) -> "SkewedTable":
        """Reuse this table's skew statistics for a derived DataFrame with a similar key distribution."""
        table = SkewedTable(derived, self._keys)
        table._counted = self._counted
        return table

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Return the same rows as `df.join(other, keys, how)`, broadcasting or salting as needed."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of the salted side"
            )
        if can_broadcast(other):
            return self._rows.join(broadcast(other), self._keys, how)
        if self._counted._hot_buckets is None:
            return self._shuffled_join(self._rows, other, self._keys, how)
        # A deterministic salt routes rows the same way on task retry. The partition id spreads out duplicate rows.
        atomic_cols = [
            field.name
            for field in self._rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), _SLICES)
        salted = self._with_slices(self._rows).select(
            *self._rows.columns, salt.alias(_SALT)
        )
        all_salts = explode(sequence(lit(0), col(_SLICES) - 1))
        replicated = self._with_slices(other).select(
            *other.columns, all_salts.alias(_SALT)
        )
        return self._shuffled_join(salted, replicated, [*self._keys, _SALT], how).drop(
            _SALT
        )

    def _shuffled_join(
        self, df: DataFrame, other: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        return df.join(other, keys, how)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        num_buckets = round(get_shuffle_partitions(df.sparkSession) / _EVEN_BUCKET)
        return df.withColumn(_BUCKET, pmod(xxhash64(*self._keys), lit(num_buckets)))

    def _with_slices(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: at most four buckets per shuffle partition can be hot, regardless of the data.
        hot_buckets = broadcast(self._counted._hot_buckets)
        return (
            self._with_bucket(df)
            .join(hot_buckets, _BUCKET, "left")
            .fillna(1, [_SLICES])
        )

    @cached_property
    def _is_small(self) -> bool:
        return can_broadcast(self._rows)

    @cached_property
    def _hot_buckets(self) -> DataFrame | None:
        """The slice count for each hot bucket, or None if no bucket is hot or all rows fit in one task."""
        if self._is_small:
            return None
        if _COSTLY_STEP.search(
            self._rows._jdf.queryExecution().optimizedPlan().treeString()
        ):
            self._rows = materialize(self._rows)
        spark = self._rows.sparkSession
        bucket_sizes = dict(
            self._with_bucket(self._rows).groupBy(_BUCKET).count().collect()
        )
        avg_partition_size = sum(bucket_sizes.values()) / get_shuffle_partitions(spark)
        hot_buckets = [
            bucket
            for bucket, size in bucket_sizes.items()
            if size > _HOT_BUCKET * avg_partition_size
        ]
        slice_counts = [
            math.ceil(bucket_sizes[bucket] / (_SLICE * avg_partition_size))
            for bucket in hot_buckets
        ]
        return (
            spark.createDataFrame(
                pa.table({_BUCKET: hot_buckets, _SLICES: slice_counts})
            )
            if hot_buckets
            else None
        )


class SizedSkewedTable(SkewedTable):
    """A `SkewedTable` of `row_count` narrow rows. The count predicts oversized tasks better than file size does."""

    def __init__(self, df: DataFrame, keys: str | Sequence[str], row_count: int):
        super().__init__(df, keys)
        self._is_small = row_count <= _HOT_BUCKET * _TASK_ROWS

    def has_hot_keys(self) -> bool:
        """Return whether an unsalted shuffle on the keys would produce skewed partitions."""
        return self._hot_buckets is not None


class CachedSkewedTable(SkewedTable):
    """A `SkewedTable` for repeated joins in an iterative algorithm. Use it as a context manager.

    The data is shuffled and sorted once, then cached with that partitioning; Spark recomputes any partitions lost
    with an executor. Each join is then a sort-merge join, so no partition has to fit in memory.
    """

    _partitioned: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def _shuffled_join(
        self, df: DataFrame, other: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._partitioned is None and not self._is_small:
            partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            self._partitioned = partitioned.sortWithinPartitions(*keys).persist()
        return (df if self._is_small else self._partitioned).join(other, keys, how)


def skew_join(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return `df.join(other, keys, how)`, handling hot keys in `df`. Join key types must match on both sides."""
    return SkewedTable(df, keys).join(other, how)


def _build_key_filter(
    df: DataFrame, wanted: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Broadcast the distinct keys of `wanted`. Return None if they are too large or `df` is not worth filtering."""
    if can_broadcast(df) or not can_broadcast(wanted.select(keys)):
        return None
    return broadcast(wanted.select(keys).distinct())


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `wanted` on a best-effort basis; non-matching rows may remain.

    Spark cannot broadcast the preserved side of an outer or anti join, so checking a small batch against a huge
    table would shuffle the whole table. If the batch is small enough, this filters the table during its scan.
    """
    key_filter = _build_key_filter(df, wanted, _normalize_keys(keys))
    return (
        df
        if key_filter is None
        else df.join(key_filter, _normalize_keys(keys), "left_semi").select(df.columns)
    )


def split_by_keys(
    df: DataFrame, wanted: DataFrame, keys: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the `prefilter_by_keys` rows and the rest, which a merge can copy without a shuffle."""
    key_filter = _build_key_filter(df, wanted, _normalize_keys(keys))
    if key_filter is None:
        return df, df.limit(0)
    return tuple(
        df.join(key_filter, _normalize_keys(keys), how).select(df.columns)
        for how in ("left_semi", "left_anti")
    )
