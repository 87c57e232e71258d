"""Arrow UDF wrappers and checkpointing helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, length, struct, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.arrays import lengths_to_offsets, row_slices, run_offsets, whole
from reelmart.operators.joins import planned_partitions
from reelmart.scratch import new_scratch_path
from reelmart.session import setting
from reelmart.sources.buckets import BucketSpec

MEGABYTE = 1 << 20
ROW_KEY_TYPE = "struct<lacks_id: boolean, doc_id: long, text_key: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Use small row groups and check their size from the first row to bound memory usage with multi-megabyte rows.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

Columns = Sequence[pa.Array | np.ndarray | list]


def checkpoint_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_bucketed_table(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Like `checkpoint_table`, but bucket by `join_keys` so the table is shuffled once rather than in every join."""
    spark = df.sparkSession
    bucket_spec = BucketSpec(join_keys, planned_partitions(spark))
    path = new_scratch_path(spark, "corpus")
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        bucket_spec.write(
            df.repartition(bucket_spec.count, *join_keys),
            f"{path}/rows",
            **_SCRATCH_OPTIONS,
        )
    return bucket_spec.read(spark, df.schema, path, ["rows"])


def text_key() -> Column:
    """Return a text hash that distinguishes rows with the same `doc_id` but different text."""
    return xxhash64("text").alias("text_key")


def row_key() -> Column:
    """Return a non-null composite key of document id and text hash that sorts by id, nulls last.

    Its fields are declared nullable to match the schema after a write. Otherwise, joining to checkpointed keys
    would add a cast and reshuffle rows that are already partitioned by key.
    """
    return struct(isnull("doc_id"), "doc_id", text_key()).cast(ROW_KEY_TYPE)


def as_record(df: DataFrame) -> Column:
    """Pack all columns into a `record` struct to avoid name collisions with an operator's internal columns."""
    return struct(df["*"]).alias("record")


def with_new_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack `record` with its text replaced, updating `n_chars` (if present) where the text changed."""
    updated_record = col("record").withField("text", col("text"))
    record_schema = df.schema["record"].dataType
    if "n_chars" in record_schema.names:
        updated_record = updated_record.withField(
            "n_chars", length("text").cast(record_schema["n_chars"].dataType)
        )
    output_record = when(
        col("text").eqNullSafe(col("record.text")), col("record")
    ).otherwise(updated_record)
    return (
        df.select("record", text.alias("text"))
        .select(output_record.alias("record"))
        .select("record.*")
    )


def _slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split `batch` evenly, limiting each slice's string and binary data to `max_bytes` plus one row."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(row_sizes)
    num_slices = -(-offsets[-1] // max_bytes)
    return (
        batch[rows]
        for rows in row_slices(
            run_offsets(offsets[:-1] * num_slices // max(offsets[-1], 1))
        )
    )


def _make_batch_builder(schema: str) -> Callable[[Columns | None], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(
        values: pa.Array | np.ndarray | list, dtype: pa.DataType
    ) -> pa.Array:
        return (
            whole(values).cast(dtype)
            if isinstance(values, pa.Array | pa.ChunkedArray)
            else pa.array(values, dtype)
        )

    def build_batch(columns: Columns | None) -> pa.RecordBatch:
        pairs = zip(
            columns or [[]] * len(arrow_schema), arrow_schema.types, strict=True
        )
        return pa.RecordBatch.from_arrays(
            [to_arrow_array(*pair) for pair in pairs], schema=arrow_schema
        )

    return build_batch


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply `func` to Arrow batches of bounded size. It must return columns in `schema` order."""
    build_batch = _make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _slices(batch, max_bytes):
                yield build_batch(func(chunk))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_columns(
    columns: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    max_bytes: int = 4 * MEGABYTE,
) -> Column:
    """Like `map_batches`, but return one struct per input row. The row's other columns stay in the JVM."""
    build_batch = _make_batch_builder(schema)

    def process_batch(values: pa.Array) -> pa.Array:
        chunks = _slices(pa.RecordBatch.from_struct_array(values), max_bytes)
        return pa.concat_arrays(
            [build_batch(func(*chunk.columns)).to_struct_array() for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice, e.g. when filtering on its result.
    return arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()(
        struct(*columns)
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    build_batch = _make_batch_builder(schema)
    return df.groupBy(keys).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but apply `func` to the left and right groups of each key present in both DataFrames."""
    build_batch = _make_batch_builder(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                func(left_group, right_group)
                if left_group.num_rows and right_group.num_rows
                else None
            )
        )

    # Re-alias the right columns to avoid ambiguous references when both sides derive from the same DataFrame.
    return (
        left.groupBy(keys)
        .cogroup(right.toDF(*right.columns).groupBy(keys))
        .applyInArrow(process_cogroup, schema)
    )
