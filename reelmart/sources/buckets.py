"""Read and write bucketed Parquet directories, which need no shuffle when joined on the bucket key.

Spark only reads bucketing metadata from its catalog, so a directory is temporarily registered as an external table
while writing or planning a read. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.operators.joins import planned_partitions, estimate_task_count


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def choose_bucket_count(
    spark: SparkSession, stored_rows: int, incoming_rows: int = 0
) -> int:
    """Return the bucket count: the session's shuffle partition count, or more if the row count requires it.

    Each task processes a whole bucket of `stored_rows` plus the `incoming_rows` joined to it, so both are counted.
    """
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(
            planned_partitions(spark), estimate_task_count(stored_rows + incoming_rows)
        ),
        max_buckets,
    )


@dataclass(frozen=True)
class BucketSpec:
    """A layout of `count` buckets, hashed on the `key` columns."""

    key: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str, **options: object) -> None:
        """Write `df` to a new directory. Each task writes one file per bucket for which it has rows."""
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer = df.write.bucketBy(self.count, *self.key).sortBy(*self.key)
            writer.saveAsTable(table_name, "parquet", path=path, **options)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        subdirs: Sequence[str],
    ) -> DataFrame:
        """Read the given subdirectories of `base_path` as a single bucketed table."""
        with _temp_catalog_table(spark) as table_name:
            bucket_clause = (
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS"
            )
            location = f"{base_path}/{{{','.join(subdirs)}}}".replace(
                "\\", "\\\\"
            ).replace("'", "\\'")
            columns_ddl = schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)
