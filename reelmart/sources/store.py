"""A versioned store of Parquet tables with atomic, multi-table commits.

Parquet files cannot be updated in place or safely overwritten while being read. Each write therefore goes to a
new folder, and a numbered manifest under `_versions/` then lists the folders that make up each table.
Readers see a transaction's changes to a table in full or not at all, and a `snapshot` extends this guarantee
across tables. The manifest also records job progress, so an interrupted job can resume.
A store supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from reelmart.operators.joins import (
    bounded_tasks,
    estimate_size_in_bytes,
    estimate_task_count,
)
from reelmart.paths import SharedPath
from reelmart.schemas import CORE_TABLES, STORE_TABLES, create_empty_df, require_columns
from reelmart.session import setting
from reelmart.sources.buckets import BucketSpec, choose_bucket_count
from reelmart.sources.user_sql import execute_read_only_sql

_VERSIONS_DIR = "_versions"
_UPDATE_NO = "_update_no"
# At this many update folders, merge them into one, or compact the table if they reach a quarter of its base size.
_MOST_UPDATES, _FOLDING_SHARE = 16, 1 / 4
# Rebucket a table once its target bucket count reaches this multiple of the current count.
_MAX_GROWTH_FACTOR = 4


@contextmanager
def _parquet_count_pushdown(spark: SparkSession) -> Iterator[None]:
    """Enable V2 aggregate pushdown so Parquet tables opened in this block are counted from their file footers."""
    with (
        setting(spark, "spark.sql.sources.useV1SourceList", ""),
        setting(spark, "spark.sql.parquet.aggregatePushdown", True),
    ):
        yield


class Store:
    """A handle to a store folder. `store["movies"]` returns the latest committed version of that table."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._version = max(
            (
                int(name)
                for name in (self.folder / _VERSIONS_DIR).names()
                if name.isdigit()
            ),
            default=0,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: object) -> Self:
        """Open the store in `folder`, raising `FileNotFoundError` if it does not exist."""
        store = cls(spark, folder)
        store._listing()
        return store

    def set_up(self, adopt: Mapping[str, str] | None = None) -> Self:
        """Initialize the store with empty tables. An existing store is left unchanged.

        `adopt` maps table names to external Parquet paths that seed a new store. They are read in place
        and never modified, so large tables can be registered without copying data.
        """
        if self._latest_version() == 0:
            tables = {
                name: {"schema": schema.jsonValue(), "folders": []}
                for name, schema in STORE_TABLES.items()
            }
            for name, path in (adopt or {}).items():
                tables[name]["adopted"] = str(SharedPath(self.spark, path).required())
            self._publish(1, {"tables": tables, "progress": {}})
        return self

    def snapshot(self) -> Store:
        """Return a read-only handle pinned to the current version."""
        return _Snapshot(self.spark, self.folder, self._listing())

    def __contains__(self, name: str) -> bool:
        return name in self._listing()["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        return _Table(self, name, self._listing()["tables"][name]).rows()

    def count(self, name: str) -> int:
        """Return a table's row count, scanning the data only if the table has uncompacted updates."""
        with _parquet_count_pushdown(self.spark):
            return self[name].count()

    def saved_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Return a job-owned table, or an empty DataFrame if the job has not written it yet."""
        return self[name] if name in self else create_empty_df(self.spark, schema)

    def sql(self, statement: str) -> DataFrame:
        """Run read-only SQL against a snapshot of `movies`, `genres`, `movie_genres` and `ratings`."""

        def load_tables(session: SparkSession) -> dict[str, DataFrame]:
            snapshot = _Snapshot(session, self.folder, self._listing())
            return {name: snapshot[name] for name in CORE_TABLES}

        return execute_read_only_sql(self.spark, statement, load_tables)

    def steps_done(self, job: str) -> int:
        """Return the last step committed by `job`, or 0 if there is none."""
        return self._listing()["progress"].get(job, 0)

    @contextmanager
    def change(self, job: str | None = None, step: int = 1) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        If `job` is given, the same commit marks `step` as complete, so a restart neither repeats nor skips it.
        """
        manifest = self._listing()
        next_version = self._version + 1
        yield Transaction(self, manifest["tables"])
        if job is not None:
            manifest["progress"][job] = step
        self._publish(next_version, manifest)

    def write_folder(
        self, name: str, folder: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Write `df` to an uncommitted folder of table `name` and read it back."""
        path = f"{self.folder}/{name}/{folder}"
        if buckets:
            buckets.write(df, path)
        else:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or aborted writes. They are safe to delete while the store is idle."""
        return [
            f"{self.folder}/{name}/{folder}"
            for name, entry in self._listing()["tables"].items()
            for folder in (self.folder / name).names()
            if folder not in entry["folders"] + entry.get("updates", [])
        ]

    def _version_file(self, version: int) -> SharedPath:
        return self.folder / f"{_VERSIONS_DIR}/{version:010d}"

    def _latest_version(self) -> int:
        while self._version_file(self._version + 1).exists():
            self._version += 1
        return self._version

    def _listing(self) -> dict:
        if self._latest_version() == 0:
            raise FileNotFoundError(
                f"there is no store in {self.folder}; run a load first"
            )
        return json.loads(self._version_file(self._version).read_text())

    def _publish(self, version: int, manifest: dict) -> None:
        self._version_file(version).write_new_text(json.dumps(manifest))


class _Snapshot(Store):
    def __init__(self, spark: SparkSession, folder: SharedPath, manifest: dict):
        self.spark = spark
        self.folder = folder
        self._pinned = manifest

    def _listing(self) -> dict:
        return self._pinned

    def change(self, job: str | None = None, step: int = 1) -> Iterator[Transaction]:
        raise ValueError("a snapshot cannot be changed")


class _Table:
    """A merge-on-read table defined by a manifest `entry`: base rows plus updates that replace them by key."""

    def __init__(self, store: Store, name: str, entry: dict):
        self._spark = store.spark
        self._entry = entry
        self.location = f"{store.folder}/{name}"
        self.schema = StructType.fromJson(entry["schema"])
        self.buckets = BucketSpec(**entry["buckets"]) if "buckets" in entry else None

    def _read(self, schema: StructType, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )

    def base(self) -> DataFrame:
        external_paths = [self._entry["adopted"]] if "adopted" in self._entry else []
        return self._read(
            self.schema,
            external_paths
            + [f"{self.location}/{folder}" for folder in self._entry["folders"]],
        )

    def last_append(self) -> DataFrame:
        return self._read(
            self.schema, [f"{self.location}/{self._entry['folders'][-1]}"]
        )

    def _updates(self) -> DataFrame:
        update_schema = StructType([*self.schema]).add(_UPDATE_NO, "integer")
        return self._read(
            update_schema,
            [f"{self.location}/{folder}" for folder in self._entry["updates"]],
        )

    def latest_updates(self) -> DataFrame:
        updates = self._updates()
        if len(self._entry["updates"]) > 1:
            recency_rank = rank().over(
                Window.partitionBy(self._entry["update_key"]).orderBy(desc(_UPDATE_NO))
            )
            updates = updates.withColumn(_UPDATE_NO, recency_rank).filter(
                col(_UPDATE_NO) == 1
            )
        return updates.drop(_UPDATE_NO)

    def rows(self) -> DataFrame:
        if not self._entry.get("updates"):
            return self.base()
        key = self._entry["update_key"]
        return self.latest_updates().unionByName(
            self.base().join(self._updates().select(key), key, "left_anti")
        )


class Transaction:
    """A set of writes committed together. Each write returns its rows read back from storage to avoid recomputation.

    Input may have columns beyond the table schema, such as a change reason. These are written and returned,
    but hidden from readers of the table. A new table takes its full schema from the first DataFrame written.
    """

    def __init__(self, store: Store, tables: dict[str, dict]):
        self._store = store
        self._tables = tables

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting existing files. Its keys must not have been updated previously."""
        return self._write(name, "folders", df)

    def count_last_append(self, name: str) -> int:
        """Return the row count of the table's last `append` without scanning the data."""
        with _parquet_count_pushdown(self._store.spark):
            return self._table(name).last_append().count()

    def replace(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table with `df`, which may be derived from the table's current contents."""
        self._tables[name] = {"schema": self._entry(name, df)["schema"], "folders": []}
        if buckets:
            self._tables[name]["buckets"] = asdict(buckets)
            df = df.repartition(buckets.count, *buckets.key)
        return self.append(name, df)

    def update(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert `df` as a delta, replacing all existing rows with a matching `key`. The key must not be null."""
        if (
            self._entry(name, df).setdefault("update_key", key) != key
            or self._table(name).buckets
        ):
            raise ValueError(f"{name} cannot be updated by {key}")
        update_folders = self._tables[name].setdefault("updates", [])
        written_df = self._write(
            name, "updates", df.withColumn(_UPDATE_NO, lit(len(update_folders)))
        )
        if len(update_folders) >= _MOST_UPDATES:
            table = self._table(name)
            latest_updates = table.latest_updates()
            if estimate_size_in_bytes(
                latest_updates
            ) >= _FOLDING_SHARE * estimate_size_in_bytes(table.base()):
                self.compact(name)
            else:
                update_folders.clear()
                self.update(name, latest_updates, key)
        return written_df.drop(_UPDATE_NO)

    def compact(self, name: str) -> None:
        """Rewrite a table into evenly sized files, merging in its updates."""
        table = self._table(name)
        self.replace(
            name,
            table.rows() if table.buckets else table.rows().hint("rebalance"),
            table.buckets,
        )

    def in_buckets(
        self, name: str, key: Sequence[str], incoming_count: int = 0
    ) -> tuple[DataFrame, int]:
        """Return the table bucketed by `key`, so it can be joined without a shuffle, and its bucket count.

        The table is rewritten first if it is not bucketed by `key`, has outgrown its buckets, or has too few
        buckets for the `incoming_count` new rows alone. Appends preserve the bucketing.
        """
        spark = self._store.spark
        table = self._table(name)
        with _parquet_count_pushdown(spark):
            stored_count = table.base().count()
        target_spec = BucketSpec(
            list(key), choose_bucket_count(spark, stored_count, incoming_count)
        )
        num_buckets = (
            table.buckets.count
            if table.buckets and table.buckets.key == target_spec.key
            else 0
        )
        if (
            target_spec.count >= _MAX_GROWTH_FACTOR * num_buckets
            or estimate_task_count(incoming_count) > num_buckets
        ):
            with bounded_tasks(spark, stored_count):
                self.replace(name, table.rows(), target_spec)
            table = self._table(name)
        bucketed_df = table.buckets.read(
            spark, table.schema, table.location, self._tables[name]["folders"]
        )
        return bucketed_df, table.buckets.count

    def _entry(self, name: str, initial_df: DataFrame) -> dict:
        return self._tables.setdefault(
            name, {"schema": initial_df.schema.jsonValue(), "folders": []}
        )

    def _table(self, name: str) -> _Table:
        return _Table(self._store, name, self._tables[name])

    def _write(self, name: str, entry_key: str, df: DataFrame) -> DataFrame:
        entry = self._entry(name, df)
        table = self._table(name)
        require_columns(df, table.schema, f"rows for {name}")
        folder = uuid.uuid4().hex
        written_df = self._store.write_folder(name, folder, df, table.buckets)
        entry[entry_key].append(folder)
        return written_df
