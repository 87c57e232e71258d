"""Fault injection: fail a job at a chosen point to verify that it can be restarted safely.

Each context manager yields a store that raises at that point. The exception aborts the job like any
other failure and is suppressed when the `with` block exits.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame

from reelmart.sources.buckets import BucketSpec
from reelmart.sources.store import Transaction, Store


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


class _FaultInjectingStore(Store):
    def __init__(self, store: Store, table: str, *, part_way: bool):
        super().__init__(store.spark, store.folder)
        self._table = table
        self._part_way = part_way
        self._written = False

    def write_folder(
        self, name: str, folder: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        self._written |= name == self._table
        if self._written and self._part_way:
            super().write_folder(name, folder, df.sample(0.5, seed=0), buckets)
            raise InjectedFailure(f"stopped while {name} was being written")
        return super().write_folder(name, folder, df, buckets)

    @contextmanager
    def change(self, job: str | None = None, step: int = 1) -> Iterator[Transaction]:
        with super().change(job, step) as txn:
            yield txn
        if self._written:
            raise InjectedFailure(f"stopped after {self._table} was saved")


@contextmanager
def stop_after_saving(store: Store, table: str) -> Iterator[Store]:
    """Fail the job immediately after the first commit that writes to `table`."""
    with suppress(InjectedFailure):
        yield _FaultInjectingStore(store, table, part_way=False)


@contextmanager
def stop_while_writing(store: Store, table: str) -> Iterator[Store]:
    """Fail the job after writing about half of its rows for `table`, simulating a process killed mid-write."""
    with suppress(InjectedFailure):
        yield _FaultInjectingStore(store, table, part_way=True)
