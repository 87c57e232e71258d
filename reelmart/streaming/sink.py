"""A streaming sink that writes to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.scratch import new_scratch_path, scratch_scope, write_and_read
from reelmart.session import is_local_mode
from reelmart.sources.store import Transaction, Store

# Use RocksDB because state that never expires would outgrow Spark's default on-heap state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any unset config keys. A query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Spark never coalesces state partitions, and the default of 200 RocksDB instances overloads a few cores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StoreSink:
    """The target store and trigger for a streaming job.

    The checkpoint is kept in the store under `name`, so a job restarted with the same name resumes where it stopped.
    `every` sets a processing-time trigger, such as `"1 minute"`. If unset, the job processes available data and stops.
    """

    store: Store
    name: str
    every: str | None = None

    @property
    def job(self) -> str:
        """The job name under which the store tracks committed micro-batches."""
        return f"stream/{self.name}"

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, Transaction], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` for each micro-batch, committing its writes atomically with the batch number.

        Spark replays the last batch after a failure. If it was already committed, the write is skipped.
        """
        store, job = self.store, self.job

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            num_committed = store.steps_done(job)
            if batch_id < num_committed - 1:
                raise RuntimeError(
                    f"the checkpoint of {self.name} is older than the store's {num_committed} batches"
                )
            with scratch_scope(store.spark):
                # Compute even committed batches so Spark updates its state. Reading back provides size statistics.
                materialized_df = write_and_read(
                    batch_df, new_scratch_path(store.spark, "batch"), store.spark
                )
                if batch_id >= num_committed:
                    with store.change(job, batch_id + 1) as txn:
                        write_batch(materialized_df, txn)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        with _apply_state_defaults(stream.sparkSession):
            return writer.start(
                checkpointLocation=f"{store.folder}/_checkpoints/{self.name}"
            )
