"""A Parquet file stream source, and a helper that replays a static table through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmart.paths import SharedPath
from reelmart.scratch import new_scratch_path
from reelmart.streaming.sink import StoreSink


def read_file_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive anywhere under `folder`.

    Files must be fully written before they are moved there. Row order is determined by file arrival across
    micro-batches, and by `src_pos` within a micro-batch.
    """
    return spark.readStream.schema(schema).parquet(folder, recursiveFileLookup=True)


class StreamReplay:
    """Replays a table as a stream of roughly equal batches, ordered by the numeric SQL expression `order`."""

    def __init__(self, df: DataFrame, order: str, num_batches: int = 3):
        spark = df.sparkSession
        folder = SharedPath(spark, new_scratch_path(spark, "replay"))
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        self._to_come = list(range(num_batches))

        quantiles = [(index + 1) / num_batches for index in self._to_come]
        upper_bounds = (
            df.agg(percentile_approx(expr(order), quantiles, 1000)).first()[0] or []
        )
        batch_index = sum(
            ((expr(order) > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
        )
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            str(self._waiting)
        )
        self._inbox.make_folder()
        self.stream = read_file_stream(spark, str(self._inbox), df.schema)

    def deliver_next(self) -> None:
        batch_index = self._to_come.pop(0)
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / str(batch_index))

    def run(
        self, job: Callable[[DataFrame, StoreSink], StreamingQuery], sink: StoreSink
    ) -> None:
        """Deliver each batch in turn, restarting `job` from its checkpoint and waiting for it to finish."""
        while self._to_come:
            self.deliver_next()
            job(self.stream, sink).awaitTermination()
