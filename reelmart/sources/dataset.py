"""Read-only datasets stored as a directory of named Parquet tables, such as `movies.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import INPUT_TABLES, STORE_TABLES
from reelmart.scratch import new_scratch_path
from reelmart.sources.store import Store
from reelmart.sources.text_files import extract_archive


class Dataset:
    """A snapshot of the store's tables together with the inputs for subsequent jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema((STORE_TABLES | INPUT_TABLES)[name]).parquet(
            self._path(name)
        )

    def working_store(self, *tables: str) -> Store:
        """Create a store in the scratch directory, seeded with `tables` from this dataset. Other tables start empty."""
        store = Store(self._spark, new_scratch_path(self._spark, "store"))
        return store.set_up(adopt={name: self._path(name) for name in tables})

    def unpack_files(self, *folders: str) -> str:
        """Extract `folders` from the `file_lines` archive and return the output directory."""
        output_dir = new_scratch_path(self._spark, "delivery")
        extract_archive(self["file_lines"], output_dir, folders)
        return output_dir

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
