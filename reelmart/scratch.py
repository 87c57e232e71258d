"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelmart.paths import TempFolder
from reelmart.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scope_folder: ContextVar[TempFolder | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_folder = TempFolder(spark, f"file:{tempfile.gettempdir()}", "reelmart")
    temp_folder.remove_at_exit()
    sc.setCheckpointDir(str(temp_folder))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> TempFolder:
    if scope_folder := _scope_folder.get():
        return scope_folder
    app_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if app_key not in _application_folders:
        _application_folders[app_key] = TempFolder(spark, app_key[1], "reelmart")
        _application_folders[app_key].remove_at_exit()
    return _application_folders[app_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the active scope or the application exits."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so that they do not accumulate in long-running jobs."""
    folder = TempFolder(spark, _get_scratch_folder(spark), "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def write_and_read(
    df: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, using the `spark` session if given."""
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch table.

    Unlike a cache, the table survives executor loss. It also gives Spark accurate size statistics
    for choosing join strategies, and downstream reads benefit from column pruning.
    """
    return write_and_read(df, new_scratch_path(df.sparkSession, "table"))
