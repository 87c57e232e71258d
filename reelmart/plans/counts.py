"""Per-run metrics, recorded in the store's `run_counts` table."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.sources.store import Transaction, Store

RUN_COUNTS = "run_counts"


def new_run_id() -> str:
    return uuid.uuid4().hex


def with_run_id(df: DataFrame, run_id: str) -> DataFrame:
    """Prepend a `run_id` column identifying the run that wrote the rows."""
    return df.select(lit(run_id).alias("run_id"), "*")


def count_by_condition(df: DataFrame, **conditions: str) -> DataFrame:
    """Count the rows matching each named SQL condition in a single scan, as (`measure`, `value`) rows."""
    counts = df.selectExpr(
        *[f"count_if({condition}) AS {name}" for name, condition in conditions.items()]
    )
    return counts.unpivot([], list(conditions), "measure", "value")


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return the row count of each named table as a (`measure`, `value`) row."""
    tagged = reduce(
        DataFrame.union,
        [df.select(lit(name).alias("origin")) for name, df in tables.items()],
    )
    return count_by_condition(tagged, **{name: f"origin = '{name}'" for name in tables})


def record_counts(txn: Transaction, run_id: str, *counts: DataFrame) -> None:
    """Append counts in the same transaction as the rows they describe."""
    txn.append(
        RUN_COUNTS, with_run_id(reduce(DataFrame.union, counts), run_id).coalesce(1)
    )


def run_counts(store: Store, run_id: str, metrics: Sequence[str]) -> DataFrame:
    """Return a run's recorded counts as a single row, with 0 for missing metrics."""
    stored_counts = store.saved_or_empty(
        RUN_COUNTS, "run_id string, measure string, value bigint"
    )
    metric_exprs = [
        f"coalesce(sum(value) FILTER (WHERE measure = '{name}'), 0) AS {name}"
        for name in metrics
    ]
    return stored_counts.filter(col("run_id") == run_id).selectExpr(*metric_exprs)
