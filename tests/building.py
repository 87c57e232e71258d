"""Helpers for building small test inputs and collecting results."""

import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LOOKUPS_SCHEMA = "lookup_key string, title string, title_year int"

# Disable automatic broadcast joins and partition coalescing, and force many input splits per file.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.shuffle.partitions": "4",
}


def build_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def build_success_response(imdb_id: str | None = None, **fields: str) -> str:
    """Build the JSON body of a successful provider response."""
    return json.dumps({"Response": "True", "imdbID": imdb_id, **fields})


def failed(error: str, **fields: str) -> str:
    return json.dumps({"Response": "False", "Error": error, **fields})


def write_files(folder: Path, contents_by_name: dict[str, str]) -> None:
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
