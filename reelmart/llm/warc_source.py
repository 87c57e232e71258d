"""Spark data source for WARC files: `spark.read.format("warc")` and `df.write.format("warc").mode("append")`.

Files are bin-packed into partitions by size. Predicates on the record type and other header columns are pushed
down: headers are parsed first, and a block is decoded only if its record matches and the schema includes
`http_head` or `payload`. Omit both columns from the read schema for a header-only scan.

Read options: `partition_bytes`; `on_damage` ("fail", or "skip" to ignore the rest of a corrupt file).
Write options: `file_bytes`; `compression` ("gzip" or "none"); `level`.
"""

import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from gzip import BadGzipFile
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.files import resolve_filesystem
from reelmart.llm.tables import MEGABYTE
from reelmart.llm.warc_records import format_record, read_records, split_block

# Headers with a dedicated column. All others go in the `headers` map, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMNS = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "file": "string",
    "http_head": "string",
    "payload": "binary",
}

_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}
_BATCH_ROWS, _BATCH_BYTES = 4096, 4 * MEGABYTE


def register_warc_source(spark: SparkSession) -> None:
    """Register the "warc" data source and enable the filter pushdown its reader requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> api.DataSourceReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or choose a new folder"
            )
        return WarcWriter(dict(self.options))


def _compile_header_filter(
    predicate: api.Filter,
) -> Callable[[dict], bool | None] | None:
    """Compile a predicate on header columns to a function with SQL null semantics, or return None if unsupported."""
    if isinstance(predicate, api.Not):
        child_filter = _compile_header_filter(predicate.child)
        return child_filter and (
            lambda row: None if (result := child_filter(row)) is None else not result
        )
    column, *nested_fields = predicate.attribute
    if nested_fields or column not in _PUSHDOWN_COLUMNS:
        return None
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return lambda row: row[column] == predicate.value
    compare = _COMPARISONS.get(type(predicate))
    if not compare:
        return None
    return lambda row: (
        None
        if None in (row[column], predicate.value)
        else compare(row[column], predicate.value)
    )


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        if unknown_columns := set(schema.names) - COLUMNS.keys():
            raise ValueError(
                f"a WARC record has no {', '.join(sorted(unknown_columns))}"
            )
        self._schema = to_arrow_schema(schema)
        self._location = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 * MEGABYTE))
        self._skips_damage = {"fail": False, "skip": True}[
            options.get("on_damage", "fail")
        ]
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._predicates = [
            predicate for predicate in filters if _compile_header_filter(predicate)
        ]
        return [
            predicate for predicate in filters if not _compile_header_filter(predicate)
        ]

    def partitions(self) -> Sequence[api.InputPartition]:
        """Bin-pack whole files into partitions, largest first. Listings skip file names starting with `_` or `.`."""
        filesystem, path = resolve_filesystem(self._location)
        input_files = [filesystem.get_file_info(path)]
        if not input_files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            input_files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(input_files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes and groups[-1]:
                groups.append([])
                remaining_bytes = self._partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, payload_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows_of(self, path: str) -> Iterator[dict]:
        row_filters = list(map(_compile_header_filter, self._predicates))
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with io.BufferedReader(
            resolve_filesystem(self._location)[0].open_input_file(path), MEGABYTE // 4
        ) as file:
            try:
                for headers, read_block in read_records(file):
                    extras = dict(headers)
                    row = {
                        column: extras.pop(name, None)
                        for column, name in header_names.items()
                    }
                    row |= {
                        "content_length": int(extras.pop("content-length")),
                        "headers": extras,
                        "file": path,
                    }
                    if all(row_filter(row) for row_filter in row_filters):
                        if needs_block:
                            row["http_head"], row["payload"] = split_block(
                                headers, read_block()
                            )
                        yield row
            except (ValueError, EOFError, BadGzipFile, zlib.error) as exc:
                if not self._skips_damage:
                    raise ValueError(f"{path} is damaged: {exc}") from exc


def _is_archive(filename: str) -> bool:
    return filename.endswith((".warc", ".warc.gz")) and not filename.startswith(
        ("_", ".")
    )


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Write rows with the reader's columns as WARC records, omitting null or missing headers.

    Tasks write uniquely named hidden files. On commit, only files from successful tasks are renamed to be visible.
    """

    def __init__(self, options: dict[str, str]):
        self._location = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 * MEGABYTE))
        self._level = {"gzip": int(options.get("level", 3)), "none": None}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, folder = resolve_filesystem(self._location)
        filesystem.create_dir(folder)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        records = (
            self._record(row)
            for batch_slice in slices
            for row in batch_slice.to_pylist()
        )
        names = []
        for first_record in records:
            names.append(
                f"part-{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", compression=None, buffer_size=MEGABYTE
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(names)

    def _record(self, row: dict) -> bytes:
        column_headers = (
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        )
        headers = {
            name: value
            for name, value in chain(column_headers, row.get("headers") or ())
            if value is not None
        }
        http_head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        return format_record(
            headers, http_head + (row.get("payload") or b""), self._level
        )

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, folder = resolve_filesystem(self._location)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")
