"""Order-preserving, line-based reading of text files, with large files split across tasks.

A logical file is either a plain file or a `file=NAME` folder whose part files are concatenated in name order.
Spark writes the second form, which allows a file of any size to be produced in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    rtrim,
    split,
    substring_index,
    url_decode,
    when,
)

from reelmart.operators.ordering import CHUNK, SEQ
from reelmart.paths import SharedPath
from reelmart.scratch import materialize


def extract_archive(lines: DataFrame, output_dir: str, folders: Sequence[str]) -> None:
    """Extract an archive of (`file_name`, `line_no`, `line_text`) rows to files under a new `output_dir`.

    Only files in the given top-level `folders` are written. Empty folders are not created.
    """
    folder_filter = lit(False)
    for folder in folders:
        folder_filter |= col("file_name").startswith(f"{folder}/")
    selected_lines = lines.filter(folder_filter).withColumns(
        {
            "folder": substring_index("file_name", "/", 1),
            "file": split("file_name", "/", 2)[1],
        }
    )
    sort_columns = ("folder", "file", "line_no")
    sorted_lines = selected_lines.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    sorted_lines.select("folder", "file", "line_text").write.partitionBy(
        "folder", "file"
    ).text(output_dir)

    root = SharedPath(lines.sparkSession, output_dir)
    for folder in folders:
        partition_dir = root / f"folder={folder}"
        if partition_dir.exists():
            partition_dir.move_to(root / folder)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _relative_file_name(uri: Column, source: SharedPath) -> Column:
    """Return the file's path relative to the parent of `source`, such as `movies/drop-1.csv`."""
    rel_path = _percent_decode(
        regexp_extract(
            uri, rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{source.depth - 1}}}/(.*)", 1
        )
    )
    part_file_pattern = r"^(.*/)file=([^/]*)/[^/]+$"
    logical_path = _percent_decode(regexp_replace(rel_path, part_file_pattern, "$1$2"))
    return when(rel_path.rlike(part_file_pattern), logical_path).otherwise(rel_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` of every non-empty file at `path` without reading its contents."""
    source = SharedPath(spark, path).required()
    files = spark.read.format("binaryFile").load(str(source), recursiveFileLookup=True)
    return files.select(
        _relative_file_name(col("_metadata.file_path"), source).alias("file_name")
    ).distinct()


class TextFiles:
    """Reader for the non-empty lines of the file or folder at `path`. Raises `FileNotFoundError` if it is missing.

    Spark preserves line order only within an input split. The lines are therefore materialized once with a
    sequence number, and a table with one row per split records where each split starts. Joining the two gives
    each line its position, so no task has to process a whole file.

    Lines are delimited by `separator`. With `verbatim`, empty lines and trailing carriage returns are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        verbatim: bool = False,
        separator: str = "\n",
    ):
        source = SharedPath(spark, path).required()
        lines = spark.read.text(
            str(source), lineSep=separator, recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("offset"),
            (col("value") if verbatim else rtrim("value", lit("\r"))).alias("line"),
        )
        lines = lines if verbatim else lines.filter("line <> ''")
        self._lines = materialize(lines.withColumn(SEQ, monotonically_increasing_id()))

        splits = self._lines.groupBy("uri", "offset").agg(
            count("*").alias("size"), F.min(SEQ).alias("start")
        )
        global_window = Window.orderBy("file_name", "uri", "offset")
        file_window = Window.partitionBy("file_name").orderBy("uri", "offset")
        self._splits = materialize(
            splits.withColumn(
                "file_name", _relative_file_name(col("uri"), source)
            ).withColumns(
                {
                    CHUNK: row_number().over(global_window),
                    "before_in_delivery": F.sum("size").over(global_window)
                    - col("size"),
                    "before_in_file": F.sum("size").over(file_window) - col("size"),
                    "ends_part": ~lead("uri").over(file_window).eqNullSafe(col("uri")),
                }
            )
        )

    def lines(self) -> DataFrame:
        """Return a chunked table of `file_name` and `line`, with zero-based per-file `line_no` and global `src_pos`.

        `is_last` flags the last line of a plain file or part file, where the trailing separator is optional.
        """
        return self._lines.join(self._splits, ["uri", "offset"]).selectExpr(
            "file_name",
            "line",
            f"before_in_file + {SEQ} - start AS line_no",
            f"before_in_delivery + {SEQ} - start AS src_pos",
            f"ends_part AND {SEQ} - start = size - 1 AS is_last",
            CHUNK,
            SEQ,
        )

    def first_lines(self) -> DataFrame:
        """Return the `file_name` and first `line` of each file."""
        first_splits = self._splits.filter("before_in_file = 0").withColumnRenamed(
            "start", SEQ
        )
        return self._lines.join(first_splits, ["uri", "offset", SEQ]).select(
            "file_name", "line"
        )
