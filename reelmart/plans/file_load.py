"""Load a delivery from files, with optional strict validation that rejects it if any row is invalid."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from reelmart.paths import SharedPath
from reelmart.plans.counts import new_run_id, with_run_id
from reelmart.plans.load import Delivery, load
from reelmart.plans.lookups import import_cache
from reelmart.schemas import create_empty_df
from reelmart.scratch import materialize
from reelmart.session import run_concurrently
from reelmart.sources.cache_files import read_cache_files
from reelmart.sources.csv_files import read_movie_files, read_rating_files
from reelmart.sources.providers import Provider
from reelmart.sources.store import Store
from reelmart.sources.text_files import list_files


class InputValidationError(Exception):
    """Raised when the input files fail validation; `findings` locates the invalid rows."""

    def __init__(self, findings: DataFrame):
        super().__init__("the delivery has rows that cannot be loaded")
        self.findings = findings


@dataclass(frozen=True)
class InputFiles:
    """A delivery's input paths, each a file or directory, and whether quoted CSV fields may span lines."""

    movies: str
    ratings: str
    cache: str | None = None
    multiline: bool = False


def _read_rows(spark: SparkSession, files: InputFiles) -> dict[str, DataFrame]:
    """Parse and materialize the movie and rating CSVs, keyed by path. Missing paths are skipped."""
    readers = {files.movies: read_movie_files, files.ratings: read_rating_files}

    def read_path(path: str) -> DataFrame:
        return materialize(readers[path](spark, path, multiline=files.multiline))

    existing_paths = [path for path in readers if SharedPath(spark, path).exists()]
    return dict(
        zip(
            existing_paths,
            run_concurrently(
                spark, *[partial(read_path, path) for path in existing_paths]
            ),
        )
    )


def _build_validation_report(
    spark: SparkSession, rows_by_path: dict[str, DataFrame]
) -> DataFrame:
    # Add a placeholder row (null `row_no`) per file so that files with no data rows still appear in the report.
    all_rows = create_empty_df(
        spark, "path string, file_name string, row_no bigint, problem string"
    )
    for path, df in rows_by_path.items():
        for part in (
            df.select("file_name", "row_no", "problem"),
            list_files(spark, path),
        ):
            all_rows = all_rows.unionByName(
                part.withColumn("path", lit(path)), allowMissingColumns=True
            )
    is_invalid = col("problem").isNotNull()
    findings = materialize(
        all_rows.groupBy("path", "file_name", "problem")
        .agg(
            count("row_no").alias("rows"),
            F.min(when(is_invalid, col("row_no"))).alias("first_bad_row"),
        )
        .groupBy("path", "file_name")
        .agg(
            F.sum("rows").alias("data_rows"),
            F.sum(when(is_invalid, col("rows")).otherwise(0)).alias("bad_rows"),
            F.min("first_bad_row").alias("first_bad_row"),
            min_by("problem", "first_bad_row").alias("first_problem"),
        )
    )
    load_allowed = findings.selectExpr("count(DISTINCT path) = 2 AND sum(bad_rows) = 0")
    return findings.drop("path").withColumn("load_allowed", load_allowed.scalar())


def validate(spark: SparkSession, files: InputFiles) -> DataFrame:
    """Return a validation report with one row per movie or rating file, without accessing a store.

    `load_allowed` applies to the whole delivery: it is true if both kinds of file exist and every row is valid.
    """
    return _build_validation_report(spark, _read_rows(spark, files))


def load_files(
    store: Store,
    files: InputFiles,
    provider: Provider | None = None,
    *,
    strict: bool = False,
    run_id: str | None = None,
    **options,
) -> DataFrame:
    """Import a delivery's cache files, load its CSV files, and return the counts. `options` are passed to `load`.

    Invalid rows go to the `rejected_lines` table, or raise `InputValidationError` if `strict` is set. Missing
    movie or rating files raise `FileNotFoundError`. Both errors are raised before any write to the store.
    """
    spark = store.spark
    for path in (files.movies, files.ratings):
        if list_files(spark, path).isEmpty():
            raise FileNotFoundError(f"there is no file in {path}")
    rows_by_path, cache = run_concurrently(
        spark,
        lambda: _read_rows(spark, files),
        lambda: read_cache_files(spark, files.cache) if files.cache else None,
    )
    if strict:
        findings = _build_validation_report(spark, rows_by_path)
        if not findings.first()["load_allowed"]:
            raise InputValidationError(findings)

    movies = rows_by_path[files.movies]
    ratings = rows_by_path[files.ratings]
    run_id = run_id or new_run_id()
    job_name = f"load/{run_id}/files"
    if not store.set_up().steps_done(job_name):
        if cache:
            import_cache(store, cache)
        all_rows = movies.unionByName(ratings, allowMissingColumns=True)
        rejected = all_rows.filter("problem IS NOT NULL").select(
            "file_name", "row_no", "problem", "bad_line"
        )
        with store.change(job_name) as txn:
            txn.append("rejected_lines", with_run_id(rejected, run_id))
    delivery = Delivery(
        movies.filter("problem IS NULL"), ratings.filter("problem IS NULL")
    )
    return load(store, delivery, provider, run_id=run_id, **options)
