"""The report job: write the four standard reports for a store."""

import logging
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from threading import Lock

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from reelmart.analytics import reports
from reelmart.operators.joins import bounded_tasks, estimate_narrow_rows
from reelmart.paths import SharedPath
from reelmart.plans.totals import MOVIE_TOTALS, movie_totals, totals_source
from reelmart.schemas import create_empty_df
from reelmart.scratch import materialize, scratch_scope, write_and_read
from reelmart.session import run_concurrently
from reelmart.sources.store import Store

_log = logging.getLogger(__name__)


class ReportInputs:
    """Inputs shared by all reports. Rating totals are computed once on first use, unless the store has them."""

    def __init__(self, store: Store):
        self.store = store
        self._totals: DataFrame | None = None
        self._lock = Lock()

    @property
    def totals(self) -> DataFrame:
        with self._lock:
            if self._totals is None:
                totals = movie_totals(self.store)
                self._totals = (
                    totals if MOVIE_TOTALS in self.store else materialize(totals)
                )
            return self._totals

    def size(self) -> int:
        """Estimate the input size in narrow rows. Unreadable tables are skipped so only dependent reports fail."""
        estimated_rows = 0
        for get_table in (
            itemgetter("movies"),
            itemgetter("movie_genres"),
            totals_source,
        ):
            with suppress(PySparkException, Py4JJavaError):
                estimated_rows += estimate_narrow_rows(get_table(self.store))
        return estimated_rows


@dataclass(frozen=True)
class Report:
    """A report's compute function, whose output must have a `place` column, and its overview SQL expressions."""

    compute: Callable[[ReportInputs], DataFrame]
    label: str
    average: str = "avg_rating"
    count: str = "num_ratings"


STANDARD_REPORTS = {
    "top_movie": Report(
        lambda inputs: reports.top_movies(inputs.store["movies"], inputs.totals),
        "title",
    ),
    "top_genres": Report(
        lambda inputs: reports.top_genres(
            inputs.store["genres"], inputs.store["movie_genres"], inputs.totals
        ),
        "genre",
    ),
    "top_director": Report(
        lambda inputs: reports.top_directors(inputs.store["movies"]),
        "director",
        "double(NULL)",
        "movie_count",
    ),
    "ratings_by_year": Report(
        lambda inputs: reports.ratings_by_year(inputs.store["movies"], inputs.totals),
        "string(year)",
    ),
}


@dataclass(frozen=True)
class ReportRun:
    """The results of a report job."""

    written: dict[str, DataFrame]
    """Each successful report, read back from its output directory."""
    errors: dict[str, str]
    """The error message for each failed report."""
    overview: DataFrame
    """The rows of all written reports as (`report`, `place`, `label`, `avg_rating`, `num`)."""


def run_reports(
    store: Store, folder: str, report_specs: Mapping[str, Report] = STANDARD_REPORTS
) -> ReportRun:
    """Write each report to a new subdirectory of `folder`, and the status of each to `folder/status`.

    All reports read the same store snapshot, and a failing report does not stop the others. Raises
    `FileNotFoundError` if the store is missing, and `FileExistsError` if `folder` is not empty.
    """
    spark = store.spark
    inputs = ReportInputs(store.snapshot())
    if SharedPath(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    errors = {}

    def write_report(name: str) -> DataFrame | None:
        try:
            return write_and_read(
                report_specs[name].compute(inputs), f"{folder}/{name}"
            )
        except Exception as error:
            _log.error("report %s failed: %s", name, error)
            errors[name] = str(error)
            return None

    with scratch_scope(spark), bounded_tasks(spark, inputs.size()):
        results = run_concurrently(
            spark, *[partial(write_report, name) for name in report_specs]
        )
    written = {
        name: df for name, df in zip(report_specs, results) if name not in errors
    }

    status = pa.table(
        {
            "report": list(report_specs),
            "error": pa.array(map(errors.get, report_specs), pa.string()),
        }
    )
    spark.createDataFrame(status).coalesce(1).write.parquet(f"{folder}/status")
    overview_dfs = [
        df.selectExpr(
            repr(name),
            "place",
            report_specs[name].label,
            report_specs[name].average,
            report_specs[name].count,
        )
        for name, df in written.items()
    ]
    empty_overview = create_empty_df(
        spark, "report string, place int, label string, avg_rating double, num bigint"
    )
    return ReportRun(
        written, errors, reduce(DataFrame.union, overview_dfs, empty_overview)
    )
