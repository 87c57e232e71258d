"""Validate the built-in queries against their DuckDB reference SQL."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from tests.building import LARGE_DATA_CONF
from tests.comparing import assert_matches_sql
from tests.odd_data import generate_edge_case_tables, write_dataset
from tests.query_catalog import QUERIES, SQL

FILE_BASED_QUERIES = ("read_movie_files", "read_rating_files", "load_from_files")


@dataclass
class QueryResults:
    data_dir: str
    is_empty: bool
    by_query: dict[str, Future]


@pytest.fixture(scope="module", params=["supplied", "odd_as_if_large", "empty"])
def results(request, spark, data_dir, tmp_path_factory) -> Iterator[QueryResults]:
    """Run the selected queries on one dataset, concurrently because small jobs spend most of their time waiting."""
    spark_conf = {}
    if request.param == "odd_as_if_large":
        data_dir = write_dataset(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        )
        spark_conf = LARGE_DATA_CONF | {
            "spark.sql.session.timeZone": "America/Los_Angeles"
        }
    elif request.param == "empty":
        data_dir = write_dataset(tmp_path_factory.mktemp("empty"), {})

    def run_query(query: Callable) -> pa.Table:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_result
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, query)
            for name, query in QUERIES.items()
            if name in selected
        }
        yield QueryResults(data_dir, request.param == "empty", futures)


@pytest.mark.parametrize("name", QUERIES)
def test_result(results, name):
    future = results.by_query[name]
    if results.is_empty and name in FILE_BASED_QUERIES:
        assert isinstance(future.exception(), FileNotFoundError)
        return
    assert future.result().num_rows > 0 or results.is_empty
    if name in SQL:
        assert_matches_sql(future.result(), SQL[name], results.data_dir)
    elif results.is_empty:
        assert future.result().num_rows == 0


def test_only_approx_and_model_queries_lack_reference_sql():
    for name in QUERIES.keys() - SQL.keys():
        assert name.startswith("approx_") or QUERIES[name].__module__.endswith(
            ".models"
        )
