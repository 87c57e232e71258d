import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from reelmart.schemas import INPUT_TABLES, STORE_TABLES
from reelmart.session import build_local_session
from reelmart.sources.database import Database, configured_database
from tests.building import LARGE_DATA_CONF, build_arrow_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the `sf0.001`, `sf0.01` and `sf0.1` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Configure Spark so small inputs exercise the same execution paths as large datasets."""
    original_conf = {key: spark.conf.get(key) for key in LARGE_DATA_CONF}
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, `table(schema, *rows)`, where `schema` is a known table name or a DDL string."""

    def create_df(schema: str, *rows: tuple | dict) -> DataFrame:
        resolved_schema = (STORE_TABLES | INPUT_TABLES).get(
            schema
        ) or StructType.fromDDL(schema)
        return spark.createDataFrame(
            build_arrow_table(resolved_schema, rows), resolved_schema
        )

    return create_df


@pytest.fixture
def database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded database."""
    with configured_database(spark) as embedded_db:
        yield embedded_db
