from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from tests.llm.corpus import CLASHING_COLUMNS


@pytest.fixture(scope="session")
def documents(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for (doc_id, text, lang, source) rows, with extra columns to test name collisions."""

    def create_df(*rows: tuple) -> DataFrame:
        base_df = table(
            "doc_id bigint, text string, lang string, source string", *rows
        ).coalesce(2)
        extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
        return base_df.select(
            "*", length("text").cast("long").alias("n_chars"), *extra_columns
        )

    return create_df
