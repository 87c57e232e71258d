"""Tests for export, import and sync against an embedded, in-process database."""

from dataclasses import dataclass, field
from datetime import date, datetime

import pytest
from reelmart.schemas import CORE_TABLES
from reelmart.sources.database import URL_SETTING, Database, configured_database
from tests.building import collect_sorted_rows

# The creation timestamp falls in the DST gap of time zones that move their clocks forward that night.
EDGE_CASE_MOVIE = (
    -(2**63),
    "Ünï 🎬 ",
    0,
    "",
    "a ",
    "plot " * 20_000,
    "€5",
    date(1, 1, 1),
    -1,
    datetime(2019, 3, 10, 2, 30),
)


def snapshot_tables(tables):
    return {
        name: (tables[name].schema.simpleString(), collect_sorted_rows(tables[name]))
        for name in CORE_TABLES
    }


@dataclass(frozen=True)
class MiscountingDatabase(Database):
    """A database that inflates selected row counts to simulate a count mismatch after a write."""

    surplus: list[int] = field(default_factory=list)

    def count(self, spark, table):
        return super().count(spark, table) + (self.surplus.pop() if self.surplus else 0)


def test_database_url_is_read_from_spark_conf(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:derby:memory:chosen")
    with configured_database(session) as database:
        assert database.url == "jdbc:derby:memory:chosen"
