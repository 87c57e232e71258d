"""A spy provider that records the requested lookup keys."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelmart.sources.fetching import LookupPolicy
from reelmart.sources.providers import CatalogProvider


class SpyProvider:
    def __init__(self, catalog: DataFrame):
        self._catalog = CatalogProvider(catalog)
        self.asked: list[str] = []

    def answer(self, lookups: DataFrame, policy: LookupPolicy) -> Iterator[DataFrame]:
        self.asked += sorted(row.lookup_key for row in lookups.collect())
        return self._catalog.answer(lookups, policy)
