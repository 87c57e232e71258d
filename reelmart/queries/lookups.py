"""Title lookups against the cache and the provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmart.operators import cache, matching, responses
from reelmart.operators.listings import get_valid_listings, get_distinct_lookups
from reelmart.operators.ordering import assign_row_numbers
from reelmart.plans import lookups
from reelmart.plans.lookups import CACHE
from reelmart.scratch import materialize
from reelmart.sources import fetching
from reelmart.sources.dataset import Dataset
from reelmart.sources.providers import CatalogProvider, replay_fetcher


def _get_delivery_lookups(dataset: Dataset) -> DataFrame:
    return get_distinct_lookups(get_valid_listings(dataset["movies_raw"]))


def probe_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the delivery's lookup keys as cache hits or misses to show what a load would need to fetch."""
    dataset = Dataset(spark, data_dir)
    return cache.probe(get_valid_listings(dataset["movies_raw"]), dataset[CACHE])


def match_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed title to a provider record with the same title and year."""
    dataset = Dataset(spark, data_dir)
    return matching.match_by_title(
        _get_delivery_lookups(dataset), dataset["provider_catalog"]
    )


def match_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keyword search hit for each listed title that has no direct title match."""
    unmatched = (
        match_by_title(spark, data_dir)
        .filter("imdb_id IS NULL")
        .drop("imdb_id", "num_matches")
    )
    catalog = Dataset(spark, data_dir)["provider_catalog"]
    return matching.match_by_search(materialize(unmatched), catalog).drop(
        "title", "title_year"
    )


def resolve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the delivery's lookups by cache, title match and search, cache new responses and return the metadata."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store(CACHE)
    requests = materialize(_get_delivery_lookups(dataset))
    sources = lookups.update_cache(
        store, requests, CatalogProvider(dataset["provider_catalog"])
    ).drop("payload")
    resolved = requests.join(sources, "lookup_key", "left").join(
        store[CACHE], "lookup_key"
    )
    return cache.parse_metadata(
        resolved.selectExpr(
            "lookup_key", "coalesce(source, 'cache') AS source", "payload"
        )
    )


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry lookups whose cached response is a transient failure and cache the new responses."""
    dataset = Dataset(spark, data_dir)
    retried = lookups.retry_failed_lookups(
        dataset.working_store(CACHE), CatalogProvider(dataset["provider_catalog"])
    )
    classified = cache.parse_metadata(cache.with_status(retried, "new_status"))
    return classified.select(
        "lookup_key", "old_status", "new_status", "source", "imdb_id"
    )


def merge_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged provider responses into the cache and return every cache entry with its origin."""
    dataset = Dataset(spark, data_dir)
    new_entries = lookups.merge_logged_responses(
        dataset.working_store(CACHE), dataset["provider_responses"]
    )
    return dataset[CACHE].withColumn("origin", lit("cache")).unionByName(new_entries)


def provider_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged lookup run, including keys resolved and calls wasted after a halting response."""
    return responses.summarize_run_health(
        Dataset(spark, data_dir)["provider_responses"]
    )


def fetch_until_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged run's title requests through the fetch queues to find where it should have halted."""
    title_calls = responses.get_first_title_calls(
        Dataset(spark, data_dir)["provider_responses"]
    )
    requests = assign_row_numbers(
        title_calls.withColumnRenamed("run_id", "queue"),
        ["response_id"],
        "place",
        within=["queue"],
    )
    fetch_results = fetching.fetch_until_halt(requests, replay_fetcher, pause=0)
    return fetch_results.selectExpr(
        "queue AS run_id", "lookup_key", "place", "fetched", "status", "payload"
    )
