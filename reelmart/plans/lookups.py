"""Jobs that populate and repair the store's lookup cache."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmart.functions.titles import extract_key_title, extract_key_year
from reelmart.operators.cache import cached_keys, transient_failures
from reelmart.operators.listings import get_valid_listings, get_distinct_lookups
from reelmart.operators.responses import build_cache_entries
from reelmart.scratch import materialize
from reelmart.sources.cache_files import CacheFiles
from reelmart.sources.fetching import LOAD_POLICY, Fetcher, LookupPolicy
from reelmart.sources.providers import (
    NOT_FOUND_PAYLOAD,
    LiveProvider,
    OfflineProvider,
    Provider,
    with_constant_payload,
)
from reelmart.sources.store import Store

CACHE = "lookup_cache"


def _save_answers(
    store: Store, batches: Iterable[DataFrame], *, replacing: bool = False
) -> DataFrame:
    """Commit each batch in its own transaction so that a later failure cannot lose responses already paid for."""
    saved_batches = []
    for batch in batches:
        with store.change() as txn:
            saved_batches.append(
                txn.update(CACHE, batch, "lookup_key")
                if replacing
                else txn.append(CACHE, batch)
            )
    return reduce(DataFrame.unionByName, saved_batches)


def filter_uncached(
    store: Store, df: DataFrame, *, retry_failed: bool = False
) -> DataFrame:
    """Return the rows whose `lookup_key` is a cache miss."""
    return df.join(
        cached_keys(store[CACHE], df, retry_failed=retry_failed),
        "lookup_key",
        "left_anti",
    )


def update_cache(
    store: Store,
    lookups: DataFrame,
    provider: Provider | None,
    policy: LookupPolicy = LOAD_POLICY,
    *,
    retry_failed: bool = False,
) -> DataFrame:
    """Ensure that each of the distinct `lookups` has a cache entry, and return the new responses.

    Only uncached keys are sent to the provider; without a provider they are cached as skipped. Cached failures
    count as cache hits, except that transient failures are retried when `retry_failed` is set.
    """
    should_retry = retry_failed and provider is not None
    cache_misses = filter_uncached(store, lookups, retry_failed=should_retry)
    return _save_answers(
        store,
        (provider or OfflineProvider()).answer(cache_misses, policy),
        replacing=should_retry,
    )


def fetch_uncached(
    store: Store, raw_movies: DataFrame, fetcher: Fetcher, **limits: float
) -> DataFrame:
    """Prefetch a movie file's uncached keys from the live provider before loading it, and return the responses.

    `limits` sets the request rate, task count and timeout of the `LiveProvider`. If fetching halts, the remaining
    keys stay uncached, so a rerun (e.g. after the daily quota resets) resumes where it stopped.
    """
    lookups = get_distinct_lookups(get_valid_listings(raw_movies))
    return update_cache(
        store,
        lookups,
        LiveProvider(fetcher, **limits),
        replace(LOAD_POLICY, marks_unasked=False),
    )


def retry_failed_lookups(store: Store, provider: Provider) -> DataFrame:
    """Retry every key whose cached response is a skip, a quota error or another transient failure.

    Returns the new responses with each key's `old_status`. Malformed lookup keys are cached as not found.
    """
    key = col("lookup_key")
    failures = materialize(
        transient_failures(store[CACHE]).select(
            key,
            extract_key_title(key).alias("title"),
            extract_key_year(key).alias("title_year"),
            col("status").alias("old_status"),
        )
    )
    batches = provider.answer(
        failures.filter("title IS NOT NULL").drop("old_status"), LOAD_POLICY
    )
    malformed = failures.filter("title IS NULL")
    if not malformed.isEmpty():
        batches = chain(
            [with_constant_payload(malformed, NOT_FOUND_PAYLOAD, "none")], batches
        )
    return _save_answers(store, batches, replacing=True).join(
        failures.select(key, "old_status"), "lookup_key"
    )


def merge_logged_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Add a cache entry for each uncached key in a provider response log, and return the new entries."""
    return _save_answers(
        store, [filter_uncached(store, build_cache_entries(responses))]
    )


def import_cache(store: Store, files: CacheFiles) -> DataFrame:
    """Import the responses for uncached keys from cache files, and return them.

    Files that could not be decoded are listed in the store's `undecodable_cache_files` table.
    """
    with store.change() as txn:
        txn.replace("undecodable_cache_files", files.undecodable)
        return txn.append(CACHE, filter_uncached(store, files.answers))
