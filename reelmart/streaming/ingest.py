"""Streaming ingestion into the store's core tables, using the same rules as the batch load.

Each micro-batch writes only new or changed rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.joins import sized, skew_join
from reelmart.operators.listings import get_valid_listings, with_lookup_key
from reelmart.operators.movies import last_non_null, get_patched_movies, upsert
from reelmart.operators.responses import extract_response_metadata
from reelmart.plans.load import save_genres, save_ratings
from reelmart.schemas import DETAIL_COLUMNS
from reelmart.sources.store import Transaction, Store
from reelmart.streaming.sink import StoreSink

RESPONSE_COUNTS = "reply_counts"


def append_ratings(ratings: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Append new ratings to the store and route the rest to `rejected_ratings`.

    Ratings are deduplicated against the stored table, so duplicates are detected however late they arrive.
    """
    store = sink.store
    return sink.start(
        ratings,
        lambda batch_df, txn: save_ratings(
            store, txn, batch_df, sink.name, store["movies"]
        ),
    )


def upsert_movies(listed: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert incoming listings into movies, genres and movie-genre links. Metadata is left to the backfill."""
    store = sink.store

    def write_batch(listings: DataFrame, txn: Transaction) -> None:
        changed_movies = upsert(store["movies"], listings).filter(
            "action IN ('inserted', 'updated')"
        )
        txn.update("movies", changed_movies, "movie_id")
        save_genres(store, txn, listings)

    return sink.start(get_valid_listings(listed), write_batch)


def patch_movies(responses: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Patch the detail columns of every movie whose lookup key matches a provider response.

    The streaming state keeps the non-null value with the highest `response_id` per key and column. A late
    response can therefore fill in a missing value but never overwrite one from a newer response.
    """
    store = sink.store
    latest_metadata = (
        extract_response_metadata(responses)
        .groupBy("lookup_key")
        .agg(
            *[last_non_null(name, "response_id") for name in DETAIL_COLUMNS],
            count("*").alias("num_replies")
        )
    )

    def write_batch(metadata: DataFrame, txn: Transaction) -> None:
        movies = store["movies"]
        patches = skew_join(
            with_lookup_key(movies).select("movie_id", "lookup_key"),
            metadata,
            "lookup_key",
        )
        txn.update("movies", get_patched_movies(movies, sized(patches)), "movie_id")
        txn.update(
            RESPONSE_COUNTS, metadata.select("lookup_key", "num_replies"), "lookup_key"
        )

    return sink.start(latest_metadata, write_batch, mode="update")


def reply_counts(store: Store) -> DataFrame:
    """Return the number of responses `patch_movies` has applied per lookup key."""
    return store.saved_or_empty(
        RESPONSE_COUNTS, "lookup_key string, num_replies bigint"
    )
