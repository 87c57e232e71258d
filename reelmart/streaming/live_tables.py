"""Aggregates maintained incrementally from a stream of ratings.

No watermarks are used, so late ratings are always counted and duplicates are always detected. Streaming state
therefore grows without bound, and the sink keeps it on disk in RocksDB.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, min_by
from pyspark.sql.streaming import StreamingQuery

from reelmart.analytics.breakdowns import genre_totals
from reelmart.analytics.reports import MIN_MOVIE_RATINGS, top_movies
from reelmart.functions.measures import has_valid_timestamp, rating_day, rounded_mean
from reelmart.operators.ratings import filter_valid_ratings
from reelmart.operators.sittings import SESSIONS_SCHEMA, update_sessions
from reelmart.operators.totals import merge_totals, compute_rating_totals
from reelmart.schemas import RATING_KEY
from reelmart.sources.store import Transaction, Store
from reelmart.streaming.sink import StoreSink

LEADERBOARD = "leaderboard"
LEADERBOARD_TOTALS = "leaderboard_totals"
GENRE_DAYS = "genre_days"
RATING_SITTINGS = "rating_sittings"


def _deduplicate_rating_stream(ratings: DataFrame) -> DataFrame:
    """Emit the first occurrence of each valid rating, for update mode. Rows with a null timestamp are all kept.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch. Aggregating keeps the first, and
    the batch timestamp, which Spark reuses on replay, shows whether the key is new.
    """
    return (
        filter_valid_ratings(ratings)
        .withColumn("batch_time", current_timestamp())
        .groupBy(
            *RATING_KEY, expr("if(rating_ts IS NULL, src_pos, NULL) AS untimed_pos")
        )
        .agg(
            min_by("rating", "src_pos").alias("rating"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new")
        .select("movie_id", "rating", "rating_ts")
    )


def track_top_movies(
    ratings: DataFrame,
    sink: StoreSink,
    *,
    k: int = 100,
    min_ratings: int = MIN_MOVIE_RATINGS
) -> StreamingQuery:
    """Maintain running rating totals and write the top `k` stored movies after each micro-batch."""
    store = sink.store

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_totals = compute_rating_totals(batch_df, "movie_id")
        prev_totals = store.saved_or_empty(LEADERBOARD_TOTALS, batch_totals.schema)
        merged_totals = merge_totals(
            prev_totals.join(batch_totals, "movie_id", "left_semi"),
            batch_totals,
            "movie_id",
        )
        written_totals = txn.update(LEADERBOARD_TOTALS, merged_totals, "movie_id")
        totals = written_totals.union(
            prev_totals.join(written_totals, "movie_id", "left_anti")
        )
        txn.replace(LEADERBOARD, top_movies(store["movies"], totals, min_ratings, k))

    return sink.start(_deduplicate_rating_stream(ratings), write_batch, mode="update")


def leaderboard(store: Store) -> DataFrame:
    """Return the leaderboard as of the last committed micro-batch."""
    schema = "place int, movie_id bigint, title string, avg_rating double, num_ratings bigint"
    return store.saved_or_empty(LEADERBOARD, schema)


def track_genre_days(ratings: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain rating totals per genre and UTC event date. Late ratings update the totals for their event date."""
    store = sink.store

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        movie_totals = compute_rating_totals(
            batch_df, "movie_id", rating_day().alias("rating_day")
        )
        batch_totals = genre_totals(
            movie_totals, store["genres"], store["movie_genres"], "rating_day"
        )
        txn.replace(
            GENRE_DAYS,
            merge_totals(
                _read_genre_day_totals(store), batch_totals, "genre", "rating_day"
            ),
        )

    return sink.start(
        _deduplicate_rating_stream(ratings.filter(has_valid_timestamp())),
        write_batch,
        mode="update",
    )


def _read_genre_day_totals(store: Store) -> DataFrame:
    return store.saved_or_empty(
        GENRE_DAYS,
        "genre string, rating_day date, num_ratings bigint, rating_sum double",
    )


def genre_days(store: Store) -> DataFrame:
    """Return the rating count and mean per genre and day as of the last committed micro-batch."""
    return _read_genre_day_totals(store).select(
        "genre", "rating_day", "num_ratings", rounded_mean().alias("avg_rating")
    )


def track_sittings(
    ratings: DataFrame, sink: StoreSink, gap_seconds: int = 1800
) -> StreamingQuery:
    """Sessionize each user's rating events, starting a new session after a gap longer than `gap_seconds`.

    A late event may extend a stored session or merge two, in which case the result replaces the originals.
    """
    store = sink.store
    events = (
        ratings.filter(has_valid_timestamp())
        .select(*RATING_KEY)
        .dropna()
        .dropDuplicates()
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.update(
            RATING_SITTINGS,
            update_sessions(sittings(store), batch_df, gap_seconds),
            "user_id",
        )

    return sink.start(events, write_batch)


def sittings(store: Store) -> DataFrame:
    """Return all user sessions as of the last committed micro-batch."""
    return store.saved_or_empty(RATING_SITTINGS, SESSIONS_SCHEMA)
