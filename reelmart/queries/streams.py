"""Streaming jobs, each run by replaying a table in three batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from reelmart.operators.genres import genre_lists
from reelmart.operators.joins import skew_join
from reelmart.operators.listings import with_lookup_key
from reelmart.plans.totals import movie_totals
from reelmart.schemas import DETAIL_COLUMNS
from reelmart.sources.dataset import Dataset
from reelmart.streaming import ingest, live_tables, routing
from reelmart.streaming.arrivals import StreamReplay
from reelmart.streaming.sink import StoreSink


def stream_append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed ratings to the store, and return per-movie totals with the number of ratings added."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store("movies", "ratings"), "ratings")
    StreamReplay(dataset["ratings_raw"], "src_pos").run(ingest.append_ratings, sink)
    counts_before = dataset["ratings"].groupBy("movie_id").count()
    totals = movie_totals(sink.store).join(counts_before, "movie_id", "left")
    return totals.withColumn(
        "num_added", col("num_ratings") - zeroifnull("count")
    ).drop("count")


def stream_upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed movies into the store, and return all movies with their genres."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("movies", "genres", "movie_genres")
    StreamReplay(dataset["movies_raw"], "src_pos").run(
        ingest.upsert_movies, StoreSink(store, "listings")
    )
    return (
        store["movies"]
        .join(genre_lists(store["movie_genres"], store["genres"]), "movie_id", "left")
        .join(
            dataset["movies"].selectExpr("movie_id", "true AS was_stored"),
            "movie_id",
            "left",
        )
        .selectExpr(
            "movie_id",
            "title",
            "title_year",
            "director",
            "genre_list",
            "was_stored IS NULL AS is_new",
        )
    )


def stream_patch_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch movies from out-of-order provider responses, and return the patched movies."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store("movies")
    StreamReplay(dataset["provider_responses"], "hash(response_id)").run(
        ingest.patch_movies, StoreSink(store, "replies")
    )
    patched = skew_join(
        with_lookup_key(store["movies"]), ingest.reply_counts(store), "lookup_key"
    )
    return patched.select("movie_id", *DETAIL_COLUMNS, "num_replies")


def stream_pending_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer ratings until their movie arrives, and return released and pending counts per movie."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store("movies"), "holding")
    ratings_replay = StreamReplay(dataset["ratings_raw"], "src_pos", 2)
    movies_replay = StreamReplay(dataset["movies_raw"], "src_pos", 2)
    # Ratings arrive one batch ahead of movies.
    for replays in ([ratings_replay], [ratings_replay, movies_replay], [movies_replay]):
        for replay in replays:
            replay.deliver_next()
        routing.hold_early_ratings(
            ratings_replay.stream, movies_replay.stream, sink
        ).awaitTermination()
    return routing.summarize_held_ratings(sink.store)


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route ratings that are over a week late separately, and report which months they would affect."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store(), "lateness")
    StreamReplay(dataset["ratings_raw"], "src_pos").run(
        routing.route_late_ratings, sink
    )
    return routing.summarize_lateness_by_month(sink.store)


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings, and return the top 100 movies by mean rating."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store("movies"), "leaderboard")
    StreamReplay(dataset["ratings_raw"], "src_pos").run(
        live_tables.track_top_movies, sink
    )
    return live_tables.leaderboard(sink.store)


def stream_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings, and return the daily rating count and mean for each genre."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store("genres", "movie_genres"), "genre_days")
    StreamReplay(dataset["ratings_raw"], "src_pos").run(
        live_tables.track_genre_days, sink
    )
    return live_tables.genre_days(sink.store)


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ratings, and return each user's sessions. A very high event count suggests bulk rating."""
    dataset = Dataset(spark, data_dir)
    sink = StoreSink(dataset.working_store(), "sittings")
    StreamReplay(dataset["ratings_raw"], "src_pos").run(
        live_tables.track_sittings, sink
    )
    return live_tables.sittings(sink.store)
