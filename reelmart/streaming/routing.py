"""Streams that set arriving ratings apart: those that come before their movie, and those that come late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from reelmart.functions.measures import (
    SECONDS_PER_DAY,
    has_valid_timestamp,
    rating_month,
)
from reelmart.operators.joins import SkewedTable, skew_join
from reelmart.operators.listings import get_valid_listings
from reelmart.operators.ordering import sort_into_chunks, with_running_max
from reelmart.operators.ratings import filter_valid_ratings
from reelmart.schemas import RATINGS_RAW
from reelmart.scratch import materialize
from reelmart.sources.store import Transaction, Store
from reelmart.streaming.sink import StoreSink

ARRIVED = "arrived_movies"
RELEASED = "released_ratings"
HELD = "held_ratings"
HOLDS = "rating_holds"
ON_TIME = "on_time_ratings"
LATE = "late_ratings"
CLOCK = "rating_clock"

_DELAYED_RATINGS = StructType([*RATINGS_RAW, StructField("delay_seconds", LongType())])
_HELD_RATINGS = StructType([*RATINGS_RAW, StructField("batch_no", LongType())])


def hold_early_ratings(
    ratings: DataFrame, listed: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Release each rating once, as soon as its movie is stored or has arrived; until then it waits.

    Early ratings are appended to a table, and another notes per movie the first batch whose ratings still wait.
    A join of the two streams would keep every rating in its state for good, and all of one movie's in one task.
    """
    store = sink.store
    movie_ids = get_valid_listings(listed).select("movie_id")
    # Among usable ratings, a row without a user can only be a movie.
    arrivals = filter_valid_ratings(ratings).unionByName(
        movie_ids, allowMissingColumns=True
    )

    def save(batch: DataFrame, change: Transaction) -> None:
        known = store["movies"].select("movie_id").union(_read_arrived_movies(store))
        unseen = (
            batch.filter("user_id IS NULL")
            .select("movie_id")
            .distinct()
            .join(known, "movie_id", "left_anti")
        )
        known = known.union(change.append(ARRIVED, unseen))
        rated = SkewedTable(batch.filter("user_id IS NOT NULL"), "movie_id")
        batch_no = lit(store.steps_done(sink.job)).cast("long")
        early = change.append(
            HELD, rated.join(known, "left_anti").withColumn("batch_no", batch_no)
        )
        holds = _read_open_holds(store)
        ended = materialize(holds.join(known, "movie_id", "left_semi"))
        begun = (
            early.select("movie_id")
            .distinct()
            .join(holds, "movie_id", "left_anti")
            .withColumn("since", batch_no)
        )
        change.append(
            RELEASED,
            _read_held_ratings(store, ended).unionByName(
                rated.join(known, "left_semi")
            ),
        )
        change.update(
            HOLDS,
            begun.unionByName(ended.select("movie_id"), allowMissingColumns=True),
            "movie_id",
        )

    return sink.start(arrivals, save)


def _read_open_holds(store: Store) -> DataFrame:
    return store.saved_or_empty(HOLDS, "movie_id bigint, since bigint").filter(
        "since IS NOT NULL"
    )


def _read_held_ratings(store: Store, holds: DataFrame) -> DataFrame:
    held = skew_join(store.saved_or_empty(HELD, _HELD_RATINGS), holds, "movie_id")
    return held.filter("batch_no >= since").select(RATINGS_RAW.names)


def _read_arrived_movies(store: Store) -> DataFrame:
    return store.saved_or_empty(ARRIVED, "movie_id bigint")


def summarize_held_ratings(store: Store) -> DataFrame:
    """Per rated movie: whether it is `stored`, has `arrived` or is `missing`, and its ratings by fate."""
    released = store.saved_or_empty(RELEASED, RATINGS_RAW).selectExpr(
        "movie_id", "false AS waits"
    )
    waiting = _read_held_ratings(store, _read_open_holds(store)).selectExpr(
        "movie_id", "true AS waits"
    )
    states = (
        store["movies"]
        .selectExpr("movie_id", "true AS stored")
        .union(_read_arrived_movies(store).selectExpr("movie_id", "false"))
        .groupBy("movie_id")
        .agg(expr("if(bool_or(stored), 'stored', 'arrived') AS state"))
    )
    return (
        released.union(waiting)
        .groupBy("movie_id")
        .agg(
            count_if(~col("waits")).alias("num_released"),
            count_if("waits").alias("num_waiting"),
        )
        .join(states, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "coalesce(state, 'missing') AS state",
            "num_released",
            "num_waiting",
        )
    )


def route_late_ratings(
    ratings: DataFrame, sink: StoreSink, allowed_seconds: int = 7 * SECONDS_PER_DAY
) -> StreamingQuery:
    """Write ratings that trail the newest time seen before them by over `allowed_seconds` apart from the rest.

    A watermark moves only between batches and drops what is late. Here the clock moves with every row in
    `src_pos` order, so batch borders change nothing, and no row is lost. Implausible times are ignored.
    """
    store = sink.store

    def save(batch: DataFrame, change: Transaction) -> None:
        clock = store.saved_or_empty(CLOCK, "rating_ts bigint")
        timed = with_running_max(
            sort_into_chunks(batch, ["src_pos"]), "newest", col("rating_ts")
        )
        delay = greatest("newest", clock.agg(F.max("rating_ts")).scalar()) - col(
            "rating_ts"
        )
        delayed = materialize(
            timed.select(*batch.columns, delay.alias("delay_seconds"))
        )
        is_late = col("delay_seconds") > allowed_seconds
        change.append(ON_TIME, delayed.filter(~is_late))
        change.append(LATE, delayed.filter(is_late))
        change.replace(
            CLOCK,
            clock.union(batch.select("rating_ts")).agg(
                F.max("rating_ts").alias("rating_ts")
            ),
        )

    return sink.start(ratings.filter(has_valid_timestamp()), save)


def summarize_lateness_by_month(store: Store) -> DataFrame:
    """Per month of rating time: the ratings that came on time, those that would reopen it, and the worst delay."""
    on_time = store.saved_or_empty(ON_TIME, _DELAYED_RATINGS).withColumn(
        "late", lit(False)
    )
    late = store.saved_or_empty(LATE, _DELAYED_RATINGS).withColumn("late", lit(True))
    return (
        on_time.union(late)
        .groupBy(rating_month().alias("month_start"))
        .agg(
            count_if(~col("late")).alias("num_on_time"),
            count_if("late").alias("num_late"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
