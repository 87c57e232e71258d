"""Sessionization: group each user's rating events into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from reelmart.operators.joins import prefilter_by_keys

SESSIONS_SCHEMA = "user_id bigint, start_ts bigint, end_ts bigint, num_events bigint"


def update_sessions(
    sessions: DataFrame, events: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge new `events` (`user_id`, `rating_ts`) into `sessions` and return all sessions of the affected users.

    Events may arrive arbitrarily late. Those in the same `gap_seconds` time bucket always share a session, so they
    are pre-aggregated. The per-user window then sees at most two rows per bucket, even for a very active user.
    """
    event_buckets = (
        events.groupBy("user_id", expr(f"rating_ts DIV {gap_seconds} AS slot"))
        .agg(
            F.min("rating_ts").alias("start_ts"),
            F.max("rating_ts").alias("end_ts"),
            count("*").alias("num_events"),
        )
        .drop("slot")
    )
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    gap = col("start_ts") - F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    affected_sessions = prefilter_by_keys(sessions, events, "user_id").join(
        events.select("user_id").distinct(), "user_id", "left_semi"
    )
    return (
        affected_sessions.unionByName(event_buckets)
        .withColumn("opens", gap > gap_seconds)
        .withColumn("sitting", count_if("opens").over(user_window))
        .groupBy("user_id", "sitting")
        .agg(F.min("start_ts"), F.max("end_ts"), F.sum("num_events"))
        .drop("sitting")
        .toDF(*sessions.columns)
    )
