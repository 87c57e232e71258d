"""Validation and deduplication of incoming ratings, with a reason for each rejected row."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    when,
)

from reelmart.functions.measures import has_rating
from reelmart.operators.joins import (
    SizedSkewedTable,
    bounded_tasks,
    can_broadcast,
    prefilter_by_keys,
    get_shuffle_partitions,
    skew_join,
    estimate_task_count,
)
from reelmart.operators.ordering import assign_row_numbers
from reelmart.schemas import RATING_KEY, RATINGS_RAW
from reelmart.scratch import materialize
from reelmart.session import setting

# The key columns, in the order used to bucket and sort the ratings table. With `movie_id` first, file statistics let
# a single-movie query skip most rows.
BUCKET_KEY = ["movie_id", "user_id", "rating_ts"]

_UNTIMED_DEDUP_KEY = ("user_id", "movie_id", "rating")


@dataclass(frozen=True)
class ClassifiedRatings:
    """A batch split into accepted rows (`added`) and rejected rows (`left_out`) with the first applicable `reason`.

    The reasons are `unknown_movie`, `no_user`, `no_rating` and `duplicate`.
    """

    added: DataFrame
    left_out: DataFrame


def filter_by_known_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings whose `movie_id` exists in `movies`."""
    return skew_join(
        ratings, movies.select("movie_id"), "movie_id", "left_semi"
    ).select(ratings.columns)


def filter_valid_ratings(raw: DataFrame) -> DataFrame:
    """Return the incoming rows that have a user id, a movie id and a rating."""
    return raw.filter("user_id IS NOT NULL AND movie_id IS NOT NULL").filter(
        has_rating()
    )


def classify_ratings(
    existing: DataFrame,
    raw: DataFrame,
    movies: DataFrame,
    *,
    reload: bool = False,
    buckets: int | None = None,
    raw_count: int | None = None,
) -> ClassifiedRatings:
    """Accept the valid rows of `raw` that reference `movies` and are not in `existing`, and reject the rest.

    Ratings are deduplicated by user, movie and timestamp, keeping the first version. Rows without a timestamp
    have no such key, so all are treated as new. With `reload`, for a file that may have been loaded before,
    they are accepted only beyond the number of copies already stored.

    The batch is shuffled once, by key. If `existing` has `buckets` buckets on `BUCKET_KEY`, it is not shuffled.
    `raw_count` is the row count of `raw`, if the caller has already computed it.
    """
    raw = raw.select(RATINGS_RAW.names)
    batch = SizedSkewedTable(
        raw, BUCKET_KEY, raw.count() if raw_count is None else raw_count
    )
    validated = _with_rejection_reason(raw, movies)
    existing_keys = prefilter_by_keys(existing.select(BUCKET_KEY), raw, BUCKET_KEY)
    if not reload and not batch.has_hot_keys():
        return _split_by_reason(
            _materialize_by_bucket(
                _deduplicate_by_key(validated, existing_keys, keep_others=True), buckets
            )
        )

    # A hot key's rows must not all land in one task, and a reload treats rows without a timestamp differently. So
    # each category is processed separately, and duplicate keys are collapsed map-side before the shuffle.
    with_ts, without_ts = (
        validated.filter(f"reason IS NULL AND rating_ts IS {check}")
        for check in ("NOT NULL", "NULL")
    )
    if reload:
        without_ts = _flag_stored_duplicates(
            without_ts, existing.filter("rating_ts IS NULL")
        )
    flagged = _materialize_by_bucket(
        _deduplicate_by_key(with_ts, existing_keys)
        .unionByName(
            without_ts.hint("rebalance", *BUCKET_KEY), allowMissingColumns=True
        )
        .unionByName(validated.filter("reason IS NOT NULL"), allowMissingColumns=True),
        buckets,
    )
    # Recover the collapsed rows by joining the batch to its duplicate keys, of which there are usually few.
    duplicate_keys = materialize(
        flagged.filter("versions > 1").selectExpr(*BUCKET_KEY, "src_pos AS first_pos")
    )
    duplicates = (
        batch.carried_to(with_ts).join(duplicate_keys).filter("src_pos > first_pos")
    )
    result = _split_by_reason(flagged)
    return ClassifiedRatings(
        result.added,
        result.left_out.union(duplicates.selectExpr(*RATINGS_RAW.names, "'duplicate'")),
    )


def _materialize_by_bucket(df: DataFrame, buckets: int | None) -> DataFrame:
    """Materialize `df` with one shuffle partition per bucket of the ratings table."""
    spark = df.sparkSession
    with setting(
        spark, "spark.sql.shuffle.partitions", buckets or get_shuffle_partitions(spark)
    ):
        return materialize(df)


def _split_by_reason(flagged: DataFrame) -> ClassifiedRatings:
    return ClassifiedRatings(
        flagged.filter("reason IS NULL").select(RATINGS_RAW.names),
        flagged.filter("reason IS NOT NULL").select(*RATINGS_RAW.names, "reason"),
    )


def _with_rejection_reason(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the rejection `reason` from checks that do not depend on other ratings; null for valid rows."""
    id_lookup = movies.selectExpr("movie_id", "true AS is_listed")
    is_unknown = isnull("is_listed")
    # Ids are far smaller on disk than in the hash table each task would hold, so check the row count as well.
    if not can_broadcast(id_lookup) or estimate_task_count(id_lookup.count()) > 1:
        # Even with a large catalog, the batch's unknown ids are usually few enough to broadcast.
        # Find them with an aggregation, since Spark would still broadcast the catalog for an anti join.
        all_ids = raw.selectExpr("movie_id", "false AS is_listed").union(id_lookup)
        unknown_ids = (
            all_ids.groupBy("movie_id")
            .agg(bool_or("is_listed").alias("is_listed"))
            .filter("NOT is_listed")
        )
        id_lookup = materialize(unknown_ids.withColumn("is_listed", lit(True)))
        is_unknown = isnull("movie_id") | isnotnull("is_listed")
    reason = (
        when(is_unknown, "unknown_movie")
        .when(isnull("user_id"), "no_user")
        .when(~has_rating(), "no_rating")
    )
    validated = skew_join(raw, id_lookup, "movie_id", "left").select(
        *raw.columns, reason.alias("reason")
    )
    return validated if can_broadcast(id_lookup) else materialize(validated)


def _deduplicate_by_key(
    df: DataFrame, existing_keys: DataFrame, *, keep_others: bool = False
) -> DataFrame:
    """Return the first row per key, flagged as a duplicate if the key already exists.

    Other rows are collapsed into its `versions` count, or with `keep_others` are retained with their own `reason`.
    """
    deduped = _flag_batch_duplicates(df) if keep_others else _collapse_duplicates(df)
    # Use EXISTS: an outer join would fan out on duplicate existing keys and require another aggregation.
    keys_match = reduce(
        and_,
        [col(f"stored.{name}") == col(f"firsts.{name}").outer() for name in BUCKET_KEY],
    )
    key_exists = existing_keys.alias("stored").filter(keys_match).exists()
    return deduped.alias("firsts").withColumn(
        "reason", coalesce("reason", when(key_exists, "duplicate"))
    )


def _collapse_duplicates(with_ts: DataFrame) -> DataFrame:
    deduped = with_ts.groupBy(BUCKET_KEY).agg(
        F.min("src_pos").alias("src_pos"),
        min_by("rating", "src_pos").alias("rating"),
        count("*").alias("versions"),
    )
    return deduped.withColumn("reason", lit(None).cast("string"))


def _flag_batch_duplicates(validated: DataFrame) -> DataFrame:
    """Flag valid, timestamped rows after the first of each key as duplicates.

    As in `_collapse_duplicates`, copies of the first row count as one, and a null `src_pos` yields a null rating.
    """
    key_window = Window.partitionBy(BUCKET_KEY).orderBy(
        asc_nulls_first("reason"), asc_nulls_last("src_pos")
    )
    window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_candidate = expr("reason IS NULL AND rating_ts IS NOT NULL")
    ranked = validated.withColumns(
        {
            "is_later": is_candidate & (row_number().over(window) > 1),
            "first_pos": first("src_pos").over(window),
        }
    )
    new_values = {
        "rating": when(~is_candidate | isnotnull("src_pos"), col("rating")),
        "reason": expr("if(is_later, 'duplicate', reason)"),
    }
    return (
        ranked.filter("NOT is_later OR src_pos > first_pos")
        .withColumns(new_values)
        .select(validated.columns)
    )


def _flag_stored_duplicates(without_ts: DataFrame, existing: DataFrame) -> DataFrame:
    """Flag the first n copies of each row as duplicates, where n is the number of copies in `existing`."""
    candidates = prefilter_by_keys(existing, without_ts, _UNTIMED_DEDUP_KEY)
    existing_counts = candidates.groupBy(*_UNTIMED_DEDUP_KEY).agg(
        count("*").alias("stored_copies")
    )
    numbered = assign_row_numbers(
        without_ts, ["src_pos"], "copy_no", within=_UNTIMED_DEDUP_KEY
    )
    joined = skew_join(numbered, existing_counts, _UNTIMED_DEDUP_KEY, "left")
    return joined.selectExpr(
        *RATINGS_RAW.names, "if(copy_no <= stored_copies, 'duplicate', NULL) AS reason"
    )


def classify_duplicates(
    rejected: DataFrame, existing: DataFrame, added: DataFrame
) -> DataFrame:
    """Classify each `duplicate` as `already_stored` or `repeat_in_file`.

    `kept_rating` is the retained value, and `differs` flags a changed rating that the load ignored.
    `existing` is the ratings table before `added` was inserted.
    """
    is_duplicate = col("reason") == "duplicate"
    duplicates = rejected.filter(is_duplicate)
    all_ratings = existing.selectExpr(
        *RATING_KEY, "rating", "true AS was_stored"
    ).union(added.selectExpr(*RATING_KEY, "rating", "false AS was_stored"))
    retained = (
        prefilter_by_keys(
            all_ratings.filter("rating_ts IS NOT NULL"), duplicates, RATING_KEY
        )
        .groupBy(*RATING_KEY)
        .agg(
            F.min("rating").alias("kept_rating"),
            bool_or("was_stored").alias("was_stored"),
        )
    )
    with bounded_tasks(existing.sparkSession, all_ratings.count()):
        # A row without a timestamp is a duplicate only on reload, and only if an identical row already exists.
        classified = materialize(
            skew_join(duplicates, retained, RATING_KEY, "left").selectExpr(
                *RATINGS_RAW.names,
                "if(was_stored IS FALSE, 'repeat_in_file', 'already_stored') AS reason",
                "coalesce(kept_rating, rating) AS kept_rating",
                "coalesce(rating <> kept_rating, false) AS differs",
            )
        )
    return classified.unionByName(
        rejected.filter(~is_duplicate), allowMissingColumns=True
    )
