"""An optional table of pre-aggregated rating totals per movie, so reports and backfills avoid a full ratings scan.

Once the table exists, every job that adds or removes ratings updates it in the same transaction.
"""

from pyspark.sql import DataFrame

from reelmart.operators.joins import bounded_tasks, estimate_narrow_rows
from reelmart.operators.totals import merge_totals, compute_rating_totals
from reelmart.sources.store import Transaction, Store

MOVIE_TOTALS = "movie_totals"


def init_movie_totals(store: Store) -> DataFrame:
    """Build and save the totals table from all stored ratings."""
    with bounded_tasks(store.spark, store.count("ratings")), store.change() as txn:
        return txn.replace(
            MOVIE_TOTALS, compute_rating_totals(store["ratings"], "movie_id")
        )


def update_movie_totals(store: Store, txn: Transaction, new_ratings: DataFrame) -> None:
    """Incrementally update the totals table with `new_ratings`, if the table exists."""
    if MOVIE_TOTALS in store:
        current_totals = store[MOVIE_TOTALS]
        with bounded_tasks(
            store.spark, estimate_narrow_rows(current_totals, new_ratings)
        ):
            txn.replace(
                MOVIE_TOTALS,
                merge_totals(
                    current_totals,
                    compute_rating_totals(new_ratings, "movie_id"),
                    "movie_id",
                ),
            )


def movie_totals(store: Store) -> DataFrame:
    """Return `num_ratings` and `rating_sum` per `movie_id`, computing them if there is no totals table."""
    return (
        store[MOVIE_TOTALS]
        if MOVIE_TOTALS in store
        else compute_rating_totals(store["ratings"], "movie_id")
    )


def totals_source(store: Store) -> DataFrame:
    """Return the table that `movie_totals` reads."""
    return store[MOVIE_TOTALS if MOVIE_TOTALS in store else "ratings"]
