"""Additive rating aggregates: a count and a sum, which unlike a mean can be re-aggregated.

Reports aggregate ratings before joining. This shrinks the largest table before its only shuffle and
avoids join skew, since even a heavily rated movie is reduced to one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def compute_rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `num_ratings` and `rating_sum`, grouped by `keys`."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("num_ratings"), F.sum("rating").alias("rating_sum")
    )


def sum_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that sum partial totals."""
    return [
        F.sum("num_ratings").alias("num_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to the coarser grain given by `keys`."""
    return totals.groupBy(*keys).agg(*sum_totals_exprs())


def merge_totals(totals: DataFrame, other_totals: DataFrame, *keys: str) -> DataFrame:
    """Combine two totals tables, summing by `keys`."""
    return roll_up(totals.unionByName(other_totals), *keys)
