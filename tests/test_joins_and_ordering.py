import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from reelmart.operators import ordering
from reelmart.operators.joins import (
    CachedSkewedTable,
    can_broadcast,
    prefilter_by_keys,
    skew_join,
)
from tests.building import collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(table, as_if_large, how):
    fact_df = table(
        "k bigint, v int",
        *[(7, number % 3) for number in range(60)],
        *[(None, 0)] * 30,
        (1, 1),
        (2, 2),
    )
    dim_df = table(
        "k bigint, name string",
        (7, "hot"),
        (7, "again"),
        (1, "cold"),
        (None, "null"),
        (9, "unused"),
    )
    assert collect_sorted_rows(
        skew_join(fact_df, dim_df, "k", how)
    ) == collect_sorted_rows(fact_df.join(dim_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(20_000).selectExpr("id", "if(id % 4 > 0, 7, id) AS k")
    joined_df = skew_join(fact_df, fact_df.groupBy("k").count(), "k")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 0.4 * 20_000


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_only_small_tables_are_broadcast(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert can_broadcast(small_df)
    assert not can_broadcast(large_df)
    assert prefilter_by_keys(large_df, large_df, "id") is large_df
    assert prefilter_by_keys(spark.range(5_000_000), small_df, "id").count() == 10


def test_cached_skewed_table_is_reusable_across_joins(spark, as_if_large):
    fact_df = spark.range(100).selectExpr("id % 2 AS k")
    with CachedSkewedTable(fact_df, "k") as cached_table:
        row_counts = [
            cached_table.join(spark.range(num_keys).toDF("k")).count()
            for num_keys in (1, 2, 0)
        ]
    assert row_counts == [50, 100, 0]


@pytest.fixture
def sequence():
    """Return sorted (group, position, value) rows in which one group spans several chunks."""
    rng = random.Random(0)
    return sorted(
        (rng.choice("abbbbbbbbc"), position, rng.randint(-9, 9))
        for position in range(300)
    )


@pytest.fixture
def chunked(table, as_if_large, sequence, monkeypatch):
    monkeypatch.setattr(ordering, "_CHUNK_BITS", 4)
    return ordering.sort_into_chunks(
        table("g string, position int, value int", *reversed(sequence)),
        ["g", "position"],
    )


def scan_per_group(sequence, scan_fn):
    return [
        result
        for _, rows in groupby(sequence, lambda row: row[0])
        for result in scan_fn([row[2] for row in rows])
    ]


def collect_results(df):
    return [result for *_, result in collect_sorted_rows(df, "g", "position", "result")]


def test_row_numbers_continue_across_chunks(chunked, sequence):
    expected = scan_per_group(sequence, lambda values: range(1, len(values) + 1))
    assert (
        collect_results(ordering.with_row_number(chunked, "result", ["g"])) == expected
    )
    assert collect_results(ordering.with_row_number(chunked, "result")) == list(
        range(1, 301)
    )


def test_running_sum_and_max_continue_across_chunks(chunked, sequence):
    value = col("value")
    assert collect_results(
        ordering.with_running_sum(chunked, "result", value, ["g"])
    ) == scan_per_group(sequence, accumulate)
    expected_max = scan_per_group(sequence, lambda values: accumulate(values, max))
    assert (
        collect_results(ordering.with_running_max(chunked, "result", value, ["g"]))
        == expected_max
    )


def test_consecutive_pairs_span_chunk_boundaries(chunked, sequence):
    pairs = collect_sorted_rows(ordering.get_consecutive_pairs(chunked, "value", ["g"]))
    assert Counter(pairs) == Counter(scan_per_group(sequence, pairwise))


@pytest.mark.parametrize("k", [0, 3, 150_000])
def test_top_k_handles_zero_small_and_large_k(spark, k):
    top_df = ordering.top_k(spark.range(200_000), [desc("id")], k)
    assert tuple(
        top_df.selectExpr("count(*)", "count_if(place + id = 200000)").first()
    ) == (k, k)


def test_top_k_rejects_negative_k(spark):
    with pytest.raises(ValueError):
        ordering.top_k(spark.range(1), ["id"], -1)
