import numpy as np

from reelmart.llm.block_search import BlockIndex, quantize, top_k_inner_products
from tests.building import collect_sorted_rows
from tests.llm import plain

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, score string, shard string"


def test_ranking_with_ties_is_exact_across_shards_and_batches(table):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist())
    )
    vectors += [
        (300, []),
        (301, [9]),
        (302, [0, 0, 0, 1, 7]),
        *[(303, [2, 2, 2, 2])] * 2,
        (304, [2**31, -(2**30)]),
    ]
    invalid_rows = [(None, [9, 9]), (400, None), (401, [9, None]), (402, [2**40])]
    queries = vectors[::10] + [vectors[-2], vectors[-1]]
    queries_df = table(VECTORS_SCHEMA, *queries, queries[0], *invalid_rows)
    candidates_df = table(VECTORS_SCHEMA, *vectors, *invalid_rows)
    matches_df = top_k_inner_products(
        queries_df,
        candidates_df,
        5,
        skip_own_id=True,
        block_size=4,
        shard_size=70,
        batch_size=16,
    )
    assert collect_sorted_rows(matches_df) == plain.find_top_k_matches(
        queries, vectors, 5, skip_own_id=True
    )


def test_sharded_search_is_exact_with_skewed_ids(table):
    random_vectors = np.random.default_rng(1).integers(-9, 10, (1500, 3)).tolist()
    vectors = [(max(index, 500), vector) for index, vector in enumerate(random_vectors)]
    queries = vectors[500::100]
    matches_df = top_k_inner_products(
        table(VECTORS_SCHEMA, *queries),
        table(VECTORS_SCHEMA, *vectors),
        5,
        skip_own_id=True,
        shard_size=600,
    )
    assert collect_sorted_rows(matches_df) == plain.find_top_k_matches(
        queries, vectors, 5, skip_own_id=True
    )


def test_handles_fewer_than_k_candidates_and_empty_input(table):
    single_row_df = table(VECTORS_SCHEMA, (1, []))
    empty_df = table(VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_k_inner_products(single_row_df, single_row_df, 5)
    ) == [(1, 1, 1, 0)]
    assert (
        top_k_inner_products(single_row_df, single_row_df, 5, skip_own_id=True).count()
        == top_k_inner_products(empty_df, empty_df, 5).count()
        == 0
    )


def test_search_prunes_blocks_by_upper_bound():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 40, axis=0) + rng.integers(
        -3, 3, (4000, 16)
    )
    index = BlockIndex(np.arange(4000), vectors, block_size=8)
    assert (
        index.search(vectors[7], 5)[1].tolist()
        == sorted(vectors @ vectors[7], reverse=True)[:5]
    )
    assert index.blocks_scored < 20


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(table):
    df = table(
        "embedding array<float>",
        ([0.5, -0.001, None, float("nan"), float("-inf"), 1e30],),
    )
    assert df.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
