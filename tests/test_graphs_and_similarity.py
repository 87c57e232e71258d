"""Tests that compare the distributed graph and similarity algorithms with brute-force results."""

import random
import re
import tracemalloc
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from reelmart.analytics.similarity import likely_shared_audiences, shared_audiences
from reelmart.operators import co_ratings
from reelmart.operators.co_ratings import PairCriteria, co_rating_products
from reelmart.operators.fuzzy_titles import similar_titles
from reelmart.operators.graph import connected_components, page_rank
from reelmart.queries.analytics import approx_title_matches
from reelmart.sources.dataset import Dataset
from tests.building import collect_sorted_rows

VALUES_SCHEMA = "user_id bigint, movie_id bigint, value double, raters bigint"


def test_connected_components_on_long_chain_and_star_graph(table):
    chain = random.Random(0).sample(range(500), 500)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = table(
        "a bigint, b bigint", *pairwise(chain), *star_edges, *star_edges, (3000, 3000)
    )
    expected = [(node, 0) for node in range(1, 500)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert collect_sorted_rows(connected_components(edges)) == expected


def test_page_rank_redistributes_dangling_node_scores(table):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1)]
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0.25] * 4, [0.25] * 4]
    )
    expected = np.full(4, 0.25)
    for _ in range(3):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    nodes = table("node bigint", *[(node,) for node in range(4)])
    ranked = page_rank(
        nodes,
        table("source bigint, target bigint, weight bigint", *edges),
        iterations=3,
    )
    assert [score for _, score in collect_sorted_rows(ranked)] == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def matrix():
    """Return a user-by-movie matrix with one user who rated every movie and one movie rated by every user."""
    rng = np.random.default_rng(0)
    values = rng.integers(1, 4, (120, 40)) * (rng.random((120, 40)) < 0.15)
    values[0, :] = values[:, 0] = 2
    return values.astype(float)


def compute_pairwise_dot_products(matrix, min_shared):
    shared_counts = (matrix.T > 0).astype(int) @ (matrix > 0)
    dot_products = matrix.T @ matrix
    pairs = combinations(range(matrix.shape[1]), 2)
    return [
        (a, b, shared_counts[a, b], dot_products[a, b])
        for a, b in pairs
        if shared_counts[a, b] >= min_shared
    ]


def matrix_to_df(table, matrix):
    rater_counts = np.count_nonzero(matrix, axis=0)
    return table(
        VALUES_SCHEMA,
        *[
            (user, movie, matrix[user, movie], rater_counts[movie])
            for user, movie in np.argwhere(matrix)
        ],
    )


@pytest.mark.parametrize(("min_shared", "tile_rows"), [(1, 10**6), (4, 10**6), (4, 12)])
def test_tiled_product_matches_full_matrix_product(
    table, matrix, monkeypatch, min_shared, tile_rows
):
    monkeypatch.setattr(co_ratings, "_PRODUCTS_AT_ONCE", 50)
    pairs = co_rating_products(
        matrix_to_df(table, matrix), PairCriteria(min_shared), tile_rows
    )
    assert collect_sorted_rows(pairs) == compute_pairwise_dot_products(
        matrix, min_shared
    )


def test_skewed_tile_is_aggregated_from_partial_sums(table, as_if_large):
    matrix = np.ones((300, 2))
    assert collect_sorted_rows(
        co_rating_products(
            matrix_to_df(table, matrix), PairCriteria(200, 200), tile_rows=20
        )
    ) == [(0, 1, 300, 300.0)]


def test_tile_pruning_keeps_top_k_per_movie_including_ties(table, matrix):
    all_pairs = compute_pairwise_dot_products(matrix, 2)
    retained_pairs = collect_sorted_rows(
        co_rating_products(
            matrix_to_df(table, matrix), PairCriteria(2, best_per_movie=2)
        )
    )
    assert set(retained_pairs) < set(all_pairs)
    for movie in range(matrix.shape[1]):
        movie_pairs = [pair for pair in all_pairs if movie in pair[:2]]
        second_best_score = sorted(pair[3] for pair in movie_pairs)[-2]
        assert {pair for pair in movie_pairs if pair[3] >= second_best_score} <= set(
            retained_pairs
        )


@pytest.mark.parametrize("equal_values", [False, True])
def test_dense_tile_emits_about_k_pairs_per_movie(table, monkeypatch, equal_values):
    monkeypatch.setattr(co_ratings, "_PRODUCTS_AT_ONCE", 50)
    monkeypatch.setattr(co_ratings, "_block_count", lambda values, tile_rows: 1)
    matrix = (
        np.ones((6, 200))
        if equal_values
        else 1 + np.random.default_rng(0).random((6, 200))
    )
    pairs = co_rating_products(
        matrix_to_df(table, matrix), PairCriteria(best_per_movie=2, lowest_ids_win=True)
    )
    assert 200 <= pairs.count() <= 2 * 2 * 200


def test_split_tile_pruning_keeps_top_pairs(table, monkeypatch):
    monkeypatch.setattr(co_ratings, "_block_count", lambda values, tile_rows: 2)
    matrix = np.random.default_rng(0).integers(1, 1000, (5, 200)).astype(float)
    all_pairs = compute_pairwise_dot_products(matrix, 1)
    retained_pairs = set(
        collect_sorted_rows(
            co_rating_products(
                matrix_to_df(table, matrix),
                PairCriteria(best_per_movie=1),
                tile_rows=100,
            )
        )
    )
    top_pairs = {
        max((pair for pair in all_pairs if movie in pair[:2]), key=lambda pair: pair[3])
        for movie in range(200)
    }
    assert top_pairs <= retained_pairs <= set(all_pairs)
    assert len(retained_pairs) < len(all_pairs) / 4


def test_tile_serialized_size_and_peak_memory_are_bounded():
    size, rng = 200_000, np.random.default_rng(0)
    users = rng.integers(50_000, size=size)
    movies = rng.integers(500, size=size)
    users[:2] = movies[:2] = -(2**63), 2**63 - 1
    ratings = np.rec.fromarrays(
        [users, movies, movies / 7, movies % 2 * 2 - 1], dtype=co_ratings._RATING
    )
    columns = {name: ratings[name].copy() for name in ratings.dtype.names}
    routed = pa.table(dict.fromkeys(co_ratings._ADDRESS, np.zeros(size, int)) | columns)
    packets = list(co_ratings._iter_packets(routed.to_batches(10_000)))
    assert sum(batch.nbytes for batch in packets) < 8 * size
    assert sorted(co_ratings._unpack_ratings(packets).tolist()) == sorted(
        ratings.tolist()
    )
    tracemalloc.start()
    co_ratings._split_tile_sides(co_ratings._unpack_ratings(packets))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 * size


def test_audience_size_ratio_prunes_pairs_below_but_not_at_threshold(table):
    sizes = [20, 80, 2000]
    matrix = (np.arange(max(sizes))[:, None] < sizes).astype(float)
    routed = co_ratings._route_to_tiles(
        matrix_to_df(table, matrix), 1000, 10**6, min_size_ratio=0.25
    )
    assert collect_sorted_rows(routed.groupBy("movie_id").count()) == [(0, 20), (1, 20)]
    assert collect_sorted_rows(shared_audiences(matrix_to_df(table, matrix))) == [
        (0, 1, 20, 0.25)
    ]


@pytest.mark.parametrize("fans_of_everything", [0, 12])
def test_likely_shared_audiences_have_high_recall_and_no_false_positives(
    table, fans_of_everything
):
    rng = random.Random(0)
    common_users = set(range(-fans_of_everything, 0))
    audiences = {
        n: common_users | {n // 3 * 100 + user for user in rng.sample(range(55), 24)}
        for n in range(240)
    }
    expected = {
        (a, b, len(users_a & users_b), jaccard)
        for (a, users_a), (b, users_b) in combinations(audiences.items(), 2)
        if (jaccard := len(users_a & users_b) / len(users_a | users_b)) >= 0.25
    }
    ratings = table(
        "ratings",
        *[(user, movie, 3.0) for movie, users in audiences.items() for user in users],
    )
    pairs = collect_sorted_rows(likely_shared_audiences(ratings))
    assert set(pairs) <= expected
    assert len(pairs) == len(set(pairs)) >= 0.95 * len(expected) > 50


def find_similar_titles_brute_force(movies, catalog):
    def extract_trigrams(title):
        padded_words = [
            f" {word.lower()} " for word in re.findall(r"[^\W_]+", title or "")
        ]
        return {word[i : i + 3] for word in padded_words for i in range(len(word) - 2)}

    catalog = [
        (imdb_id, extract_trigrams(title), year) for imdb_id, title, year in catalog
    ]
    return {
        (movie_id, imdb_id, similarity)
        for movie_id, title, year in movies
        if (movie_trigrams := extract_trigrams(title))
        for imdb_id, catalog_trigrams, release_year in catalog
        if not year or (release_year is not None and abs(release_year - year) <= 1)
        if (
            similarity := len(movie_trigrams & catalog_trigrams)
            / len(movie_trigrams | catalog_trigrams)
        )
        >= 0.7
    }


def test_similar_titles_match_brute_force_on_edge_cases(table, as_if_large):
    titles = [
        "The Sunken Öl Loom",
        "sunken öl loom, THE",
        "The Sunken Öl Lom",
        "Other",
        "ろ",
        "?!",
        "",
        None,
    ]
    years = [None, 0, 1, 1999, 2000, 2001, 2**31 - 1]
    rows = [(title, year) for title in titles for year in years] * 2
    movies = [(n, *row) for n, row in enumerate(rows)]
    catalog = [(f"tt{n}", *row) for n, row in enumerate(rows)]
    pairs = similar_titles(
        table("movies", *movies), table("provider_catalog", *catalog), miss_rate=1e-6
    )
    assert collect_sorted_rows(pairs, "movie_id", "imdb_id", "similarity") == sorted(
        find_similar_titles_brute_force(movies, catalog)
    )


def test_approx_title_matches_have_high_recall_and_no_false_positives(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    movies = collect_sorted_rows(
        dataset["movies"].filter("imdb_id IS NULL"), "movie_id", "title", "title_year"
    )
    expected = find_similar_titles_brute_force(
        movies,
        collect_sorted_rows(
            dataset["provider_catalog"], "imdb_id", "title", "release_year"
        ),
    )
    pairs = collect_sorted_rows(approx_title_matches(spark, data_dir))
    assert set(pairs) <= expected
    assert len(pairs) == len(set(pairs)) >= 0.98 * len(expected)
