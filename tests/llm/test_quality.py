import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelmart.llm.quality import evaluate_quality
from reelmart.llm.robust_covariance import (
    chi_square_quantile,
    adjusted_squared_distance,
    robust_estimates,
)
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import build_edge_case_documents, generate_text

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_statistics_and_base_rules_on_edge_case_documents(documents):
    expected = []
    for doc_id, text in build_edge_case_documents():
        counts = plain.compute_base_statistics(text)
        base_failed = counts[0] < 50 or 2 * counts[-1] > counts[0]
        expected.append((doc_id, *counts, base_failed, not base_failed))
    quality_df = evaluate_quality(documents(*build_edge_case_documents()))
    assert collect_sorted_rows(
        quality_df, "doc_id", *BASE_STAT_COLUMNS, "base_failed", "kept"
    ) == plain.sort_rows(expected)


def test_outliers_are_detected_per_cohort(documents):
    uppercase_docs = [
        (n, generate_text(n, 100).upper(), "en", "telegrams" if n < 145 else "books")
        for n in range(100, 160)
    ]
    normal_docs = [(n, generate_text(n, 100), "en", "books") for n in range(45)]
    null_source_docs = [
        (200, generate_text(200, 100), "en", None),
        (201, generate_text(201, 100).replace(" ", "### "), None, None),
    ]
    quality_rows = evaluate_quality(
        documents(*normal_docs, *uppercase_docs, *null_source_docs)
    ).collect()
    assert {row.doc_id for row in quality_rows if not row.kept} == {
        *range(145, 160),
        201,
    }
    fallback_cohorts = {
        row.doc_id: row.judged_by for row in quality_rows if row.judged_by != "source"
    }
    assert fallback_cohorts == {200: "language", 201: "corpus"}


def test_rejects_heavy_repetition_in_long_text_but_allows_one_duplicate_line_in_short_text(
    documents,
):
    # The texts and their duplicate lines are synthetic.
    line = f"\n{generate_text('line', 12)}"
    repetitive_docs = [
        (100, generate_text(100, 72) + line * 2),
        (101, generate_text(101, 1080) + line * 21),
        (102, generate_text(102, 5000)),
    ]
    quality_df = evaluate_quality(
        documents(*[(n, generate_text(n, 100)) for n in range(45)], *repetitive_docs)
    )
    assert collect_sorted_rows(
        quality_df.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(101, False)]


def test_adjusted_distance_matches_mahalanobis_with_reduced_covariance(table):
    covariance = np.array([[2, 0.5, 0.3], [0.5, 1.5, 0.6], [0.3, 0.6, 1]])
    vector = np.array([1.0, -2, 3])
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).ravel().tolist()
    schema = "vector array<double>, center array<double>, whitening array<double>"
    df = table(schema, (vector.tolist(), [0.0] * 3, whitening))
    actual = df.select(adjusted_squared_distance(3, lit(0.4), lit(0.2))).first()[0]
    assert actual == pytest.approx(
        vector @ np.linalg.solve(covariance - np.diag([0, 0.4, 0.2]), vector)
    )


def test_robust_estimates_tolerate_one_third_outliers_and_recover_covariance(table):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 4000)
    # Multivariate outliers: no component is extreme on its own.
    outliers = rng.normal([7, -4], 0.4, (2000, 2))
    cohorts = [inliers, np.vstack([inliers, outliers]), np.ones((9, 2))]
    rows = [
        (cohort, vector)
        for cohort, vectors in enumerate(cohorts)
        for vector in vectors.tolist()
    ]
    estimates = collect_sorted_rows(
        robust_estimates(
            table("cohort bigint, vector array<double>", *rows), [0.01, 0.01]
        )
    )
    centers = np.array([row[2] for row in estimates])
    whitening_matrices = np.reshape([row[3] for row in estimates], (3, 2, 2))
    assert centers == pytest.approx(np.array([[5, -2], [5, -2], [1, 1]]), abs=0.1)
    assert np.linalg.inv(
        whitening_matrices[0].T @ whitening_matrices[0]
    ) == pytest.approx(covariance, abs=0.15)
    assert (
        np.linalg.norm((outliers - centers[1]) @ whitening_matrices[1].T, axis=1).mean()
        > 5
    )
    assert whitening_matrices[2] == pytest.approx(100 * np.eye(2))


def test_chi_square_quantiles_match_tabulated_values():
    for probability, degrees_of_freedom, expected in [
        (0.5, 1, 0.455),
        (0.975, 2, 7.378),
        (0.999, 6, 22.458),
    ]:
        assert chi_square_quantile(probability, degrees_of_freedom) == pytest.approx(
            expected, abs=1e-3
        )


def test_handles_empty_input(documents):
    assert evaluate_quality(documents()).count() == 0
