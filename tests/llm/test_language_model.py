import math
from bisect import bisect
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reelmart.llm.language_model import BUCKET_LOWER_BOUNDS, score_documents
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import build_edge_case_documents, generate_text


class ReferenceLanguageModel:
    """Interpolated n-gram model built from in-memory counts and the given weights."""

    def __init__(self, texts, order, weights):
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in plain.ngrams(text, order)
            for start in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1] + [
            " unknown"
        ]
        self.weights = weights

    def probability(self, ngram):
        suffixes = [ngram[-length:] for length in range(1, len(ngram) + 1)]
        estimates = [
            self.counts[suffix] / max(self.contexts[suffix[:-1]], 1)
            for suffix in suffixes
        ]
        buckets = tuple(
            bisect(BUCKET_LOWER_BOUNDS, self.contexts[suffix[:-1]])
            for suffix in suffixes[1:]
        )
        return self.weights[buckets] @ [1 / len(self.vocabulary), *estimates]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_and_probabilities_sum_to_one(documents, order):
    rows = build_edge_case_documents() + [
        (n, generate_text(n % 40, 60, vocabulary=30)) for n in range(100, 200)
    ]
    result = score_documents(documents(*rows), col("doc_id") % 3 != 0, order)
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = ReferenceLanguageModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train],
        order,
        result.weights,
    )
    expected = []
    for (doc_id, text), is_train in zip(rows, train_mask):
        ngrams = plain.ngrams(text, order)
        counts = np.array([model.counts[ngram[-1:]] for ngram in ngrams])
        base_score = np.log10(
            (counts + 0.1) / (model.contexts[()] + 0.1 * len(model.vocabulary))
        ).sum()
        score = sum(math.log10(model.probability(ngram)) for ngram in ngrams)
        expected.append(
            (doc_id, is_train, len(ngrams), np.count_nonzero(counts), base_score, score)
        )
    for actual_row, expected_row in zip(
        collect_sorted_rows(result.scores), plain.sort_rows(expected), strict=True
    ):
        assert actual_row == pytest.approx(expected_row)
    for context in [
        (" start", " start"),
        ("la", "la"),
        ("never", "ka"),
        ("ka", "never"),
    ]:
        assert sum(
            model.probability((*context, word)[-order:]) for word in model.vocabulary
        ) == pytest.approx(1)


def test_deleted_interpolation_favors_most_predictive_order(documents):
    # Each rare word "a0" to "a49" has a fixed successor; all other successors are random.
    rows = [
        (
            n,
            f"{generate_text(n, 40, vocabulary=4).replace('.', '')} a{n % 50} b{n % 50}",
        )
        for n in range(600)
    ]
    weights = score_documents(documents(*rows), lit(True), order=2).weights
    assert weights[bisect(BUCKET_LOWER_BOUNDS, 11), 2] > 0.95
    assert weights[0, 2] == 0


def test_handles_empty_training_set_and_empty_input(documents):
    assert collect_sorted_rows(
        score_documents(documents((1, "a b")), lit(False), 2).scores
    ) == [(1, False, 3, 0, 0.0, 0.0)]
    assert score_documents(documents(), lit(True)).scores.count() == 0
