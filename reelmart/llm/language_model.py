"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted sum of the uniform distribution and the maximum-likelihood estimates of
each order. The weights depend on the frequency buckets of the token's contexts. To fit them, a subset of the
training documents is held out ("deleted") from the counts, and expectation-maximisation finds the weights
that maximise the held-out likelihood. Final scoring uses the counts from all training documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from reelmart.llm.arrays import count_true, reduce_rows
from reelmart.llm.ngram_counts import TokenBlock, CountedCorpus, CorpusTotals
from reelmart.llm.tables import Columns, checkpoint_table

# Minimum context count for each bucket, starting at bucket 1. Bucket 0 is for unseen contexts.
BUCKET_LOWER_BOUNDS = np.array([1, 2, 3, 5, 9, *(4**power for power in range(2, 11))])
MAX_ORDER = 5

_NUM_BUCKETS = len(BUCKET_LOWER_BOUNDS) + 1
# Held-out tokens are grouped by their buckets and estimates, with estimates quantized to powers of two. This bounds
# the size of the table used to fit the weights, regardless of corpus size. Each exponent is stored in one byte.
_ZERO_STEP = 255
_EM_ROUNDS, _EM_TOLERANCE = 200, 1e-4


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document `scores` and fitted weights. `weights[b2, ..., bn]` holds the weights of the uniform distribution
    and orders 1 to n, for tokens whose contexts of 1 to n - 1 words fall in those buckets.
    """

    scores: DataFrame
    weights: np.ndarray
    totals: CorpusTotals


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    held_out_modulus: int = 10,
    base_smoothing: float = 0.1,
) -> ScoredCorpus:
    """Train on the documents where `trains` is true (null counts as false), then score all documents.

    Tokens are words with A-Z lowercased, plus an end-of-document marker, so empty or null text has one token.
    Out-of-vocabulary words share one extra vocabulary entry. Each score row has `doc_id`, `trains`, `n_tokens`,
    `n_known` (tokens seen in training), `score` (the model's log10 probability) and `base_score` (the same for a
    unigram baseline with additive smoothing). Both scores are 0 if there are no training documents.
    """
    if not 1 <= order <= MAX_ORDER or held_out_modulus < 2:
        raise ValueError(
            f"the order must be from 1 to {MAX_ORDER}, and some training documents must remain"
        )
    trains = coalesce(trains, lit(False))
    is_held_out = trains & (
        pmod(xxhash64("doc_id", "text"), lit(held_out_modulus)) == 0
    )
    corpus = CountedCorpus(
        docs.select(
            "doc_id", "text", trains.alias("trains"), is_held_out.alias("is_deleted")
        ),
        order,
    )
    events = corpus.map_blocks(
        partial(_held_out_events, totals=corpus.totals), "event long, n long"
    )
    held_out = (
        checkpoint_table(events.groupBy("event").agg(F.sum("n").alias("n")))
        .toArrow()
        .sort_by("event")
    )
    weights = _fit_weights(
        held_out["event"].to_numpy(), held_out["n"].to_numpy(), order
    )
    score_fn = partial(
        _score_block, weights=weights, totals=corpus.totals, smoothing=base_smoothing
    )
    schema = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"
    return ScoredCorpus(
        corpus.map_blocks(score_fn, schema),
        weights.reshape(*[_NUM_BUCKETS] * (order - 1), -1),
        corpus.totals,
    )


def _ngram_estimates(
    counts: Iterable[np.ndarray], doc_starts: np.ndarray, n_docs: int, n_tokens: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's combined bucket index and its maximum-likelihood estimate for each order.

    A context is the (n - 1)-gram ending at the previous token. The first token's context occurs once per document.
    """
    estimates = []
    buckets = 0
    context_counts = n_tokens
    for count in counts:
        if estimates:
            buckets = buckets * _NUM_BUCKETS + np.searchsorted(
                BUCKET_LOWER_BOUNDS, context_counts, "right"
            )
        estimates.append(count / np.maximum(context_counts, 1))
        context_counts = np.roll(count, 1)
        context_counts[doc_starts] = n_docs
    return np.broadcast_to(buckets, len(estimates[0])), estimates


def _held_out_events(
    block: TokenBlock, ngram_counts: Iterator[tuple], totals: CorpusTotals
) -> Columns:
    """Count each combination of buckets and quantized estimates among the block's held-out tokens."""
    held_out = np.flatnonzero(block.per_token("is_deleted"))
    retained_counts = (
        np.subtract(*counts[indices[held_out]].T) for counts, indices in ngram_counts
    )
    doc_starts = np.flatnonzero(np.isin(held_out, block.offsets))
    retained_totals = (
        totals.documents - totals.deleted_documents,
        totals.tokens - totals.deleted_tokens,
    )
    events, estimates = _ngram_estimates(retained_counts, doc_starts, *retained_totals)
    for estimate in estimates:
        exponents = -np.log2(np.maximum(estimate, 2.0**-_ZERO_STEP))
        events = events << 8 | np.rint(exponents).astype(np.int64)
    # The lowest byte holds the uniform estimate, which is the same for all tokens.
    return np.unique(
        events << 8 | round(np.log2(totals.distinct_tokens + 1)), return_counts=True
    )


def _fit_weights(events: np.ndarray, frequencies: np.ndarray, order: int) -> np.ndarray:
    """Fit the mixture weights by expectation-maximisation, with one row per combination of buckets.

    Each row gets one pseudocount distributed by the pooled weights of all rows, which regularizes rows with little
    or no held-out data. Orders with an unseen context get zero weight, so the probabilities sum to 1.
    """
    n_rows = _NUM_BUCKETS ** (order - 1)
    buckets = events >> 8 * (order + 1)
    exponents = np.stack(
        [events >> 8 * byte_index & 0xFF for byte_index in (0, *range(order, 0, -1))],
        axis=1,
    )
    estimates = np.where(exponents == _ZERO_STEP, 0, 0.5**exponents)
    is_usable = np.ones((n_rows, order + 1), bool)
    is_usable[:, 2:] = (
        np.indices([_NUM_BUCKETS] * (order - 1)).reshape(order - 1, n_rows).T > 0
    )

    weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    for _ in range(_EM_ROUNDS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (frequencies / responsibilities.sum(axis=1))[:, None]
        expected_counts = np.stack(
            [
                np.bincount(buckets, component, n_rows)
                for component in responsibilities.T
            ],
            axis=1,
        )
        pooled_counts = is_usable * (expected_counts.sum(axis=0) + 1)
        expected_counts = expected_counts + pooled_counts / pooled_counts.sum(
            axis=1, keepdims=True
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _score_block(
    block: TokenBlock,
    ngram_counts: Iterator[tuple],
    weights: np.ndarray,
    totals: CorpusTotals,
    smoothing: float,
) -> Columns:
    counts = [counts[:, 0][indices] for counts, indices in ngram_counts]
    buckets, estimates = _ngram_estimates(
        counts, block.offsets[:-1], totals.documents, totals.tokens
    )
    vocab_size = totals.distinct_tokens + 1
    if not totals.tokens:
        estimates[0] = 1 / vocab_size
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, [1 / vocab_size, *estimates])
    )
    baseline_probs = (counts[0] + smoothing) / (totals.tokens + smoothing * vocab_size)
    return (
        block.documents.field("doc_id"),
        block.documents.field("trains"),
        block.sizes,
        block.sizes - count_true(counts[0] == 0, block.offsets),
        reduce_rows(np.add, np.log10(baseline_probs), block.offsets),
        reduce_rows(np.add, np.log10(interpolated_probs), block.offsets),
    )
