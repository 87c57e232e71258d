"""Reference implementations of the corpus operators, in pure Python, on (doc_id, text) rows."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable

import xxhash

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_TO_LOWER))


def build_ngrams(tokens: list[str], length: int) -> list[str]:
    return [
        " ".join(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def compute_base_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(build_ngrams(tokens, 3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(build_ngrams(tokens, 3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    tokens = split_lowercase_words(text)
    shingles = build_ngrams(tokens, min(shingle_words, len(tokens))) if tokens else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_min_reachable_ids(
    fingerprints: list[tuple[int | None, int]], radius: int
) -> list[int | None]:
    """For each (id, fingerprint) pair, return the minimum id in its connected component."""
    unvisited, min_ids = set(range(len(fingerprints))), {}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other
                for other in unvisited
                if (fingerprints[node][1] ^ fingerprints[other][1]).bit_count()
                <= radius
            }
            unvisited -= neighbors
            component += neighbors
        ids = [
            fingerprints[node][0]
            for node in component
            if fingerprints[node][0] is not None
        ]
        min_ids |= dict.fromkeys(component, min(ids, default=None))
    return [min_ids[index] for index in range(len(fingerprints))]


def find_duplicate_word_positions(docs: list[tuple], window: int) -> list[set[int]]:
    """For each document, return the word positions in windows that also occur in a document with a lower id."""
    min_id_by_ngram = {}
    for doc_id, text in docs:
        for ngram in build_ngrams(words(text), window) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    return [
        {
            position
            for start, ngram in enumerate(build_ngrams(words(text), window))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for position in range(start, start + window)
        }
        for doc_id, text in docs
    ]


def compute_mix_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    """Allocate `total` by weight, redistributing the excess until no source exceeds its epoch cap."""
    targets = {source: 0.0 for source in sizes if not weights[source]}
    while remaining := sizes.keys() - targets.keys():
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        over_cap = {
            source
            for source in remaining
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in over_cap or remaining
        }
    return targets


def find_top_k_matches(
    queries: list[tuple], candidates: list[tuple], k: int, skip_own_id: bool
) -> list[tuple]:
    """Return (query id, rank, candidate id, score) for the top-k inner products of (id, integer vector) rows."""
    matches = []
    for query_id, query in queries:
        eligible = [
            (candidate_id, vector)
            for candidate_id, vector in candidates
            if not (skip_own_id and candidate_id == query_id)
        ]
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in eligible
        )
        matches += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(matches)


def ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-grams of the lowercased text, padded with start tokens and one end token."""
    tokens = [" start"] * (order - 1) + split_lowercase_words(text) + [" end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
