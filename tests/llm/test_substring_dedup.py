import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.substring_dedup import (
    PartitionSizes,
    find_repeated_spans,
    remove_repeated_spans,
)
from reelmart.llm.suffix_automaton import SuffixAutomaton
from reelmart.llm.words import Words
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import build_edge_case_documents, generate_text


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=4),
    st.text("abc", max_size=30),
)
def test_matching_statistics_give_longest_match_and_min_doc_id(passages, text):
    original = SuffixAutomaton.of_passages(
        pa.array(map(" ".join, passages)), -np.arange(len(passages)), window=3
    )
    automaton = SuffixAutomaton.unpacked(original.packed())
    for end, (length, state) in enumerate(
        zip(*automaton.matching_statistics(Words(pa.array([" ".join(text)])))), 1
    ):
        assert length == max(
            size
            for size in range(end + 1)
            if text[end - size : end] in "|".join(passages)
        )
        if length >= 3:
            matching_doc_ids = [
                -index
                for index, passage in enumerate(passages)
                if text[end - 3 : end] in passage
            ]
            assert automaton.first_doc[state] == min(matching_doc_ids)


def tangled_documents():
    """Generate random documents from a three-word vocabulary, so windows repeat in many different patterns."""
    rng = random.Random(0)
    return [
        (rng.randrange(100), " ".join(rng.choices("abc", k=rng.randrange(120))))
        for _ in range(80)
    ]


def documents_with_passages():
    long_text = generate_text("long", 60_000)
    boilerplate = generate_text("boilerplate", 60).split()
    boilerplate_docs = [
        (
            n,
            f"{generate_text(n, 30, 3)} {' '.join(boilerplate[n % 12 :])} {generate_text(-n, 30, 3)}",
        )
        for n in range(100, 160)
    ]
    return [
        *build_edge_case_documents(),
        *boilerplate_docs,
        (50, long_text[5000:50_000]),
        (51, "la " * 49),
        (52, "la " * 700),
    ]


@pytest.mark.parametrize(
    ("rows", "window", "sizes"),
    [
        (
            documents_with_passages,
            50,
            PartitionSizes(shard_words=2000, broadcast_bytes=25_000),
        ),
        (
            tangled_documents,
            9,
            PartitionSizes(shard_words=1000, broadcast_bytes=0, max_variants=30),
        ),
    ],
)
def test_removes_exactly_the_words_in_duplicate_windows(documents, rows, window, sizes):
    expected = []
    for (doc_id, text), removed_positions in zip(
        rows(), plain.find_duplicate_word_positions(rows(), window)
    ):
        words = plain.words(text)
        spans = list(
            zip(
                sorted(removed_positions - {pos + 1 for pos in removed_positions}),
                sorted({pos + 1 for pos in removed_positions} - removed_positions),
            )
        )
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (doc_id, len(words), len(removed_positions), spans, remaining_words)
        )
    actual = find_repeated_spans(documents(*rows()), window, sizes).collect()
    assert plain.sort_rows(
        (*row[:-1], plain.words(row.text)) for row in actual
    ) == plain.sort_rows(expected)


@pytest.mark.parametrize(
    "sizes",
    [PartitionSizes(), PartitionSizes(max_variants=1)],
    ids=["whole segments", "single windows"],
)
def test_removes_every_occurrence_of_span_from_higher_doc_ids(documents, sizes):
    passage = generate_text("block", 50)
    other_passage = generate_text("other block", 50)
    padded, other_padded = (
        f"{generate_text('before', 40)} {text} {generate_text('after', 40)}"
        for text in (passage, other_passage)
    )
    rows = [(1, "la " * 60), (2, "la " * 700), (3, passage), (4, f"{padded} {padded}")]
    rows += [(5, other_passage), (6, f"{other_padded} one"), (6, f"{other_padded} two")]
    spans_df = find_repeated_spans(documents(*rows), 50, sizes)
    assert collect_sorted_rows(spans_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 700),
        (3, 0),
        (4, 100),
        (5, 0),
        (6, 50),
        (6, 50),
    ]


def test_span_removal_preserves_remaining_whitespace_and_columns(documents):
    unchanged_rows = [
        (1, " a b c\n"),
        (4, None),
        (5, " "),
        (6, "x y z x y z"),
        (None, "a b c"),
    ]
    deduplicated_df = remove_repeated_spans(
        documents(*unchanged_rows, (2, "Top\n\na  b\tc\nend. "), (3, "a b c")),
        min_words=3,
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(*unchanged_rows, (2, "Top\n\nend. "))
    )
