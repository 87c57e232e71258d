import pytest

from reelmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import build_edge_case_documents, generate_text
from tests.llm.plans import count_text_shuffles


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus sliding windows over one text, which form transitive near-duplicate groups."""
    words = generate_text("drifting", 1000).split()
    return build_edge_case_documents() + [
        (1000 - start, " ".join(words[start : start + 400]))
        for start in range(0, 600, 6)
    ]


@pytest.mark.parametrize("sizes", [{}, {"tile_size": 3, "lane_size": 4}])
def test_groups_match_brute_force_pairwise_comparison(documents, rows, sizes):
    fingerprints = [(doc_id, plain.fingerprint(text)) for doc_id, text in rows]
    expected_group_ids = plain.find_min_reachable_ids(fingerprints, 3)
    assert 20 < len(set(expected_group_ids)) < 90
    actual = near_duplicate_groups(documents(*rows), **sizes).collect()
    assert plain.sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == plain.sort_rows(
        (*pair, group_id) for pair, group_id in zip(fingerprints, expected_group_ids)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(documents):
    text = generate_text("copied", 80)
    expected_rows = [
        (1, None),
        (3, text),
        (3, generate_text("namesake", 80)),
        (None, generate_text("nameless", 80)),
    ]
    docs_df = documents(
        *expected_rows, (2, ""), (3, text), (4, text.upper()), (None, text)
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        documents(*expected_rows)
    )


def test_drop_near_duplicates_shuffles_text_once(documents, as_if_large):
    assert (
        count_text_shuffles(drop_near_duplicates(documents((1, "a b c"), (2, "a b c"))))
        == 1
    )
