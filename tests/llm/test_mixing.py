from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelmart.llm.mixing import (
    mix_sources,
    weights_by_source,
    permute_index,
    cyclic_weights,
)
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.plans import count_text_shuffles

# Each word encodes its document id and its position in that document.
ROWS = [
    *[
        (
            n,
            "\n".join(f"{n}:{pos}" for pos in range(n % 37)),
            "en",
            "aaaaaabbbZZé"[n % 12],
        )
        for n in range(240)
    ],
    *[(500, "500:0 500:1", None, None)] * 2,
    (501, " ".join(f"501:{pos}" for pos in range(3000)), "en", "b"),
    (None, "None:0", "en", "a"),
    (502, None, "en", "wordless"),
]


def run_mix_sources(docs_df):
    return mix_sources(
        docs_df,
        cyclic_weights([3, 1, 2]),
        budget=1.5,
        max_epochs=2,
        block_words=16,
        shard_blocks=100,
    )


@pytest.fixture(scope="module")
def mixture(documents):
    return run_mix_sources(documents(*ROWS))


def test_sampled_word_count_matches_capped_target_per_source(mixture):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, _, source in ROWS:
        source_sizes[source] += len(plain.words(text))
    weights = {"Z": 3, "a": 1, "b": 2, "wordless": 3, "é": 1, None: 2}
    targets = plain.compute_mix_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )
    usage = mixture.usage().collect()
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in ROWS)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.size * (row.target >= row.source_size) <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_documents_and_usage_are_consistent(mixture):
    blocks = mixture.blocks().collect()
    docs = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        word for row in docs for word in plain.words(row.text)
    )
    assert word_counts.total() == sum(row.taken for row in mixture.usage().collect())
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * 5
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert all(
        row.n_chars == len(row.text) and row.__fields__ == mixture.docs.columns
        for row in docs
    )
    assert {row[1] for row in ROWS if row[1]} <= {row.text for row in docs}

    first_shard_counts = Counter(block.source for block in blocks if block.shard == 0)
    for source, count in Counter(block.source for block in blocks).items():
        assert first_shard_counts[source] == pytest.approx(
            100 * count / len(blocks), abs=15
        )


def test_documents_output_shuffles_text_once(mixture, as_if_large):
    assert count_text_shuffles(mixture.documents()) == 1


def test_mix_is_independent_of_input_order(documents, mixture):
    assert collect_sorted_rows(
        run_mix_sources(documents(*reversed(ROWS)).repartition(3)).blocks(),
        "shard",
        "slot",
        "tokens",
    ) == collect_sorted_rows(mixture.blocks(), "shard", "slot", "tokens")


def test_unweighted_source_is_excluded_even_when_others_are_exhausted(documents):
    docs_df = documents((1, "a b", None, "wanted"), (2, "c d e", None, "other"))
    usage_df = mix_sources(
        docs_df, weights_by_source({"wanted": 1}), budget=9, max_epochs=3
    ).usage()
    assert collect_sorted_rows(usage_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]


@pytest.mark.parametrize("size", [1, 2, 97])
def test_permute_index_yields_each_index_once(spark, size):
    permuted_rows = (
        spark.range(size)
        .select([permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)])
        .collect()
    )
    first, second = zip(*permuted_rows)
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or tuple(range(size)) != first != second
