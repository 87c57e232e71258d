"""End-to-end pipeline tests on a synthetic corpus whose only toxic term is an invented word."""

from collections import Counter

import corpus_pipeline
from reelmart.llm.tables import checkpoint_table
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, documents, table, tmp_path):
    clean = {n: generate_text(n, 80) for n in range(100)}
    toxic = {
        n: f"{generate_text(n, 40)} grozzle {generate_text(-n, 40)}"
        for n in range(100, 140)
    }
    edge_cases = {
        200: clean[1].upper(),
        201: f"{generate_text(201, 200)}\n{clean[2]}",
        202: None,
        203: "",
        None: generate_text(None, 80),
    }
    table(LABELS_SCHEMA, *[(n, int(n in toxic)) for n in range(135)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (n, text, None, None if not n else f"s{n % 2}")
        for n, text in (clean | toxic | edge_cases).items()
    ]
    results = [documents(*rows, rows[0])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_table(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    _, non_toxic, deduplicated, spans_removed, mixed = (
        collect_sorted_rows(result, "doc_id", "text") for result in results[:-1]
    )
    assert non_toxic == plain.sort_rows([*(clean | edge_cases).items(), (0, clean[0])])
    assert deduplicated == plain.sort_rows(
        pair for pair in (clean | edge_cases).items() if pair[0] not in (200, 203)
    )
    assert dict(spans_removed) == dict(deduplicated) | {
        201: f"{generate_text(201, 200)}\n"
    }
    assert sum(len(plain.words(text)) for _, text in mixed) == 1.5 * (101 * 80 + 200)
    assert max(Counter(doc_id for doc_id, _ in mixed).values()) == 2
    assert collect_sorted_rows(results[-1].filter("n_tokens > 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


def test_handles_empty_corpus(spark, documents, table, tmp_path):
    documents().write.parquet(f"{tmp_path}/documents.parquet")
    table(LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
