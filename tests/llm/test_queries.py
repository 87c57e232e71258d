"""Tests for the predefined queries against a supplied dataset."""

import hashlib
import zlib
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm import queries, queries_sql
from reelmart.llm.tokenizing import tokenizer_file
from tests.building import collect_sorted_rows
from tests.llm import plain


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in ("documents", "embeddings", "pages", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: plain.sort_rows(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.mark.parametrize(
    "query",
    [queries.top_inner_products, queries.substring_dedup, queries.warc_round_trip],
)
def test_results_match_reference_sql(spark, data_dir, sql, query):
    assert collect_sorted_rows(query(spark, data_dir)) == sql(
        getattr(queries_sql, query.__name__.upper())
    )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = [(doc_id, plain.fingerprint(text)) for doc_id, text in texts.items()]
    group_ids = plain.find_min_reachable_ids(fingerprints, 3)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for (doc_id, fingerprint), group_id in zip(fingerprints, group_ids)
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected


def test_bpe_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_token_file_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_sorted_rows(queries.token_file_round_trip(spark, data_dir)) == list(
        expected
    )


def test_source_mix(spark, data_dir, texts):
    usage = queries.source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(usage["size"]) == [len(plain.words(text)) for text in texts.values()]
    assert all(usage["taken"] <= 2 * usage["size"])
    source_totals = usage.groupby("source")[["size", "taken"]].sum()
    weights = dict(zip(source_totals.index, cycle([3, 1, 2])))
    targets = plain.compute_mix_targets(
        dict(source_totals["size"]), weights, 1.5 * usage["size"].sum(), 2
    )
    assert dict(source_totals["taken"]) == pytest.approx(targets, abs=0.5)


def test_quality_outliers_match_labels(spark, data_dir, sql):
    kept_by_doc_id = dict(
        collect_sorted_rows(
            queries.quality_outliers(spark, data_dir).where("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    for label in (0, 1):
        labeled_rows = sql(f"SELECT doc_id FROM labels WHERE quality = {label}")
        predictions = [
            kept_by_doc_id[doc_id]
            for (doc_id,) in labeled_rows
            if doc_id in kept_by_doc_id
        ]
        assert predictions.count(label) > 0.98 * len(predictions)


def test_toxicity_is_predicted_for_held_out_labels(spark, data_dir, sql):
    predictions = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, data_dir).where("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = sql("SELECT doc_id, toxic FROM labels")
    outcomes = [
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels
        if doc_id in predictions
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))


def test_language_model_outperforms_baseline_on_held_out_texts(spark, data_dir):
    held_out = (
        queries.language_model_scores(spark, data_dir).where("held_out").collect()
    )
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.95 * len(
        held_out
    )
