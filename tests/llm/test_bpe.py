import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm import bpe
from reelmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from reelmart.llm.tokenizing import tokenizer_file
from tests.building import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, build_edge_case_documents

FRAGMENTS = st.sampled_from(
    [*" \n\u00a0a'.!1\u0301Σ", "  ", "The", "'s", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join)


def assert_matches_reference_tokenizer(codec, reference, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert codec.decode(ids, offsets) == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def both(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text()
    return bpe.BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_and_decoding_arbitrary_texts_matches_reference(both, texts):
    assert_matches_reference_tokenizer(*both, texts)


def test_decoding_arbitrary_ids_matches_reference(both):
    codec, reference = both
    ids = np.append(np.random.default_rng(0).integers(0, 300, 500), 999_999).astype(
        np.uint32
    )
    assert codec.decode(ids, np.array([0, len(ids)])) == [
        reference.decode(ids.tolist(), skip_special_tokens=False)
    ]


def test_codec_supports_prefix_space_and_rejects_dropout():
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        bpe.BpeCodec(json.dumps(config)),
        Tokenizer.from_str(json.dumps(config)),
        EDGE_CASE_TEXTS,
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(config))


def test_edge_case_documents_round_trip(documents):
    path = tokenizer_file(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents(*build_edge_case_documents()), path), path
    )
    assert collect_sorted_rows(decoded_df) == plain.sort_rows(
        (doc_id, text or "") for doc_id, text in build_edge_case_documents()
    )
