import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from attemptlake.llm import queries
from attemptlake.llm.bpe import BpeTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, evaluate_per_text, table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    *" \n\t\r\x85  　'aAtsé中Σİ́K1٣.!<|>",
    *[
        "  ",
        "'ll",
        "'S",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
    ],
]


@pytest.fixture(
    scope="module", params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY]
)
def pair(request):
    return BpeTokenizer(TOKENIZER_DIR / request.param), Tokenizer.from_file(
        str(TOKENIZER_DIR / request.param)
    )


@pytest.fixture(scope="module")
def byte_pair():
    path = TOKENIZER_DIR / queries.BYTE_VOCABULARY
    return BpeTokenizer(path), Tokenizer.from_file(str(path))


def reference_token_bytes(reference, text):
    return np.array(
        reference.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_same_ids(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    actual = tokenizer.encode_batch(pa.array(texts, pa.string())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != reference_token_bytes(reference, text)
    ] == []


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_reference(pair, texts):
    assert_same_ids(pair, texts)


def test_encode_matches_reference_across_unicode_planes(pair):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 13),
    ]
    assert_same_ids(
        pair,
        [f"a{chr(code_point)}'s {chr(code_point)}  1" for code_point in code_points],
    )


def test_encode_matches_reference_around_scan_length_threshold(pair):
    rng = random.Random(0)
    lengths = [*range(1, 70), 500, 20_000]
    assert_same_ids(pair, ["".join(rng.choices("aeht", k=n)) for n in lengths])
    assert_same_ids(pair, [char * n for n in lengths for char in "a= é"])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference(byte_pair, ids):
    tokenizer, reference = byte_pair
    decoded = tokenizer.decode_batch(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_round_trips_edge_case_and_duplicate_texts(spark, byte_pair):
    tokenizer, _ = byte_pair
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a long text, " * 1_000_000]
    assert evaluate_per_text(
        spark, texts, tokenizer.decode(tokenizer.encode("text"))
    ) == [text or "" for text in texts]


def test_handles_null_ids_and_empty_input(spark, byte_pair):
    tokenizer, _ = byte_pair
    assert (
        table(spark, [(None,)], "ids binary").select(tokenizer.decode("ids")).first()[0]
        == ""
    )
    assert documents(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads((TOKENIZER_DIR / queries.BYTE_VOCABULARY).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="isn't supported"):
        BpeTokenizer(tmp_path / "other.json")


def test_round_trip_query_hashes_ids_and_decoded_text(spark, small_data, byte_pair):
    expected = [
        (
            doc["doc_id"],
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text_bytes)),
        )
        for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
        for ids, text_bytes in [
            (reference_token_bytes(byte_pair[1], doc["text"]), doc["text"].encode())
        ]
    ]
    assert sorted(queries.bpe_round_trip(spark, small_data).collect()) == sorted(
        expected
    )
