import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from attemptlake.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_per_text,
    get_executed_plan,
    random_text,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi ne", "bb": "ß zü or ne", "cc": "да ко ра ми"}
LABELED_TEXT_SCHEMA = "text string, lang string"
ORDER = 3


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(0)
    return [
        (random_text(rng, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(8)
    ]


@pytest.fixture(scope="module")
def identifier(spark, labelled):
    ignored_rows = [(None, "dd"), ("", "ee"), ("without a label", None), labelled[0]]
    training_df = with_conflicting_columns(
        table(spark, labelled + ignored_rows, LABELED_TEXT_SCHEMA)
    )
    return language.fit(training_df, order=ORDER)


def reference_bit_costs(training_texts, text):
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * ORDER + sample.encode() for sample in training_texts):
        for pos in range(ORDER, len(data)):
            for depth in range(ORDER + 1):
                context_counts[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * ORDER + text.encode()
    for pos in range(ORDER, len(data)):
        excluded = set()
        for depth in range(ORDER, -1, -1):
            counts = {
                b: n
                for b, n in context_counts[data[pos - depth : pos]].items()
                if b not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_match_reference(identifier, labelled, window, monkeypatch):
    monkeypatch.setattr(language, "_WINDOW_BYTES", window)
    texts = [labelled[0][0], "k", "", "ne", "neß дако kalo?", *EDGE_CASE_TEXTS[2:-1]]
    training_sets = [
        [text for text, label in labelled if label == lang] for lang in SYLLABLES
    ]
    expected = [
        [reference_bit_costs(training_texts, text) for training_texts in training_sets]
        for text in texts
    ]
    assert list(identifier.trees) == list(SYLLABLES)
    np.testing.assert_allclose(identifier.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("context", [b"alo", b"zzz", b"\xff\xff\xff", b"q k"])
def test_next_byte_probabilities_sum_to_one(identifier, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-identifier.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_cases_and_long_mixed_language_text(spark, identifier):
    long_text = "kalo mine " * 100_000 + "дако рами " * 200_000
    predictions = evaluate_per_text(
        spark, [*EDGE_CASE_TEXTS, long_text], identifier.identify("text")
    )
    assert [i for i, row in enumerate(predictions) if row == ("und", 0, None)] == [
        0,
        1,
        2,
        5,
    ]
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and predictions[-1].lang_pred == "cc"
    )


def test_tie_is_broken_alphabetically_and_filtered_out(spark):
    tied_model = language.fit(
        table(spark, [("same text", "zz"), ("same text", "aa")], LABELED_TEXT_SCHEMA)
    )
    assert evaluate_per_text(spark, ["text"], tied_model.identify("text"))[0][:2] == (
        "aa",
        0.5,
    )
    assert (
        language.filter_by_language_score(
            documents(spark, ["text"]), tied_model
        ).collect()
        == []
    )


def test_rejects_text_in_unknown_script(spark, identifier):
    docs_df = documents(spark, ["kalo mine ka", "これは試験のための文です", None, "42"])
    filtered_df = language.filter_by_language_score(docs_df, identifier)
    assert filtered_df.collect() == [(0, "kalo mine ka")]
    assert get_executed_plan(filtered_df).count("apply(") == 1


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = language.fit(table(spark, [], LABELED_TEXT_SCHEMA))
    assert evaluate_per_text(spark, ["text"], untrained_model.identify("text")) == [
        ("und", 0, None)
    ]
    filtered_df = language.filter_by_language_score(
        documents(spark, [None, "42", "text"]), untrained_model
    )
    assert filtered_df.collect() == [(2, "text")]


def test_training_sample_is_bounded_and_includes_rare_language(spark):
    rng = random.Random(1)
    rows = [(random_text(rng, 10), "common") for _ in range(2000)] + [
        ("да ко " * 900, "rare")
    ]
    sample = language._sample_training_texts(
        table(spark, rows, LABELED_TEXT_SCHEMA), training_bytes=4000
    ).collect()
    assert 2000 <= sum(len(row.text) for row in sample if row.lang == "common") < 2100
    assert "rare" in {row.lang for row in sample}


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    true_labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    predictions = queries.language_id(spark, medium_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
