import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids_after_each_stage(spark, docs_df, data_dir):
    ids, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(spark, docs_df, data_dir).checkpoint()
        ids.append(sorted(row.doc_id for row in docs_df.select("doc_id").collect()))
    return ids


def clean_documents(data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [
        doc
        for doc in docs
        if doc["doc_id"] in high_quality_ids
        and len(set(split_words(doc["text"]))) > 150
    ]


def test_each_stage_drops_only_expected_documents(spark, small_data):
    clean_rows, seen_word_sets = [], []
    for doc in clean_documents(small_data):
        words = set(split_words(doc["text"], lower=True))
        if all(
            len(words & seen_words) < len(words) / 2 for seen_words in seen_word_sets
        ):
            clean_rows.append(tuple(doc.values()))
            seen_word_sets.append(words)
    (_, text, lang, *_), (_, other_text, other_lang, *_) = clean_rows[:2]
    # The injected documents are synthetic test data.
    injected_docs = {
        **{1000 + i: (edge_case, None) for i, edge_case in enumerate(EDGE_CASE_TEXTS)},
        2000: (other_text.replace(" ", "### "), other_lang),
        3000: (text, lang),
        3001: (text + " and so on", None),
    }
    rows = (
        clean_rows
        + [clean_rows[1]]
        + [(doc_id, *values, None, None) for doc_id, values in injected_docs.items()]
    )
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))

    after_language, after_quality, after_dedup, after_packing = ids_after_each_stage(
        spark, docs_df, small_data
    )
    clean_ids = sorted(row[0] for row in clean_rows)
    assert {1000, 1001, 1002, 1005}.isdisjoint(
        after_language
    ) and 2000 in after_language
    assert after_quality == sorted([*clean_ids, clean_rows[1][0], 3000, 3001])
    assert after_dedup == clean_ids == sorted(set(after_packing))


def test_empty_input_returns_empty_output(spark, small_data):
    assert (
        ids_after_each_stage(spark, table(spark, [], DOCUMENT_SCHEMA), small_data)
        == [[]] * 4
    )


def test_run_excludes_low_quality_and_duplicate_documents(spark, small_data):
    chunks = corpus_pipeline.run(spark, small_data).collect()
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)
    packed_ids = {chunk.doc_id for chunk in chunks}
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{small_data}/labels.parquet").to_pylist()
    assert (
        len({doc["text"] for doc in docs if doc["doc_id"] in packed_ids})
        == len(packed_ids)
        > len(docs) / 2
    )
    assert packed_ids.isdisjoint(
        label["doc_id"] for label in labels if not label["quality"]
    )
