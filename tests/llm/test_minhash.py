import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from attemptlake.llm import minhash, queries
from attemptlake.llm.minhash import SimilarityConfig
from attemptlake.llm.ragged import offsets_from_lengths
from attemptlake.operators.salting import BROADCAST_ROWS_CONF
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    random_text,
    setting,
    table,
    with_conflicting_columns,
    split_words,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force_dedup(texts: dict, shingle_size=3, threshold_pct=85):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(1, len(words) - shingle_size + 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    roots = components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def sketch(sets, size):
    return minhash.compute_sketches(
        np.concatenate(sets), offsets_from_lengths(list(map(len, sets))), size
    )


def test_sketch_fills_every_bin_and_union_is_elementwise_minimum():
    items = np.random.default_rng(0).integers(0, 1 << 63, 5000, np.uint64)
    sets = [items[:1], items[1:40], items[:40], items]
    sketches = sketch(sets, 64)
    assert (sketches >> 48).max() < 128 and (sketches[3] >> 48).max() == 0
    assert (sketches[2] == sketches[:2].min(axis=0)).all()
    assert (sketches == np.vstack([sketch([item_set], 64) for item_set in sets])).all()


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_jaccard_estimate_is_unbiased_and_within_standard_minhash_variance(size):
    unions = np.random.default_rng(size).integers(0, 1 << 63, (400, size), np.uint64)
    left = sketch(unions[:, : size * 3 // 4], 128)
    right = sketch(unions[:, size // 4 :], 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 1.2 * 0.25 / 128


def test_band_width_is_derived_from_threshold():
    assert (SimilarityConfig().band_width, TRIGRAM_SIMILARITY.band_width) == (6, 7)
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, sketch_size=8)


def test_matches_brute_force_on_boundaries_chains_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    chain = [random_text(rng, 200)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    at_threshold = [
        " ".join(f"a{i}" for i in range(num_words)) for num_words in (102, 87)
    ]
    below_threshold = [
        " ".join(f"b{i}" for i in range(num_words)) for num_words in (102, 86)
    ]
    long_text = random_text(rng, 400_000, " ".join(f"s{i}" for i in range(50)))
    shared_prefix = [long_text, long_text[:1_000_000], long_text + " more"]
    texts = [
        *chain,
        *at_threshold,
        *below_threshold,
        *EDGE_CASE_TEXTS * 2,
        "ONE two",
        "É",
        "é",
        *shared_prefix,
    ]
    rng.shuffle(texts)
    result = minhash.near_duplicates(
        with_conflicting_columns(documents(spark, texts)), TRIGRAM_SIMILARITY
    )
    assert sorted(result.collect()) == brute_force_dedup(dict(enumerate(texts)))


def test_splitting_skewed_buckets_across_tiles_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_BUCKET_ROWS_PER_SALT", 20)
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    outliers = [apply_random_edits(rng, base_text, 5) for _ in range(40)]
    texts = [base_text] * 150 + [
        apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(150)
    ]
    texts += outliers + [apply_random_edits(rng, outlier, 2) for outlier in outliers]
    texts += [f"{passage} {random_text(rng, rng.randint(2, 20))}" for _ in range(100)]
    rng.shuffle(texts)
    with setting(spark, BROADCAST_ROWS_CONF, 0):
        result = minhash.near_duplicates(
            documents(spark, texts), TRIGRAM_SIMILARITY, block_weight=8000
        )
    assert sorted(result.collect()) == brute_force_dedup(dict(enumerate(texts)))


def test_texts_sharing_only_a_passage_produce_no_tile_rows(spark, monkeypatch):
    passage = random_text(random.Random(3), 100)
    texts = [
        " ".join([passage, *(f"own{doc_id}.{i}" for i in range(12))])
        for doc_id in range(1500)
    ]
    open_tiles = minhash._CandidateVerifier._open_tiles
    tile_row_counts = []

    def open_tiles_spy(*args):
        tile_row_counts.append((rows := open_tiles(*args)).count())
        return rows

    monkeypatch.setattr(minhash._CandidateVerifier, "_open_tiles", open_tiles_spy)
    result = minhash.near_duplicates(
        documents(spark, texts), TRIGRAM_SIMILARITY, block_weight=50_000
    )
    assert tile_row_counts == [0] and result.filter("kept").count() == 1500


def test_dedup_keeps_one_unchanged_row_per_component(spark):
    rng = random.Random(2)
    text = random_text(rng, 200)
    other = random_text(rng, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(rng, text, 1)),
        (8, other),
        (9, None),
        (None, text),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    deduplicated = minhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, text), (5, text), (8, other), (9, None)]
    assert [row[:2] for row in deduplicated.orderBy("doc_id").collect()] == expected


def test_dedup_keeps_distinct_texts_with_the_same_id(spark):
    rng = random.Random(4)
    text = random_text(rng, 200)
    other = random_text(rng, 200)
    docs = table(
        spark,
        [(5, text), (5, other), (5, other), (6, other)],
        "doc_id long, text string",
    )
    assert sorted(minhash.drop_near_duplicates(docs).collect()) == sorted(
        [(5, text), (5, other)]
    )


def test_duplicate_id_does_not_merge_components(spark):
    rng = random.Random(5)
    text, other, third = (random_text(rng, 200) for _ in range(3))
    originals = [
        (2, apply_random_edits(rng, text, 1)),
        (3, apply_random_edits(rng, other, 1)),
        (5, third),
    ]
    docs = table(spark, [*originals, (5, text), (5, other)], "doc_id long, text string")
    result = minhash.near_duplicates(docs).select("doc_id", "component_id")
    assert sorted(result.collect()) == [(2, 2), (3, 3), (5, 2), (5, 3), (5, 5)]
    assert sorted(minhash.drop_near_duplicates(docs).collect()) == originals


def test_empty_input_returns_no_rows(spark):
    assert minhash.near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    expected = brute_force_dedup({doc["doc_id"]: doc["text"] for doc in docs})
    assert sorted(queries.minhash_dedup(spark, medium_data).collect()) == expected
