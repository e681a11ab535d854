import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from attemptlake.llm import queries
from attemptlake.llm.ngram_model import is_deleted, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.windows(text)):
            for length in range(1, order + 1):
                self.grams[ngram[-length:]] += 1
                self.contexts[ngram[-length:-1]] += 1
        self.kinds = sum(len(ngram) == 1 for ngram in self.grams)

    def windows(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def events(self, text):
        for ngram in self.windows(text):
            suffixes = [
                ngram[-n:]
                for n in range(1, self.order + 1)
                if self.contexts[ngram[-n:-1]]
            ]
            estimates = [
                self.grams[suffix] / self.contexts[suffix[:-1]] for suffix in suffixes
            ]
            count_bin = (
                self.contexts[suffixes[-1][:-1]].bit_length()
                if len(suffixes) > 1
                else 0
            )
            yield (len(suffixes), count_bin), np.array(
                [1 / (self.kinds + 1), *estimates]
            )


def fit_reference_weights(events, iterations):
    weights = {}
    for _ in range(iterations):
        expected_counts = defaultdict(lambda: 1.0)
        for bucket, estimates in events:
            weighted = weights.get(bucket, 1) * estimates
            expected_counts[bucket] = (
                expected_counts[bucket] + weighted / weighted.sum()
            )
        weights = {
            bucket: counts / counts.sum() for bucket, counts in expected_counts.items()
        }
    return weights


def generate_markov_text(rng, num_words):
    """Generate text from a Markov chain in which each word has three likely successors."""
    word, words = rng.randrange(60), []
    for _ in range(num_words):
        word = (
            (word * 7 + rng.randrange(3)) % 60
            if rng.random() < 0.9
            else rng.randrange(400)
        )
        words.append(rng.choice("wW") + str(word))
    return " ".join(words)


@pytest.mark.parametrize(("order", "partitions"), [(2, 1), (3, 5)])
def test_scores_match_reference_model(spark, order, partitions):
    rng = random.Random(0)
    texts = [
        generate_markov_text(rng, rng.randint(1, 80)) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 3
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (1000, generate_markov_text(rng, 30_000)),
    ]
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    is_held_out = col("doc_id") % 4 == 0
    splits = docs.select("text", is_held_out, is_deleted(0.3)).collect()

    retained_model = ReferenceNgramModel(
        [text for text, held_out, deleted in splits if not held_out and not deleted],
        order,
    )
    tuning_texts = [
        text for text, held_out, deleted in splits if deleted and not held_out
    ]
    events = [event for text in tuning_texts for event in retained_model.events(text)]
    weights = fit_reference_weights(events, iterations=3)
    model = ReferenceNgramModel(
        [text for text, held_out, _ in splits if not held_out], order
    )
    train_tokens = model.contexts[()]

    actual = score_documents(
        docs.repartition(partitions), is_held_out, order, 0.3, 3, 2000
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        counts = [model.grams[ngram[-1:]] for ngram in model.windows(text)]
        base_score = sum(
            math.log10((count + 1) / (train_tokens + model.kinds + 1))
            for count in counts
        )
        interpolated = [
            (weights.get(bucket, 1 / len(p)) * p).sum()
            for bucket, p in model.events(text)
        ]
        assert row[2:5] == (len(counts), np.count_nonzero(counts), train_tokens)
        assert row[5:] == pytest.approx(
            (base_score, np.log10(interpolated).sum()), rel=1e-9
        )


def test_held_out_text_scores_above_shuffled_text_and_unigram_baseline(spark):
    rng = random.Random(1)
    words = generate_markov_text(rng, 300).split()
    texts = [" ".join(words), " ".join(rng.sample(words, 300))]
    texts += [generate_markov_text(rng, 80) for _ in range(300)]
    ordered, shuffled, *_ = sorted(
        score_documents(documents(spark, texts), col("doc_id") < 2).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 1.5 * ordered.score


def test_handles_empty_training_set_and_empty_input(spark):
    result = score_documents(documents(spark, ["a b", None]), lit(True))
    assert sorted(result.collect()) == [
        (0, True, 3, 0, 0, 0, 0),
        (1, True, 1, 0, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(False)).collect() == []


def test_query_matches_sql_token_counts_and_generalises(spark, medium_data):
    result = queries.language_model_scores(spark, medium_data)
    assert_agrees_with_sql(result, queries.TOKEN_COUNTS_SQL, medium_data)
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
