"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates the maximum-likelihood estimates of all orders with a uniform
distribution (Jelinek and Mercer, 1980). Weights are bucketed by the length of the longest observed
context and the log2 of its count. They are learned by expectation-maximisation on the *deleted*
split, a subset of the training documents that is excluded from the counts during fitting. Scoring
then uses the counts of all training documents.

The counts grow with the corpus, so they are never pruned, broadcast or collected. Documents are
batched into *chunks*, and n-grams are partitioned into *shards* by their 64-bit hashes. Each chunk
sends each shard one packed request row with its distinct n-grams and their local counts. The shard
aggregates them and responds with the totals in the same order. A chunk sends each n-gram once,
regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from attemptlake.llm.ragged import (
    from_binary,
    offsets_from_lengths,
    row_sums,
    to_binary,
)
from attemptlake.llm.shuffles import with_shuffle_cleanup
from attemptlake.llm.texts import (
    MEGABYTE,
    as_text,
    dictionary_encode_words,
    ngram_hashes,
    slices,
    split_words,
)
from attemptlake.workspace import ScratchDir, checkpoint_df

# Chunk roles: always counted, counted except while fitting weights, or held out (never counted).
_COUNTED, _DELETED, _UNSEEN = range(3)

_END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)
_CHUNK_BYTES = 7 * MEGABYTE
_COUNT_BUCKETS = 64
_LARGE_COUNT = 255

_CHUNK_SCHEMA = (
    "role int, doc_ids array<long>, lengths array<long>, words binary, tokens binary"
)
_COUNTS_SCHEMA = "small_counts binary, large_counts binary"
_REQUEST_SCHEMA = f"shard long, chunk long, role int, grams binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = (
    f"final boolean, shard long, chunk long, {_COUNTS_SCHEMA}, tokens long, kinds long"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

# Rows can be several megabytes, so the Parquet writer must check its buffer size frequently.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@dataclass(frozen=True)
class _CorpusStats:
    """Total token count (``tokens``) and vocabulary size (``kinds``)."""

    tokens: int = 0
    kinds: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_fraction: float = 0.1,
    max_iterations: int = 20,
    tokens_per_shard: int = 1_000_000,
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, then score the full ``text`` of every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The result
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` under a unigram model
    with add-one smoothing, and ``score`` under the interpolated model. All out-of-vocabulary words
    share one extra vocabulary entry. Training texts are included in the counts, so only held-out
    scores measure how well the model generalises.

    A null or empty text contains only the end token. A null ``held_out`` is treated as false, and
    duplicate rows are each counted and scored. With no training rows, both scores are 0; with an
    empty deleted split, the weights stay uniform. Other columns are ignored, and empty input
    returns an empty result.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    role = (
        when(held_out, _UNSEEN)
        .when(is_deleted(deleted_fraction), _DELETED)
        .otherwise(_COUNTED)
    )
    doc_id = col("doc_id").cast("long")
    docs_with_role = docs.select(
        doc_id, role.alias("role"), as_text("text").alias("text")
    )

    with ScratchDir(spark) as scratch:
        path = scratch.child("chunks")
        chunks = docs_with_role.mapInArrow(_chunk_documents, _CHUNK_SCHEMA)
        chunks = chunks.withColumn("chunk", monotonically_increasing_id())
        chunks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
        # Remove each order's shuffle files from the executors before shuffling the next order.
        chunks_to_count = (
            with_shuffle_cleanup(spark).read.schema(chunks.schema).parquet(path)
        )
        chunks = spark.read.schema(chunks.schema).parquet(path)

        num_tokens = (
            chunks.select(explode("lengths")).agg(zeroifnull(F.sum("col"))).first()[0]
        )
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_tokens / tokens_per_shard),
        )
        counts_by_order = [
            scratch.keep(
                _corpus_ngram_counts(chunks_to_count, length, num_shards),
                _LARGE_ROW_WRITE_OPTIONS,
            )
            for length in range(1, order + 1)
        ]
        totals = (
            counts_by_order[0]
            .groupBy("final")
            .agg(F.sum("tokens"), F.sum("kinds"))
            .collect()
        )
        stats = {False: _CorpusStats(), True: _CorpusStats()} | {
            final: _CorpusStats(*sums) for final, *sums in totals
        }
        responses = reduce(DataFrame.union, counts_by_order).where("chunk is not null")

        events = _deleted_events(chunks, responses, stats[False], order)
        weights = learn_weights(scratch.keep(events), order, max_iterations)

        def score(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            return _score_chunk(chunk, chunk_responses, stats[True], weights)

        cogrouped = chunks.groupBy("chunk").cogroup(
            responses.where("final").groupBy("chunk")
        )
        return checkpoint_df(cogrouped.applyInArrow(score, _SCORE_SCHEMA))


def is_deleted(fraction: float) -> Column:
    """Return whether a training document is in the deleted split used to fit the weights."""
    return pmod(xxhash64(col("doc_id").cast("long")), lit(10_000)) < fraction * 10_000


def learn_weights(
    events: DataFrame, order: int, max_iterations: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit mixture weights for each bucket (rows) and order (columns) by expectation-maximisation.

    Each event has a ``bucket``, the estimates ``p0`` to ``p<order>`` and a frequency (``times``).
    Each iteration scans all events and collects one row per bucket. Fitting stops when the mean
    log-likelihood improves by less than ``tolerance``. Every order with an estimate in a bucket
    gets a pseudocount of 1, so its weight never falls to 0.
    """
    longest_context = np.arange(order * _COUNT_BUCKETS) // _COUNT_BUCKETS
    pseudocounts = (np.arange(order + 1) <= longest_context[:, None] + 1).astype(float)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    prob_cols = [f"p{length}" for length in range(order + 1)]
    frequency = col("times")
    log_likelihood = -math.inf
    for _ in range(max_iterations):
        weighted_events = events.withColumns(
            {
                name: col(name) * _lookup_by_bucket(order_weights)
                for name, order_weights in zip(prob_cols, weights.T)
            }
        )
        bucket_sums = (
            weighted_events.withColumn("mixed", reduce(add, map(col, prob_cols)))
            .groupBy("bucket")
            .agg(
                F.sum(frequency),
                F.sum(frequency * log("mixed")),
                *[F.sum(frequency * col(name) / col("mixed")) for name in prob_cols],
            )
        )
        bucket_sums = np.array(bucket_sums.collect(), float).reshape(
            -1, len(prob_cols) + 3
        )
        expected_counts = pseudocounts.copy()
        expected_counts[bucket_sums[:, 0].astype(int)] += bucket_sums[:, 3:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = bucket_sums[:, 2].sum() / max(bucket_sums[:, 1].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return weights


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return expr(
        f"array({', '.join(f'{value!r}D' for value in values.tolist())})[bucket]"
    )


def _chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batch documents by role into one-row chunks, with ``tokens`` indexing hashes in ``words``."""
    for batch in batches:
        for role in batch["role"].unique():
            role_docs = batch.filter(pc.equal(batch["role"], role))
            for chunk_slice in slices(role_docs["text"], _CHUNK_BYTES):
                words, offsets = split_words(
                    pc.ascii_lower(role_docs["text"][chunk_slice])
                )
                hashes, codes = dictionary_encode_words(words)
                yield pa.record_batch(
                    {
                        "role": pa.repeat(role, 1),
                        "doc_ids": _as_single_list(role_docs["doc_id"][chunk_slice]),
                        "lengths": _as_single_list(pa.array(np.diff(offsets) + 1)),
                        "words": [np.append(hashes, _END_TOKEN_HASH).tobytes()],
                        "tokens": [
                            np.insert(codes, offsets[1:], len(hashes)).tobytes()
                        ],
                    }
                )


def _as_single_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _token_hashes(chunk: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's token hashes and per-document offsets."""
    vocab_hashes, _ = from_binary(chunk["words"], np.uint64)
    codes, _ = from_binary(chunk["tokens"], np.int32)
    return vocab_hashes[codes], offsets_from_lengths(
        chunk["lengths"][0].values.to_numpy()
    )


def _corpus_ngram_counts(chunks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return corpus-wide counts of each chunk's n-grams in hash order, by chunk and shard.

    The ``final`` counts include the deleted split; chunks in that split also get counts that
    exclude it. Rows with a null chunk hold a shard's total (``tokens``) and distinct (``kinds``)
    n-gram counts.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams, counts = np.unique(
                ngram_hashes(*_token_hashes(chunk), length), return_counts=True
            )
            shard_ids = (ngrams >> np.uint64(33)).view(np.int64) * num_shards >> 31
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
                    "role": pa.repeat(chunk["role"][0], len(offsets) - 1),
                    "grams": to_binary(ngrams, offsets),
                    **_pack_counts(counts, offsets),
                }
            )

    requests = chunks.drop("doc_ids").mapInArrow(build_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(_answers, _RESPONSE_SCHEMA)
    return responses.withColumn("length", lit(length))


def _answers(requests: pa.Table) -> pa.Table:
    ngrams, offsets = from_binary(requests["grams"], np.int64)
    counts = _unpack_counts(requests)
    codes, _ = pd.factorize(ngrams)
    roles = requests["role"].to_numpy()
    responses = []
    for final, is_counted, needs_response in [
        (True, roles != _UNSEEN, np.ones(len(roles), bool)),
        (False, roles == _COUNTED, roles == _DELETED),
    ]:
        masked_counts = counts * np.repeat(is_counted, np.diff(offsets))
        totals = np.bincount(codes, masked_counts).astype(np.int64)
        response_cols = {
            "final": np.full(len(roles), final),
            "shard": requests["shard"],
            "chunk": requests["chunk"],
            **_pack_counts(totals[codes], offsets),
        }
        shard_stats = {
            "final": [final],
            "tokens": [totals.sum()],
            "kinds": [np.count_nonzero(totals)],
        }
        responses += [
            pa.table(response_cols).filter(needs_response),
            pa.table(shard_stats),
        ]
    return pa.concat_tables(responses, promote_options="default")


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count in one byte, as most n-grams are rare. Store large counts separately."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small_counts": to_binary(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets
        ),
        "large_counts": to_binary(
            counts[large_indices], np.searchsorted(large_indices, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary(rows["small_counts"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = from_binary(rows["large_counts"], np.int64)[0]
    return counts


def _estimate_probabilities(
    chunk: pa.Table, responses: pa.Table, stats: _CorpusStats, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram count, bucket and probability estimates (one row per order)."""
    tokens, offsets = _token_hashes(chunk)

    def lookup_counts(length: int) -> np.ndarray:
        order_responses = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")
        _, inverse_indices = np.unique(
            ngram_hashes(tokens, offsets, length), return_inverse=True
        )
        return _unpack_counts(order_responses)[inverse_indices]

    counts = unigram_counts = lookup_counts(1)
    # Every document has one end token, so its count is also the start-of-document context count.
    num_docs = unigram_counts[-1]
    estimates = np.empty((order + 1, len(tokens)))
    buckets = np.zeros(len(tokens), np.int32)
    estimates[0], estimates[1] = 1 / (stats.kinds + 1), counts / max(stats.tokens, 1)
    if not stats.tokens:
        estimates[1] = estimates[0]
    for length in range(2, order + 1):
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = num_docs
        counts = lookup_counts(length)
        estimates[length] = counts / np.maximum(context_counts, 1)
        _, exponents = np.frexp(context_counts)
        np.copyto(
            buckets, (length - 1) * _COUNT_BUCKETS + exponents, where=context_counts > 0
        )
    return unigram_counts, buckets, estimates


def _deleted_events(
    chunks: DataFrame, responses: DataFrame, stats: _CorpusStats, order: int
) -> DataFrame:
    """Aggregate deleted-split tokens into EM events, using the other training documents' counts."""
    prob_cols = [f"p{length}" for length in range(order + 1)]

    def count_events(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        _, buckets, estimates = _estimate_probabilities(
            chunk, chunk_responses, stats, order
        )
        token_events = pa.table([buckets, *estimates], ["bucket", *prob_cols])
        grouped = token_events.group_by(token_events.column_names, use_threads=False)
        return grouped.aggregate([([], "count_all")])

    schema = f"bucket int, {', '.join(f'{name} double' for name in prob_cols)}, count_all long"
    return (
        chunks.where(col("role") == _DELETED)
        .groupBy("chunk")
        .cogroup(responses.where("not final").groupBy("chunk"))
        .applyInArrow(count_events, schema)
        .groupBy("bucket", *prob_cols)
        .agg(F.sum("count_all").alias("times"))
    )


def _score_chunk(
    chunk: pa.Table, responses: pa.Table, stats: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    counts, buckets, estimates = _estimate_probabilities(
        chunk, responses, stats, weights.shape[1] - 1
    )
    mixture_probs = sum(
        order_weights[buckets] * estimate
        for order_weights, estimate in zip(weights.T, estimates)
    )
    add_one_probs = (counts + 1) / (stats.tokens + stats.kinds + 1)
    lengths = chunk["lengths"][0].values.to_numpy()
    offsets = offsets_from_lengths(lengths)
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "held_out": np.full(len(lengths), chunk["role"][0].as_py() == _UNSEEN),
            "n_tokens": lengths,
            "n_known": row_sums(counts > 0, offsets),
            "train_tokens": np.full(len(lengths), stats.tokens),
            "base_score": row_sums(np.log10(add_one_probs), offsets),
            "score": row_sums(np.log10(mixture_probs), offsets),
        }
    )
