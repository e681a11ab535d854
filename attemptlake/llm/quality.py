"""Quality filtering: heuristic length and repetition rules, followed by a likelihood ratio.

Each text is represented as a bag of hashed token unigrams and bigrams, where a token is a run of
letters and digits or a run of punctuation. One multinomial over the hash buckets is fitted on
trusted texts and another on the full raw corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A text's score is the mean log ratio of the two over its n-grams,
which normalizes for length. All texts are compared against a single threshold derived from the
scores of the trusted texts, so no random sampling is involved.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count_if, explode, lit, xxhash64

from attemptlake.llm.ragged import (
    from_binary,
    row_indices,
    positions_in_row,
    row_sums,
    to_binary,
)
from attemptlake.llm.texts import (
    MEGABYTE,
    WHITE_SPACE,
    as_text,
    byte_lookup_table,
    map_texts,
    mix64,
    ngram_hashes,
    slices,
    split_words,
    struct_of,
    word_hashes,
)
from attemptlake.operators.salting import broadcast_or_salted_join
from attemptlake.workspace import ScratchDir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Number of bucket groups used for smoothing. Even a few dozen trusted texts populate them.
_GROUPS = 4096
# Pseudocount added to both the observed and the expected trusted n-gram count of each bucket.
_PRIOR_NGRAMS = 5
# The threshold is _MARGIN nats below the _LOW_SHARE quantile of the trusted scores.
_MARGIN, _LOW_SHARE = 0.2, 0.05
# Texts that share 80% of their three-word shingles have a 1e-5 chance of matching in no LSH band.
_BANDS, _BAND_HASHES = 16, 3

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)
_IS_SYMBOL = byte_lookup_table(SYMBOLS)
_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_KINDS = np.select(
    [byte_lookup_table(WHITE_SPACE), byte_lookup_table(string.punctuation.encode())],
    [_SPACE, _PUNCTUATION],
    _LETTER,
).astype(np.uint8)


@dataclass(frozen=True)
class QualityModel:
    """Natural-log ratios of trusted to raw probability per hash bucket, and the score threshold."""

    log_ratios: np.ndarray
    threshold: float = -_MARGIN

    def assess(self, text: Column | str, threshold: float | None = None) -> Column:
        """Return a struct of quality metrics and filter flags, computed over each full text.

        Words are delimited by ASCII whitespace. ``word_chars`` counts their code points,
        ``n_symbols`` the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that
        duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated trigram.
        ``base_failed`` means the text has fewer than 50 words or more than half are repeated. A
        text is ``kept`` if it passes these rules and its ``log_ratio`` is at least ``threshold``.
        The model's default threshold is negative, so rejection requires evidence of low quality.

        A null or empty text gets all-zero metrics and fails the rules. Each row's result is
        independent of other rows and columns.
        """
        min_score = self.threshold if threshold is None else threshold

        def assess_batch(texts: pa.Array) -> pa.Array:
            metrics = _compute_text_metrics(texts)
            fails_rules = _fails_rules(metrics)
            scores = self._mean_log_ratios(texts)
            passes_filter = ~fails_rules & (scores >= min_score)
            return struct_of(
                **metrics, base_failed=fails_rules, kept=passes_filter, log_ratio=scores
            )

        return map_texts(text, assess_batch, _ASSESSMENT_SCHEMA)

    def _mean_log_ratios(self, texts: pa.Array) -> np.ndarray:
        bucket_ids, offsets = hashed_ngrams(texts, len(self.log_ratios))
        token_scores = self.log_ratios[bucket_ids].mean(axis=0)
        return row_sums(token_scores, offsets) / np.maximum(np.diff(offsets), 1)


def fit(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    text_col: str = "text",
    num_buckets: int = 1 << 18,
) -> QualityModel:
    """Fit both multinomials on all rows. The raw distribution also includes the trusted texts.

    In both multinomials, exact and near-duplicates share the weight of a single text. Otherwise the
    n-grams of a good text with many unlabelled duplicates would look typical of low-quality text.

    ``num_buckets`` must be large, because rare low-quality n-grams are only detectable in buckets
    that clean text doesn't populate. With fewer trusted texts, all scores shrink towards 0; with
    none, only the heuristic rules reject. The threshold is calibrated by scoring each trusted text
    as if it were unlabelled.
    """
    texts = _flag_trusted(trusted_df, text_col, True).unionByName(
        _flag_trusted(corpus_df, text_col, False)
    )
    with ScratchDir(corpus_df.sparkSession) as scratch:
        weighted_df = _with_dedup_weights(texts, scratch)
        counts = _bucket_counts(weighted_df, num_buckets)
        threshold = _threshold(weighted_df.where("is_trusted"), counts)
    return QualityModel(counts.log_ratios(np.arange(num_buckets)), threshold)


def trusted_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int = 200_000
) -> DataFrame:
    """Return the documents whose ``doc_id`` has ``quality`` 1 in ``labels_df``.

    If more than ``max_docs`` ids qualify, those with the lowest hashes are used. That is enough to
    fit the trusted multinomial, and small enough to broadcast.
    """
    trusted_ids_df = labels_df.where("quality = 1").select("doc_id").distinct()
    sampled_ids_df = trusted_ids_df.orderBy(xxhash64("doc_id")).limit(max_docs)
    return docs_df.join(broadcast(sampled_ids_df), "doc_id", "left_semi")


def filter_by_quality(
    docs_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``QualityModel.assess``, unchanged."""
    return docs_df.where(model.assess(text_col)["kept"])


def hashed_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of the n-grams ending at each token, and each text's token offsets.

    Row 0 of the bucket ids holds the unigrams and row 1 the bigrams.
    """
    data, offsets = from_binary(texts)
    byte_kinds = _BYTE_KINDS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_kinds[boundaries[:-1]] != _SPACE
    token_hashes = word_hashes(to_binary(data, boundaries).filter(is_token))
    token_offsets = np.searchsorted(boundaries[:-1][is_token], offsets)
    ngrams = np.array([token_hashes, ngram_hashes(token_hashes, token_offsets, 2)])
    return (ngrams >> np.uint64(33)).view(np.int64) * num_buckets >> 31, token_offsets


@dataclass(frozen=True)
class _NgramCounts:
    """Weighted n-gram counts per hash bucket for the trusted and raw texts."""

    trusted: np.ndarray
    raw: np.ndarray

    def log_ratios(
        self, bucket_ids: np.ndarray, held_out_counts: tuple = (0, 0, 0)
    ) -> np.ndarray:
        """Return each bucket's log ratio as the sum of a group-level and a within-group term.

        Groups are smoothed towards the raw distribution with one pseudocount per group. A bucket
        needs many n-grams to deviate from its group, so unseen words in a good text are barely
        penalized. ``held_out_counts`` holds the trusted n-gram counts to exclude from each bucket,
        its group and the total.
        """
        num_groups = min(_GROUPS, len(self.raw))
        bucket_to_group = np.arange(len(self.raw)) % num_groups
        group_ids = bucket_ids % num_groups
        bucket_counts = self.trusted[bucket_ids] - held_out_counts[0]
        group_counts = (
            np.bincount(bucket_to_group, self.trusted)[group_ids] - held_out_counts[1]
        )
        total_count = self.trusted.sum() - held_out_counts[2]
        raw_group_counts = np.bincount(bucket_to_group, self.raw)[group_ids]

        raw_probs = (raw_group_counts + 1) / (self.raw.sum() + num_groups)
        group_ratios = (
            (group_counts + num_groups * raw_probs)
            / (total_count + num_groups)
            / raw_probs
        )
        expected = (
            group_counts
            * self.raw[bucket_ids]
            / np.where(raw_group_counts > 0, raw_group_counts, 1)
        )
        return np.log(
            group_ratios * (bucket_counts + _PRIOR_NGRAMS) / (expected + _PRIOR_NGRAMS)
        )

    def held_out_scores(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return leave-one-out scores, excluding each text's contribution to the trusted counts."""
        num_buckets = len(self.raw)
        ngram_buckets, offsets = hashed_ngrams(texts, num_buckets)
        keys, counts = np.unique(
            row_indices(offsets) * num_buckets + ngram_buckets, return_counts=True
        )
        text_indices, bucket_ids = np.divmod(keys, num_buckets)
        group_ids, _ = pd.factorize(text_indices * num_buckets + bucket_ids % _GROUPS)
        totals = len(ngram_buckets) * np.diff(offsets)
        held_out_counts = (
            counts,
            np.bincount(group_ids, counts)[group_ids],
            totals[text_indices],
        )
        ratios = self.log_ratios(
            bucket_ids,
            tuple(weights[text_indices] * count for count in held_out_counts),
        )
        return np.bincount(text_indices, counts * ratios, len(texts)) / np.maximum(
            totals, 1
        )


def _flag_trusted(docs_df: DataFrame, text_col: str, is_trusted: bool) -> DataFrame:
    """Select the text with an ``is_trusted`` flag, a join salt and a digest.

    ``doc_id``, if present, is only used as a salt to spread duplicate texts in a skewed join.
    """
    salt = xxhash64("doc_id") if "doc_id" in docs_df.columns else lit(0)
    return docs_df.select(
        as_text(text_col).alias("text"),
        lit(is_trusted).alias("is_trusted"),
        salt.alias("salt"),
    ).withColumn("digest", xxhash64("text"))


def _with_dedup_weights(texts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``trusted`` and ``raw`` weights that downweight exact and near-duplicates.

    Each weight is the reciprocal of the largest trusted or raw row count among the text's LSH bands.
    """
    bands = map_texts("text", _band_keys, "array<long>").alias("bands")
    distinct_df = scratch.keep(
        texts.select("digest", "is_trusted", bands)
        .groupBy("digest", "bands")
        .agg(
            F.count("*").alias("copies"), count_if("is_trusted").alias("trusted_copies")
        )
    )
    band_members_df = distinct_df.withColumn("band", explode("bands")).drop("bands")
    shared_bands_df = scratch.keep(
        band_members_df.groupBy("band")
        .agg(
            F.count("*").alias("variants"),
            F.sum("copies").alias("near"),
            F.sum("trusted_copies").alias("trusted_near"),
        )
        .where("variants > 1")
    )
    duplicate_counts_df = scratch.keep(
        broadcast_or_salted_join(
            band_members_df, shared_bands_df, ["band"], ["digest"], "left"
        )
        .groupBy("digest")
        .agg(
            F.max(coalesce("near", "copies")).alias("copies"),
            F.max(coalesce("trusted_near", "trusted_copies")).alias("trusted_copies"),
        )
        .where("copies > 1")
    )
    return broadcast_or_salted_join(
        texts, duplicate_counts_df, ["digest"], ["salt"], "left"
    ).selectExpr(
        "text",
        "is_trusted",
        "int(is_trusted) / greatest(trusted_copies, 1) as trusted",
        "1 / greatest(copies, 1) as raw",
    )


def _band_keys(texts: pa.Array) -> pa.Array:
    """Return MinHash band keys of each text's three-word shingles, or zeros if it has no words."""
    words, offsets = split_words(texts)
    shingles = mix64(ngram_hashes(word_hashes(words), offsets, 3))
    has_words = offsets[1:] > offsets[:-1]
    keys = np.zeros((len(texts), _BANDS), np.uint64)
    for band in np.arange(_BANDS).repeat(_BAND_HASHES):
        # Multiplying by an odd constant permutes the hash space.
        shingles *= np.uint64(0xD1342543DE82EF95)
        min_hashes = np.minimum.reduceat(shingles, offsets[:-1][has_words])
        keys[has_words, band] = mix64(keys[has_words, band] + min_hashes)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _BANDS, keys.view(np.int64).ravel()
    )


def _bucket_counts(weighted_df: DataFrame, num_buckets: int) -> _NgramCounts:
    """Compute the weighted trusted and raw n-gram counts per bucket.

    Each task pre-aggregates into two arrays, so shuffle size doesn't grow with the number of texts.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_counts = {"trusted": np.zeros(num_buckets), "raw": np.zeros(num_buckets)}
        for chunk in _parts(batches):
            ngram_buckets, offsets = hashed_ngrams(chunk["text"], num_buckets)
            for name, sums in task_counts.items():
                weights = np.tile(
                    chunk[name].to_numpy().repeat(np.diff(offsets)), len(ngram_buckets)
                )
                sums += np.bincount(ngram_buckets.ravel(), weights, num_buckets)
        bucket_ids = np.flatnonzero(task_counts["raw"])
        yield pa.record_batch(
            {"bucket": bucket_ids}
            | {name: task_counts[name][bucket_ids] for name in task_counts}
        )

    partial_counts_df = weighted_df.mapInArrow(
        count_partition, "bucket long, trusted double, raw double"
    )
    bucket_ids, *totals = (
        partial_counts_df.groupBy("bucket").sum("trusted", "raw").toArrow().columns
    )
    counts = np.zeros((2, num_buckets))
    counts[:, bucket_ids.to_numpy()] = [total.to_numpy() for total in totals]
    # Round away floating-point differences caused by summation order.
    return _NgramCounts(*counts.round(6))


def _threshold(weighted_df: DataFrame, counts: _NgramCounts) -> float:
    """Calibrate the score threshold on the trusted texts that pass the heuristic rules.

    Only a histogram of the scores is collected to the driver.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batches):
            scores = counts.held_out_scores(chunk["text"], chunk["trusted"].to_numpy())
            scored_batch = pa.record_batch(
                {"score": scores.round(3), "weight": chunk["trusted"]}
            )
            yield scored_batch.filter(
                ~_fails_rules(_compute_text_metrics(chunk["text"]))
            )

    histogram = weighted_df.mapInArrow(
        score_partition, "score double, weight double"
    ).groupBy("score")
    scores, weights = histogram.sum("weight").toArrow().sort_by("score").columns
    if not len(scores):
        return -_MARGIN
    cum_weights = weights.to_numpy().cumsum()
    return (
        min(
            scores[np.searchsorted(cum_weights, _LOW_SHARE * cum_weights[-1])].as_py(),
            0,
        )
        - _MARGIN
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch["text"], 2 * MEGABYTE)
    )


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    data, byte_offsets = from_binary(texts)
    return {
        "n_words": np.diff(offsets),
        "word_chars": row_sums(pc.utf8_length(words).to_numpy(), offsets),
        "n_symbols": row_sums(_IS_SYMBOL[data], byte_offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words, offsets),
    }


def _fails_rules(metrics: dict[str, np.ndarray]) -> np.ndarray:
    num_words = metrics["n_words"]
    num_repeated = metrics["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    return np.bincount(
        text_indices[has_word & pd.Index(keys).duplicated()], minlength=len(texts)
    )


def _count_repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated trigram.

    Trigrams are factorized rather than hashed, so the count is exact.
    """
    word_ids = words.dictionary_encode().indices.to_numpy()
    trigram_ends = np.flatnonzero(positions_in_row(offsets) >= 2)
    trigram_ids = row_indices(offsets)[trigram_ends]
    for lag in range(3):
        trigram_ids, _ = pd.factorize(
            trigram_ids * len(words) + word_ids[trigram_ends - lag]
        )
    repeated_ends = trigram_ends[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    for lag in range(3):
        is_repeated[repeated_ends - lag] = True
    return row_sums(is_repeated, offsets)
