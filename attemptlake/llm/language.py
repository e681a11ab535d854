"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts in its training text, with next-byte counts. A byte is
encoded in the longest context found in the tree. If it was never observed in that context, an
escape is encoded and the model backs off to the next shorter context, excluding the bytes already
ruled out, down to a uniform distribution over the remaining bytes. The escape count is the number
of distinct bytes seen in the context (Moffat's method C). Counts are not updated during scoring,
and a text is assigned the language that encodes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from attemptlake.llm.ragged import from_binary, row_sums
from attemptlake.llm.texts import MEGABYTE, as_text, map_texts, struct_of

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_WINDOW_BYTES = MEGABYTE
_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class _TreeLevel:
    """One level of a context tree. An edge packs a context and its next byte into a big-endian int.

    Keys are sorted. The value arrays end in a zero sentinel, which lookups of unknown keys return.
    """

    edges: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of this context's next bytes in the next shorter context, excluded on escape.
    ruled_out: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            edges, edge_idx = np.unique(
                _last_bytes(grams, depth + 1), return_inverse=True
            )
            contexts, context_idx = np.unique(edges >> 8, return_inverse=True)
            edge_counts = np.bincount(edge_idx, counts)
            parent_counts = np.zeros(len(edges))
            if self._levels:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    _find_key_indices(parent.edges, _last_bytes(edges, depth))
                ]
            sums = [
                np.bincount(context_idx, w) for w in (edge_counts, None, parent_counts)
            ]
            padded = [
                np.append(values, 0).astype(np.int32) for values in (edge_counts, *sums)
            ]
            self._levels.append(_TreeLevel(edges, padded[0], contexts, *padded[1:]))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_count = excluded_symbols = np.zeros(len(grams))
        for depth, level in reversed(list(enumerate(self._levels))):
            edges = _last_bytes(grams[pending], depth + 1)
            node = _find_key_indices(level.contexts, edges >> 8)
            count = level.counts[_find_key_indices(level.edges, edges)]
            escape_count = level.kinds[node] - excluded_symbols
            total_count = level.totals[node] - excluded_count + escape_count
            is_unseen = count == 0
            # Escaping costs zero bits if the context is unknown or all its bytes are excluded.
            symbol_count = np.where(is_unseen, escape_count, count)
            bits[pending] += np.log2(
                np.maximum(total_count, 1) / np.maximum(symbol_count, 1)
            )
            pending = pending[is_unseen]
            node = node[is_unseen]
            excluded_count = level.ruled_out[node]
            excluded_symbols = level.kinds[node]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """One context tree per language, serialized with the tasks so that scoring needs no shuffle."""

    trees: dict[str, ContextTree]
    order: int

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for each full text.

        The score is the predicted language's likelihood normalized over all languages. Ties go to
        the name that sorts first. A text that is null or has no letters gets ``und`` with score 0
        and null bits, as does every text if the model has no languages. Long texts are encoded in
        windows, and a row's result doesn't depend on other rows or columns.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return map_texts(text, self._identify, schema, slice_bytes=9 * MEGABYTE)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        data, offsets = from_binary(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, window_offsets in _ngram_windows(data, offsets, self.order):
            codes, distinct = pd.factorize(grams, sort=True, size_hint=1 << 16)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += row_sums(tree.bits(distinct)[codes], window_offsets)
        return bits

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.trees:
            bits = self.code_lengths(texts)[has_letter]
            min_bits = bits.min(axis=1)
            labels[has_letter] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            scores[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[has_letter] = (
                min_bits / pc.binary_length(texts).to_numpy()[has_letter]
            )
        return struct_of(
            lang_pred=pa.array(labels, pa.string()),
            score=scores,
            bits_per_byte=pa.array(bits_per_byte, from_pandas=True),
        )


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    training_bytes: int = 8 * MEGABYTE,
) -> LanguageIdentifier:
    """Train a tree with contexts of up to ``order`` bytes for each value of ``label``.

    Training uses a hash-based sample of whole, distinct texts. The ``training_bytes`` budget is
    split evenly across languages, and each may exceed its quota by one text; this also bounds the
    model size. Rows without a label or text are ignored, and empty input produces an identifier
    with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for grams, _ in _ngram_windows(*from_binary(texts), order):
                    distinct, counts = np.unique(grams, return_counts=True)
                    columns = [pa.repeat(lang, len(distinct)), distinct, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "seen"])

    docs = labelled.select(
        col(label).cast("string").alias("lang"), as_text(text).alias("text")
    )
    counts = (
        _sample_training_texts(
            docs.where("lang is not null and text != ''"), training_bytes
        )
        .mapInArrow(count_ngrams, "lang string, gram long, seen long")
        .groupBy("lang", "gram")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["seen"].to_numpy(), order
        )
        for lang, lang_counts in counts.groupby("lang")
    }
    return LanguageIdentifier(trees, order)


def filter_by_language_score(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text: str = "text",
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, unchanged.

    A language is predicted even for text in an unknown script, so it must also encode the text
    within ``max_bits_per_byte``; by default, the encoding must not exceed the original size. Texts
    with no letters are always dropped. An identifier with no languages drops nothing else.
    """
    if not identifier.trees:
        return docs.where(as_text(text).rlike(r"\p{L}"))
    pred = identifier.identify(text)
    return docs.where(
        (pred["score"] >= min_score) & (pred["bits_per_byte"] <= max_bits_per_byte)
    )


def _sample_training_texts(docs: DataFrame, training_bytes: int) -> DataFrame:
    """Sample each language's texts in ascending hash order until its byte quota is reached."""
    hashed = docs.withColumns(
        {
            "draw": pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE)),
            "size": octet_length("text"),
        }
    )
    lang_stats = (
        hashed.groupBy("lang").agg(F.sum("size"), F.min("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"more than {MAX_LANGUAGES} different labels can't be languages"
        )
    if not lang_stats:
        return docs
    quota = training_bytes / len(lang_stats)
    # Prefilter to about twice the quota, so the amount of data sorted scales with the sample size.
    cutoffs = [
        max(min_hash, int(_SAMPLE_HASH_RANGE * min(1, 2 * quota / size)))
        for _, size, min_hash in lang_stats
    ]
    cutoff_by_lang = map_from_arrays(
        lit([row.lang for row in lang_stats]), lit(cutoffs)
    )
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed.where(col("draw") <= cutoff_by_lang[col("lang")])
        .distinct()
        .withColumn("filled", zeroifnull(F.sum("size").over(window)))
        .where(col("filled") < quota)
        .select("lang", "text")
    )


def _ngram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's n-grams (a byte and the ``order`` bytes before it) and text offsets.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, len(data), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(data))
        grams = np.ndarray(stop - start, ">i8", padded, start, (1,)).astype(np.int64)
        for pos in range(order):
            indices = offsets[:-1] + pos
            indices = indices[
                (indices < offsets[1:]) & (indices >= start) & (indices < stop)
            ]
            grams[indices - start] |= -1 << 8 * (pos + 1)
        yield _last_bytes(grams, order + 1), np.clip(offsets, start, stop) - start


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _find_key_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)
