"""Helpers for slicing, splitting and hashing Arrow batches of text within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from attemptlake.llm.ragged import offsets_from_lengths

WHITE_SPACE = b" \t\n\v\f\r"
MEGABYTE = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_START_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)


def as_text(text: Column | str) -> Column:
    """Normalize a column for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD.

    Spark's default Arrow batches are too large for long texts, so this also sets an 8 MB batch
    limit on the active session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, 8 * MEGABYTE)
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 2 * MEGABYTE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of about ``slice_bytes``.

    ``func`` must return one value per text.
    """

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_in_slices, return_type)(as_text(text))


def slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes`` each. A longer text gets its own slice."""
    offsets = offsets_from_lengths(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def byte_lookup_table(byte_values: bytes | range) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), offsets_from_lengths(
        words.value_lengths().fill_null(0).to_numpy()
    )


def dictionary_encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words and each word's index into them."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes, encoded.indices.to_numpy()


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    hashes, indices = dictionary_encode_words(words)
    return hashes[indices]


def ngram_hashes(
    unigram_hashes: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the hash of the n-gram of length ``order`` ending at each word.

    N-grams never cross text boundaries: each text is left-padded with a start token.
    """
    text_starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    hashes = unigram_hashes
    for _ in range(order - 1):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[text_starts] = _START_TOKEN_HASH
        hashes = mix64(prefix_hashes) + unigram_hashes
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def struct_of(**fields) -> pa.StructArray:
    """Combine equal-length columns into a single struct array."""
    return pa.record_batch(fields).to_struct_array()
