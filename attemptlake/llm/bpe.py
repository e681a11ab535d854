"""Byte-level BPE encoding and decoding, with merges made on contiguous rank arrays.

A word is a row of parts beside a row of ranks, one for each boundary between two parts. Merging
scans the ranks for their minimum, deletes that boundary and looks up the two ranks next to it,
until no boundary has a rank. Here all distinct words of a batch with the same number of parts form
one matrix and take each of these steps together. Scanning is quadratic in a word's length, so the
rare long words keep their ranks in a heap, with the same result.

Vocabularies are files of the ``tokenizers`` library, whose ids are reproduced exactly. That library
supplies Unicode classes and normalisation; splitting, merging and decoding are done here.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from attemptlake.llm.ragged import (
    from_binary,
    joined,
    offsets_from_lengths,
    span_indices,
    to_binary,
)
from attemptlake.llm.texts import MEGABYTE, WHITE_SPACE, byte_lookup_table, map_texts

# Token ids travel as one binary value per text, in the layout that trainers map into memory.
ID_TYPE = np.dtype("<u4")

# How a byte-level vocabulary splits text into words unless it brings a pattern of its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LOWER_CASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
# Text without such a character is in NFC already, and is lower-cased letter by letter.
_NON_LATIN_PATTERN = r"[^\x01-\x{2FF}]"
# Python tests a character against a class in one step only within the basic plane.
_NON_BMP_PATTERN = r"[^\x01-\x{FFFF}]"

_SHORT_WORD_LENGTH = 48
_BOUNDARY_ID = -1
_NO_RANK = np.iinfo(np.uint32).max

_IS_SPACE = byte_lookup_table(WHITE_SPACE)
_IS_VISIBLE = byte_lookup_table(range(0x21, 0x7F))
_IS_VISIBLE_TWO_BYTE_LEAD = byte_lookup_table(range(0xC3, 0xE0))


class BpeTokenizer:
    """A vocabulary file as column functions. It is read once and travels with the tasks.

    Two kinds are understood: vocabularies that keep white space, and lower-case ones that drop it
    and mark the ends of words. Anything else raises ``ValueError``.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        settings = json.loads(content)
        model = settings["model"]
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        normalizer = tokenizers.Tokenizer.from_str(content).normalizer
        self._splitter = _PreTokenizer(
            _word_pattern(settings), normalizer, list(self._special)
        )

        ids = model["vocab"]
        word_end = model["end_of_word_suffix"] or ""
        alphabet = _byte_level_alphabet()
        self._byte_ids = np.array([ids[letter] for letter in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [ids[letter + word_end] for letter in alphabet], np.int32
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = _MergeRules(
            [(ids[one], ids[other], ids[one + other]) for one, other in pairs]
        )
        self._spellings = _spellings(ids, self._special, word_end)

    def encode(self, text: Column | str) -> Column:
        """The ids of each whole text, packed as ``ID_TYPE``. Null and empty texts have none.

        The text of a special token becomes that token. No token is added. Of equal ranks the
        leftmost merges first. A row's ids don't depend on other rows or columns.
        """
        return map_texts(text, self.encode_batch, "binary", slice_bytes=5 * MEGABYTE)

    def decode(self, ids: Column | str) -> Column:
        """The text that packed ids spell. Null is empty and unknown ids are skipped.

        Bytes that are no UTF-8 become U+FFFD, and the mark of a word's end becomes a space.
        """

        def decode(packed: pa.Array) -> pa.Array:
            return self.decode_batch(packed)

        return arrow_udf(decode, "string")(coalesce(ids, lit(b"")))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """``encode`` within a task. What repeats in the batch is split and merged only once."""
        stretches, stretches_by_text = _split_at_whitespace(texts)
        stretches = stretches.dictionary_encode()
        words, words_by_stretch, place = self._splitter.split(stretches.dictionary)
        words = words.dictionary_encode()
        ids = joined(
            self._encode_words(words.dictionary).take(words.indices), words_by_stretch
        )
        return joined(ids.take(place).take(stretches.indices), stretches_by_text)

    def decode_batch(self, packed: pa.Array) -> pa.Array:
        """``decode`` within a task."""
        ids, offsets = from_binary(packed, ID_TYPE)
        spelled = joined(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1)), offsets
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in spelled.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = from_binary(words)
        starts = offsets[:-1]
        lasts = offsets[1:] - 1
        counts = np.diff(offsets)
        ids = self._byte_ids[data]
        ids[lasts] = self._last_byte_ids[data[lasts]]
        for content, special_id in self._special.items():
            if (word := pc.index(words, content).as_py()) >= 0:
                ids[starts[word]], counts[word] = special_id, 1
        self._merges.apply(ids, starts, counts)
        return to_binary(
            ids[span_indices(starts, counts)].astype(ID_TYPE),
            offsets_from_lengths(counts),
        )


def token_count(ids: Column | str) -> Column:
    """How many ids a packed value holds."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def packed_id(token_id: int) -> Column:
    """One id, ready to be concatenated with packed ids."""
    return lit(np.array([token_id], ID_TYPE).tobytes())


class _PreTokenizer:
    """Normalises texts and splits them into words and special tokens."""

    def __init__(
        self,
        pattern: str,
        normalizer: tokenizers.normalizers.Normalizer | None,
        special: list[str],
    ):
        pattern = _expand_unicode_classes(pattern)
        self._words = re.compile(pattern)
        self._normalizer = normalizer
        if any(map(self._words.fullmatch, special)):
            raise ValueError("special tokens must differ from ordinary words")
        marks = [re.escape(token) for token in sorted(special, key=len, reverse=True)]
        self._special = re.compile(f"({'|'.join(marks) or '(?!)'})")
        self._odd = "|".join(
            [_NON_BMP_PATTERN if normalizer is None else _NON_LATIN_PATTERN, *marks]
        )
        # The same words in plain texts that each end with NUL, which is matched as well.
        basic = re.sub(r"\\U(?!0000)\w{8}-\\U\w{8}", "", pattern)
        self._plain_words = re.compile(r"\x00|" + basic.replace("[^", r"[^\x00"))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All words, the offsets of the runs that come from one text, and which run is each text's.

        Plain texts are split in a single pass, and the few odd ones one at a time after them.
        """
        is_odd = pc.match_substring_regex(texts, self._odd).to_numpy(
            zero_copy_only=False
        )
        data, offsets = from_binary(texts.filter(~is_odd))
        plain = np.insert(data, offsets[1:], 0).tobytes().decode()
        plain = plain if self._normalizer is None else plain.lower()
        found = pa.array(self._plain_words.findall(plain), pa.string())
        is_end = pc.equal(found, "\0").to_numpy(zero_copy_only=False)

        odd = [self._split_one(text) for text in texts.filter(is_odd).to_pylist()]
        words = [found.filter(~is_end), pa.array(chain.from_iterable(odd), pa.string())]
        counts = np.append(
            np.diff(np.flatnonzero(is_end), prepend=-1) - 1, list(map(len, odd))
        )
        place = (
            np.where(
                is_odd, len(texts) - len(odd) + is_odd.cumsum(), (~is_odd).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(words), offsets_from_lengths(counts), place

    def _split_one(self, text: str) -> list[str]:
        words = []
        for no, part in enumerate(self._special.split(text)):
            if no % 2:
                words.append(part)
            elif self._normalizer is None:
                words += self._words.findall(part)
            else:
                words += self._words.findall(self._normalizer.normalize_str(part))
        return words


class _MergeRules:
    """The merge rules (left id, right id, merged id), in the order of their ranks."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, self._merged = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._pair(left.astype(np.int64), right))

    def apply(self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        """Merge every word in place; afterwards it is the first ``counts`` ids from its start."""
        long_words = np.flatnonzero(counts > _SHORT_WORD_LENGTH)
        self._merge_short_words(ids, starts, counts)
        ranks = (
            dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            if len(long_words)
            else {}
        )
        for word in long_words:
            start = starts[word]
            parts = self._merge_long_word(
                ids[start : start + counts[word]].tolist(), ranks
            )
            ids[start : start + len(parts)], counts[word] = parts, len(parts)

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Go from the most parts to the fewest; a word joins in at its length in bytes.

        A row of ``parts`` has an edge at both ends, and rank ``j`` lies between parts ``j`` and
        ``j + 1``.
        """
        widest = min(counts.max(initial=0), _SHORT_WORD_LENGTH)
        words = np.empty(0, np.int64)
        parts = np.empty((0, widest + 2), np.int32)
        ranks = np.empty((0, widest + 1), np.uint32)
        for width in range(widest, 0, -1):
            new_words = np.flatnonzero(counts == width)
            new_parts = np.full((len(new_words), width + 2), _BOUNDARY_ID, np.int32)
            new_parts[:, 1:-1] = ids[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full((len(new_words), width + 1), _NO_RANK, np.uint32)
            new_ranks[:, 1:-1] = self._ranks(new_parts[:, 1:-2], new_parts[:, 2:-1])
            words = np.concatenate([words, new_words])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])

            boundary = ranks.argmin(axis=1)
            best = ranks[np.arange(len(words)), boundary]
            done = best == _NO_RANK
            ids[starts[words[done], None] + np.arange(width)] = parts[done, 1:-1]
            counts[words[done]] = width

            stays = (np.arange(width + 2) != boundary[:, None]) & ~done[:, None]
            parts = parts[stays].reshape(-1, width + 1)
            ranks = ranks[stays[:, :-1]].reshape(-1, width)
            words = words[~done]
            at = boundary[~done]
            merged = self._merged[best[~done]]
            row = np.arange(len(words))
            parts[row, at] = merged
            ranks[row, at - 1] = self._ranks(parts[row, at - 1], merged)
            ranks[row, at] = self._ranks(merged, parts[row, at + 1])

    def _merge_long_word(self, parts: list[int], ranks: dict[int, int]) -> list[int]:
        parts = [_BOUNDARY_ID, *parts, _BOUNDARY_ID]
        before = list(range(-1, len(parts)))
        after = list(range(1, len(parts) + 1))

        def rank_after(at: int) -> int:
            return ranks.get(self._pair(parts[at], parts[after[at]]), _NO_RANK)

        heap = sorted((rank_after(at), at) for at in range(len(parts) - 1))
        while heap[0][0] != _NO_RANK:
            rank, at = heapq.heappop(heap)
            if rank == rank_after(at):
                gone = after[at]
                parts[at], parts[gone] = int(self._merged[rank]), _BOUNDARY_ID
                after[at], before[after[gone]] = after[gone], at
                for changed in (before[at], at):
                    heapq.heappush(heap, (rank_after(changed), changed))
        return [part for part in parts if part != _BOUNDARY_ID]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self._pairs.get_indexer(
            self._pair(left.astype(np.int64), right).ravel()
        )
        # The -1 of a pair without a rule wraps around to _NO_RANK.
        return found.astype(np.uint32).reshape(left.shape)

    @staticmethod
    def _pair(left, right):
        return left * 0x9E3779B1 + right


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where white space follows a visible character, which no word ever spans."""
    data, offsets = from_binary(texts)
    spaces = np.flatnonzero(_IS_SPACE[data[2:]]) + 2
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces] = (
        _IS_VISIBLE[data[spaces - 1]] | _IS_VISIBLE_TWO_BYTE_LEAD[data[spaces - 2]]
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary(data, cuts).view(pa.string()), np.searchsorted(cuts, offsets)


def _word_pattern(settings: dict) -> str:
    """The pattern of a vocabulary's words, if the vocabulary is of a kind that is understood."""
    model = settings["model"]
    added = settings["added_tokens"]
    is_plain = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(token["normalized"] and settings["normalizer"] for token in added)
        and not any(re.search(r"\s", token["content"]) for token in added)
    )
    match settings["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True} if (
            is_plain and settings["normalizer"] is None
        ):
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            is_plain
            and settings["normalizer"] == _LOWER_CASE_NORMALIZER
            and " " not in pattern
        ):
            return pattern
    raise ValueError("this kind of vocabulary isn't supported")


def _expand_unicode_classes(pattern: str) -> str:
    """Replace Unicode classes by their ranges, so that no other Unicode version has a say."""
    unicode_class = r"\\p\{\w+\}|\\s"
    pattern = pattern.replace(r"\S", r"[^\s]")
    ranges = {
        name: _code_point_ranges(name)
        for name in set(re.findall(unicode_class, pattern))
    }

    def replace(found: re.Match) -> str:
        in_brackets = found[0] if found[0].startswith("[") else f"[{found[0]}]"
        return re.sub(unicode_class, lambda name: ranges[name[0]], in_brackets)

    return re.sub(rf"\[[^]]*]|{unicode_class}", replace, pattern)


def _code_point_ranges(unicode_class: str) -> str:
    """The code points that the ``tokenizers`` library counts to a class."""
    everything = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    others = tokenizers.normalizers.Replace(
        tokenizers.Regex(f"[^{unicode_class}]+"), ""
    )
    members = np.frombuffer(others.normalize_str(everything).encode("utf-32-le"), "<u4")
    runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _byte_level_alphabet() -> list[str]:
    """The letter for each byte in a vocabulary: its own if printable, else one from U+0100 on."""
    spare = map(chr, range(256, 512))
    letters = map(chr, range(256))
    return [own if own.isprintable() and own != " " else next(spare) for own in letters]


def _spellings(ids: dict[str, int], special: dict[str, int], word_end: str) -> pa.Array:
    """The bytes of every id, and one empty entry after them for ids that are unknown."""
    as_bytes = {ord(letter): byte for byte, letter in enumerate(_byte_level_alphabet())}
    spellings = [b""] * (max(chain(ids.values(), special.values())) + 2)
    for token, token_id in ids.items():
        spaced = token.replace(word_end, " ") if word_end else token
        spellings[token_id] = spaced.translate(as_bytes).encode("latin-1", "replace")
    for content, token_id in special.items():
        spellings[token_id] = content.encode()
    return pa.array(spellings, pa.binary())
