"""Detect license statements in text using conditional compression.

1. Spans around legal keywords become candidate blocks. Most texts have none.
2. Each block is compressed without a dictionary, and with each template as a raw zstandard
   dictionary. A template that occurs in the block reduces its compressed size, regardless of the
   surrounding text.
3. The templates with the highest savings, both in bytes and relative to their maximum, are aligned
   with the block word by word. The resulting exact diff determines whether they match.

Case, punctuation, line breaks and comment markers are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from attemptlake.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from attemptlake.llm.texts import MEGABYTE, map_texts

# Keyword stems that mark a candidate block. Every part of a template is near at least one of them.
KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights\W+reserved|permission|redistribut|warrant|liabilit"
    r"|public\W+domain|creative\W+commons|cc\W+by|cc0"
)
# Words that, like version numbers, change a license's terms or identify a different license.
DECISIVE_WORDS = frozenset(
    "no not non never neither nor without only except lesser affero commercial".split()
)
# Words that a short notice may insert, delete or replace and still refer to the same license.
STOP_WORDS = frozenset("a an the terms and conditions of version ver v".split())

FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "confirmed": pa.bool_(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int32(),
        "edits": pa.int32(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "licenses": pa.list_(pa.string()),
        "category": pa.string(),
        "findings": pa.list_(FINDING_TYPE),
    }
)

_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)+|[vV](?=[0-9])|[^\W_]+")
_MARGIN = 250
_SHORT_WORDS = 10


def scan_licenses(
    text: Column | str,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = KEYWORD_PATTERN,
    winners: int = 4,
    tolerance: float = 0.1,
) -> Column:
    """Return a struct of ``licenses``, ``category`` and ``findings`` for each full text.

    A finding is a span (``start`` to ``end``, as zero-based code point offsets) that matches a
    template after editing at most a ``tolerance`` fraction of its words, listed in ``differences``.
    It is ``confirmed`` unless an edit involves one of the ``DECISIVE_WORDS`` or replaces a number.
    ``licenses`` lists the confirmed identifiers, sorted, and ``category`` is the most restrictive
    of their categories. If two templates match the same words, the one that covers more of them
    takes precedence, with ties broken by template order.

    Unless ``tolerance`` is 0, a template of fewer than ten words may also differ in its
    ``STOP_WORDS``, in the spelling "licence" and in a version's ".0" suffix. All other words,
    including the license name and version, must match.

    A text without a license, including a null or empty one, gets empty lists and a null category. A
    row's result doesn't depend on other rows or columns. Templates are tried in batches of
    ``winners`` ranks until one matches exactly or none remain. Raises ``ValueError`` if the keyword
    pattern ``cues`` doesn't cover a template.
    """
    scanner = _LicenseScanner(templates, cues, winners, tolerance)
    for template in templates:
        if list(scanner.blocks(template.wording)) != [(0, len(template.wording))]:
            raise ValueError(f"the cues don't cover a wording of {template.license}")

    def scan_batch(texts: pa.Array) -> pa.Array:
        task_scanner = _LicenseScanner(templates, cues, winners, tolerance)
        has_keyword = pc.match_substring_regex(texts, cues, ignore_case=True)
        distinct = pc.if_else(has_keyword, texts, "").dictionary_encode()
        results = [task_scanner.scan(doc) for doc in distinct.dictionary.to_pylist()]
        return pa.array(results, _SCAN_RESULT_TYPE).take(distinct.indices)

    result_type = from_arrow_type(_SCAN_RESULT_TYPE).simpleString()
    return map_texts(text, scan_batch, result_type, slice_bytes=16 * MEGABYTE)


class _LicenseScanner:
    """Holds the tokenized templates and their compressors. Each task builds its own instance."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: str,
        winners: int,
        tolerance: float,
    ):
        self._templates = templates
        self._winners = winners
        self._tolerance = tolerance
        self._cues = re.compile(cues, re.IGNORECASE | re.ASCII)
        self._reach = (
            2 * max(len(template.wording) for template in templates) + 2 * _MARGIN
        )
        self._words = [
            _WORD_PATTERN.findall(template.wording.lower()) for template in templates
        ]
        self._alone = _build_compressor(None)
        self._compressors = [
            _build_compressor(_encode_words(words)) for words in self._words
        ]
        self._possible = np.array(
            [self._savings(words)[idx] for idx, words in enumerate(self._words)]
        ).clip(1)

    def scan(self, text: str) -> dict:
        """Return the licenses, category and non-overlapping findings for one text."""
        hits = [
            hit
            for start, end in self.blocks(text)
            for hit in self._search(text, start, end)
        ]
        findings = []
        for hit in sorted(hits, key=lambda hit: (hit["start"], -hit["end"])):
            if not findings or hit["start"] >= findings[-1]["end"]:
                findings.append(hit)
        confirmed = [finding for finding in findings if finding["confirmed"]]
        categories = (finding["category"] for finding in confirmed)
        return {
            "licenses": sorted({finding["license"] for finding in confirmed}),
            "category": max(categories, key=CATEGORIES.index, default=None),
            "findings": findings,
        }

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around keywords, splitting long ones with enough overlap for any template."""
        spans = []
        for match in self._cues.finditer(text):
            start = max(0, match.start() - _MARGIN)
            end = min(len(text), match.end() + _MARGIN)
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end))
        for start, end in spans:
            for block_start in range(
                start, max(start + 1, end - self._reach), self._reach
            ):
                yield block_start, min(end, block_start + 2 * self._reach)

    def _search(self, text: str, start: int, end: int) -> Iterator[dict]:
        """Yield a block's best findings, then search the gaps around them."""
        remaining = [(start, end)]
        while remaining:
            start, end = remaining.pop()
            if self._cues.search(text, start, end) and (
                best := self._best(text, start, end)
            ):
                yield from best
                bounds = [
                    start,
                    *(hit[key] for hit in best for key in ("start", "end")),
                    end,
                ]
                remaining += batched(bounds, 2)

    def _best(self, text: str, start: int, end: int) -> list[dict]:
        """Find the best template match and return a finding for each occurrence of its words."""
        tokens = list(_WORD_PATTERN.finditer(text, start, end))
        words = [token[0].lower() for token in tokens]
        savings = self._savings(words)
        vocabulary = set(words)
        matches = []
        content_words = _content_words(words)
        for candidates in self._ranked(savings):
            for idx in candidates:
                expected = self._words[idx]
                max_edits = int(self._tolerance * len(expected))
                if sum(word not in vocabulary for word in expected) <= max_edits:
                    edits, first, stop = _align(expected, words)
                    if edits <= max_edits:
                        matches.append(
                            (2 * edits - len(expected), idx, edits, first, stop)
                        )
                        continue
                is_short = self._tolerance > 0 and len(expected) < _SHORT_WORDS
                if is_short and (
                    match := _align_content_words(expected, words, content_words)
                ):
                    matches.append((2 * match[0] - len(expected), idx, *match))
            if any(edits == 0 for _, _, edits, _, _ in matches):
                break
        if not matches:
            return []
        _, idx, edits, first, stop = min(matches)
        matched = words[first:stop]
        differences = _diff_words(self._words[idx], matched)
        finding = {
            "license": self._templates[idx].license,
            "category": self._templates[idx].category,
            "confirmed": not any(
                _is_decisive(*difference) for difference in differences
            ),
            "saved_bytes": savings[idx],
            "edits": edits,
            "differences": [
                tuple(map(" ".join, difference)) for difference in differences
            ],
        }
        return [
            finding
            | {
                "start": tokens[pos].start(),
                "end": tokens[pos + len(matched) - 1].end(),
            }
            for pos in _find_occurrences(matched, words)
        ]

    def _savings(self, words: list[str]) -> np.ndarray:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        block = _encode_words(words)
        sizes = [len(compressor.compress(block)) for compressor in self._compressors]
        return len(self._alone.compress(block)) - np.array(sizes)

    def _ranked(self, savings: np.ndarray) -> Iterator[list[int]]:
        """Yield batches of template indices, ranked by compression savings.

        Absolute savings favor long templates and relative savings favor short ones, so each
        template gets the better of its two ranks.
        """
        rankings = np.argsort([-savings, -savings / self._possible], kind="stable")
        best_ranks = rankings.argsort().min(axis=0)
        for batch_idx in np.unique(best_ranks // self._winners):
            yield np.flatnonzero(best_ranks // self._winners == batch_idx).tolist()


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=14,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=5,
    )
    raw = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=parameters)


def _encode_words(words: list[str]) -> bytes:
    """Encode words for compression, padded as zstandard skips matching in the last eight bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))


def _align(expected: list[str], words: list[str]) -> tuple[int, int, int]:
    """Return the word edit distance and bounds of the span of ``words`` closest to ``expected``.

    Each dynamic programming cell stores its edit count times ``scale`` plus its span's start index.
    """
    scale = len(words) + 1
    word_to_id = {word: idx for idx, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for word in expected:
        substitution_costs = row[:-1] + scale * (word_ids != word_to_id.get(word, -1))
        row = row + scale
        row[1:] = np.minimum(row[1:], substitution_costs)
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    stop = int(row.argmin())
    return *divmod(int(row[stop]), scale), stop


def _content_words(words: list[str]) -> dict[int, str]:
    """Drop stop words and return the remaining words, normalized and keyed by position."""
    return {
        pos: "license" if word == "licence" else word.removesuffix(".0")
        for pos, word in enumerate(words)
        if word not in STOP_WORDS
    }


def _align_content_words(
    expected: list[str], words: list[str], content_words: dict[int, str]
) -> tuple[int, int, int] | None:
    """Return the edit count and bounds of the first span with the expected content words."""
    if phrase := list(_content_words(expected).values()):
        for idx in _find_occurrences(phrase, list(content_words.values())):
            positions = list(content_words)
            first = positions[idx]
            stop = positions[idx + len(phrase) - 1] + 1
            differences = _diff_words(expected, words[first:stop])
            return (
                sum(max(map(len, difference)) for difference in differences),
                first,
                stop,
            )
    return None


def _find_occurrences(phrase: list[str], words: list[str]) -> Iterator[int]:
    prev_end = 0
    for pos, word in enumerate(words):
        if (
            pos >= prev_end
            and word == phrase[0]
            and words[pos : pos + len(phrase)] == phrase
        ):
            yield pos
            prev_end = pos + len(phrase)


def _diff_words(
    expected: list[str], found: list[str]
) -> list[tuple[list[str], list[str]]]:
    opcodes = SequenceMatcher(None, expected, found, autojunk=False).get_opcodes()
    return [
        (expected[i1:i2], found[j1:j2])
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
    ]


def _is_decisive(expected: list[str], found: list[str]) -> bool:
    expected_numbers, found_numbers = (
        [word for word in _content_words(words).values() if word[0].isdigit()]
        for words in (expected, found)
    )
    replaces_number = (
        bool(expected_numbers and found_numbers) and expected_numbers != found_numbers
    )
    return replaces_number or not DECISIVE_WORDS.isdisjoint(expected + found)
