"""Detect license declarations using conditional compression.

Text compresses better with a dictionary that contains the same wording. Blocks of text around cue
words are compressed with each template as a raw Zstandard dictionary, and the templates are ranked
by bytes saved relative to template length. Compression cannot distinguish version 2 from version 3,
so the top candidates are then aligned with the block by word-level edit distance. A match is
confirmed only if it has few edits and none affects a version number or distinguishing word.

The scan requires no shuffle, and only texts that match the cue pattern leave the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    col,
    get,
    lit,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.functions.names import named
from tillstream.llm.batches import map_texts, struct_array
from tillstream.llm.columns import with_struct_fields
from tillstream.llm.license_templates import (
    CATEGORIES,
    CUE_PATTERN,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "category": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "bytes_saved": pa.int64(),
            "differences": pa.list_(
                pa.struct({"expected": pa.string(), "found": pa.string()})
            ),
        }
    )
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_NEGATION = re.compile(r"(?i)(?:\bnot|\bnever|\bno longer|n't) +(?:\w+ +)?$")
# Maps spelling variants to their canonical form.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
    "noderivs": "noderivatives",
}
# Characters of context on each side of a cue to include in a block.
_CONTEXT_RADIUS = 300
# Characters of context on each side of a cue to use for fallback ranking.
_CORE_RADIUS = 25
_COMPRESSION_LEVEL = 6


class _Alignment(NamedTuple):
    """The word span ``start:end`` of a block that best matches a template."""

    start: int
    end: int
    differences: list[tuple[str | None, str | None]]
    decisive: bool


class LicenseScanner:
    """Scans individual texts for license declarations.

    ``winners`` is the number of top-ranked templates to align with each block. ``cues`` is a regex
    that must match somewhere in every template.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: str = CUE_PATTERN,
        winners: int = 12,
    ):
        self.cues = re.compile(cues)
        if unmatched := [
            entry.license for entry in templates if not self.cues.search(entry.text)
        ]:
            raise ValueError(f"no cue leads to a template of {unmatched[0]}")
        self._templates = templates
        self._wordings = [
            _normalize_tokens(_WORD.finditer(entry.text)) for entry in templates
        ]
        self._winners = winners
        self._stride = 2 * max(map(len, self._wordings), default=1)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """A no-dictionary baseline compressor, then one per template, built lazily on workers."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [
            zstandard.ZstdCompressionDict(_encode_words(words), dict_type)
            for words in self._wordings
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data)
            for dict_data in (None, *dictionaries)
        ]

    def scan(self, text: str) -> list[dict]:
        """Return the confirmed license declarations in order of appearance."""
        notices = []
        for start, end in self._blocks(text):
            tokens, cursor = list(_WORD.finditer(text, start, end)), start
            # Scan in overlapping windows, keeping matches that start in each window's first half.
            for offset in range(0, len(tokens), self._stride):
                window = [
                    t
                    for t in tokens[offset : offset + 2 * self._stride]
                    if t.start() >= cursor
                ]
                cutoff = tokens[min(offset + self._stride, len(tokens)) - 1].end()
                notices += [
                    notice
                    for notice in self._search(text, window)
                    if notice["start"] < cutoff
                ]
                cursor = max(cursor, notices[-1]["end"]) if notices else cursor
        return notices

    def rank(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for a block's top-ranked templates."""
        block = _encode_words(words)
        baseline, *sizes = (
            len(compressor.compress(block)) for compressor in self._compressors
        )
        savings = [
            (index, baseline - size)
            for index, size in enumerate(sizes)
            if size < baseline
        ]
        savings.sort(
            key=lambda saving: -saving[1]
            / len(_encode_words(self._wordings[saving[0]]))
        )
        return savings[: self._winners]

    def _blocks(self, text: str) -> list[list[int]]:
        blocks: list[list[int]] = []
        for cue in self.cues.finditer(text):
            if blocks and cue.start() - _CONTEXT_RADIUS <= blocks[-1][1]:
                blocks[-1][1] = cue.end() + _CONTEXT_RADIUS
            else:
                blocks.append(
                    [max(cue.start() - _CONTEXT_RADIUS, 0), cue.end() + _CONTEXT_RADIUS]
                )
        return blocks

    def _search(self, text: str, tokens: list[re.Match]) -> Iterator[dict]:
        """Find the highest-scoring match, then recursively search the tokens on either side."""
        if not self._has_cue(text, tokens):
            return
        # Entropy coding can mask the few bytes that a short template saves in a long block. Fall
        # back to ranking on the words near the cues, which are too few to be entropy coded.
        confirmed = self._confirm(text, tokens, ranked_on=tokens)
        confirmed = confirmed or self._confirm(
            text, tokens, ranked_on=self._heart(text, tokens)
        )
        if not confirmed:
            return
        _, negated_index, bytes_saved, match = max(confirmed)
        template = self._templates[-negated_index]
        start = tokens[match.start].start()
        yield from self._search(text, tokens[: match.start])
        if not _NEGATION.search(text, max(start - 40, 0), start):
            yield {
                "license": template.license,
                "category": template.category,
                "start": start,
                "end": tokens[match.end - 1].end(),
                "bytes_saved": bytes_saved,
                "differences": match.differences,
            }
        yield from self._search(text, tokens[match.end :])

    def _confirm(
        self, text: str, tokens: list[re.Match], ranked_on: list[re.Match]
    ) -> list[tuple]:
        """Return (score, negated index, bytes saved, alignment) for each matching candidate."""
        words, confirmed = _normalize_tokens(tokens), []
        for index, bytes_saved in self.rank(_normalize_tokens(ranked_on)):
            length = len(self._wordings[index])
            match = _align(self._wordings[index], words)
            within_tolerance = len(match.differences) <= min(
                0.45 * length, 3 + length / 10
            )
            if (
                within_tolerance
                and not match.decisive
                and self._has_cue(text, tokens[match.start : match.end])
            ):
                confirmed.append(
                    (length - 2 * len(match.differences), -index, bytes_saved, match)
                )
        return confirmed

    def _heart(self, text: str, tokens: list[re.Match]) -> list[re.Match]:
        cues = self.cues.finditer(text, tokens[0].start(), tokens[-1].end())
        core_spans = [
            range(cue.start() - _CORE_RADIUS, cue.end() + _CORE_RADIUS) for cue in cues
        ]
        return [
            token
            for token in tokens
            if any(token.start() in span for span in core_spans)
        ]

    def _has_cue(self, text: str, tokens: list[re.Match]) -> bool:
        return bool(
            tokens and self.cues.search(text, tokens[0].start(), tokens[-1].end())
        )


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
) -> DataFrame:
    """Scan the full text of each document and add columns describing its licenses.

    * ``notices``: each declaration's license, category, span in code points, bytes saved by its
      template, and ``differences`` from that template. ``found`` is null for a deleted word and
      ``expected`` is null for an inserted word. Case and punctuation are ignored.
    * ``licenses``: the distinct license identifiers, sorted.
    * ``license`` and ``license_category``: the most restrictive license granted, with ties broken
      by first occurrence. "All rights reserved" applies only if no license is granted.

    Texts with no declaration, including null and empty texts, get empty arrays and a null license.
    All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    scanner = LicenseScanner(templates, cues)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return struct_array(
            notices=pa.array(map(scanner.scan, texts.to_pylist()), _NOTICES_TYPE)
        )

    candidate_text = when(named(text_col).rlike(cues), named(text_col))
    return_schema = f"notices {from_arrow_type(_NOTICES_TYPE).simpleString()}"
    scanned_df = with_struct_fields(
        docs, map_texts(candidate_text, scan_batch, return_schema)
    )

    precedence = lit([*reversed(CATEGORIES[:-1]), CATEGORIES[-1]])
    ranks = transform(
        "notices", lambda notice: array_position(precedence, notice["category"])
    )
    effective_notice = get(
        "notices", (array_position(ranks, array_min(ranks)) - 1).cast("int")
    )
    return scanned_df.withColumns(
        {
            "licenses": sort_array(array_distinct(col("notices")["license"])),
            "license": effective_notice["license"],
            "license_category": effective_notice["category"],
        }
    )


def _normalize_tokens(tokens: Iterator[re.Match] | list[re.Match]) -> list[str]:
    lowered = (token[0].lower().removesuffix(".0") for token in tokens)
    return [_CANONICAL_SPELLINGS.get(word, word) for word in lowered]


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _align(template_words: list[str], words: list[str]) -> _Alignment:
    """Find the span of ``words`` with the minimum word-level edit distance to a template."""
    word_ids = {word: index for index, word in enumerate(template_words)}
    block = np.array([word_ids.get(word, -1) for word in words])
    offsets = np.arange(len(words) + 1)
    costs = np.zeros((len(template_words) + 1, len(offsets)), np.int64)
    for row, word in enumerate(template_words, 1):
        prev_costs, costs[row, 0] = costs[row - 1], row
        costs[row, 1:] = np.minimum(
            prev_costs[:-1] + (block != word_ids[word]), prev_costs[1:] + 1
        )
        costs[row] = np.minimum.accumulate(costs[row] - offsets) + offsets

    row = len(template_words)
    end = int(costs[-1].argmin())
    column, pairs = end, []
    while row:
        expected, found = template_words[row - 1], words[column - 1] if column else None
        if column and costs[row, column] == costs[row - 1, column - 1] + (
            expected != found
        ):
            row, column = row - 1, column - 1
        elif costs[row, column] == costs[row - 1, column] + 1:
            row, found = row - 1, None
        else:
            column, expected = column - 1, None
        pairs.append((expected, found))

    differences = [
        (expected, found) for expected, found in reversed(pairs) if expected != found
    ]
    version_differs = any(
        expected and expected[0].isdigit() for expected, _ in differences
    )
    decisive = version_differs or any(
        word in DISTINGUISHING_WORDS for pair in differences for word in pair
    )
    return _Alignment(column, end, differences, decisive)
