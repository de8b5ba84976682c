"""Detect license texts and notices in documents by patience alignment against templates.

Each template is aligned against windows slightly longer than itself, because few of its words
would be unique in a long document. The shared word count is an upper bound on coverage, which
prunes nearly all documents and windows before alignment without losing a match. No shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.chunks import with_computed_columns
from tickloom.llm.license_texts import common_templates
from tickloom.llm.patience import align
from tickloom.llm.words import Words, split_words

_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
# Only ASCII letters and digits are word characters, so typographic quotes and dashes split words.
_ASCII_WORD_MASK = bytes(byte < 128 and chr(byte).isalnum() for byte in range(256))
_UNKNOWN_WORD_ID = -1
# Maximum length of a match relative to its template.
_MAX_LENGTH_RATIO = 1.5


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[int]
    required: set[int]
    needed: int


class _Match(NamedTuple):
    """A template match. `fit` is the aligned word count minus the unaligned words on both sides."""

    fit: int
    license: str
    coverage: float
    first: int
    last: int


class _Scanner:
    """Matches texts against license templates encoded as word IDs."""

    def __init__(self, templates: Iterable[tuple[str, str]], min_coverage: float):
        word_to_id: dict[str, int] = {}
        self._templates = []
        for license_id, text in templates:
            word_ids, required_positions = [], set()
            for part_index, part in enumerate(re.split("[{}]", text)):
                for word in re.findall("[A-Za-z0-9]+", part):
                    if part_index % 2:
                        required_positions.add(len(word_ids))
                    word_ids.append(
                        word_to_id.setdefault(word.lower(), len(word_to_id))
                    )
            if not word_ids:
                raise ValueError(f"a template of {license_id} has no words")
            min_aligned = max(math.ceil(min_coverage * len(word_ids) - 1e-9), 1)
            self._templates.append(
                _Template(license_id, word_ids, required_positions, min_aligned)
            )
        self._vocabulary = pa.array(list(word_to_id), pa.string())

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(pc.ascii_lower(texts), _ASCII_WORD_MASK)
        vocabulary, word_ids = words.vocabulary()
        word_ids = (
            pc.index_in(vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()[word_ids]
        )
        known_positions = np.flatnonzero(word_ids != _UNKNOWN_WORD_ID)
        counts = np.zeros((len(self._vocabulary), len(texts)), np.int32)
        np.add.at(
            counts, (word_ids[known_positions], words.rows_of(known_positions)), 1
        )

        matches_by_row: list[list[_Match]] = [[] for _ in range(len(texts))]
        for template in self._templates:
            unique_ids, template_counts = np.unique(template.words, return_counts=True)
            shared_counts = np.minimum(
                counts[unique_ids], template_counts[:, None]
            ).sum(axis=0)
            has_required = counts[
                [template.words[pos] for pos in template.required]
            ].all(axis=0)
            for row in np.flatnonzero(
                (shared_counts >= template.needed) & has_required
            ):
                doc_word_ids = word_ids[words.offsets[row] : words.offsets[row + 1]]
                matches_by_row[row] += _find_matches(doc_word_ids, template)
        results = [
            _to_character_offsets(words, row, _select_non_overlapping(matches))
            for row, matches in enumerate(matches_by_row)
        ]
        return pa.array(results, pa.list_(_MATCH_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column of template matches in `text` that reach `min_coverage`, best first.

    `templates` contains (license, text) pairs and defaults to those in `license_texts`. Matching
    ignores case, punctuation and line breaks. Each match has a `license`, a `coverage` (the fraction
    of template words aligned) and a code point range [`start`, `end`). When matches overlap, the
    best fit is kept. Rows are scanned independently, and null or empty text has no matches. An
    existing `licenses` column is replaced.
    """
    scanner = _Scanner(
        common_templates() if templates is None else templates, min_coverage
    )
    return with_computed_columns(
        docs, _MATCHES_SCHEMA, lambda texts: [scanner.scan(texts)], max_rows=4096
    )


def _find_matches(word_ids: np.ndarray, template: _Template) -> Iterator[_Match]:
    """Yield matches by aligning the template against the window at each candidate start position."""
    template_length = len(template.words)
    template_counts = Counter(template.words)
    window_size = math.floor(_MAX_LENGTH_RATIO * template_length)
    starts = np.flatnonzero(
        np.isin(word_ids, template.words[: template_length - template.needed + 1])
    )
    shared_counts = np.zeros(len(starts), np.int64)
    for word_id, count in template_counts.items():
        positions = np.flatnonzero(word_ids == word_id)
        window_counts = positions.searchsorted(
            starts + window_size
        ) - positions.searchsorted(starts)
        shared_counts += np.minimum(window_counts, count)

    next_start = 0
    for start in starts[shared_counts >= template.needed].tolist():
        if start < next_start:
            continue
        pairs = align(word_ids[start : start + window_size].tolist(), template.words)
        if len(pairs) >= template.needed and template.required <= {
            pos for _, pos in pairs
        }:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            fit = 3 * len(pairs) - template_length - (last - first + 1)
            yield _Match(
                fit, template.license, len(pairs) / template_length, first, last
            )
            if fit == template_length:
                next_start = last + 1


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches in descending order of fit."""
    covered_positions: set[int] = set()
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.fit, match.first, match.license)
    ):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return selected


def _to_character_offsets(words: Words, row: int, matches: list[_Match]) -> list[tuple]:
    if not matches:
        return []
    text_start, text_end = words.text_starts[row : row + 2]
    char_starts = text_start + np.flatnonzero(
        words.data[text_start:text_end] & 0xC0 != 0x80
    )
    starts = words.starts[words.offsets[row] :]
    ends = words.ends[words.offsets[row] :]
    return [
        (
            license_id,
            coverage,
            *char_starts.searchsorted([starts[first], ends[last]]).tolist(),
        )
        for _, license_id, coverage, first, last in matches
    ]
