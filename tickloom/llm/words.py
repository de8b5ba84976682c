"""Vectorized word and code point operations on a chunk of texts, using flat arrays."""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    distinct,
    flatten_bytes,
    merge_spans,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)

# Lookup tables that map word bytes to 1. Both treat all non-ASCII bytes as part of a word.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:ends[i]]`; text t starts at word `offsets[t]`.

    In `data`, text t begins at `text_starts[t]` and is followed by one space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def only_in(self, row_mask: np.ndarray) -> "Words":
        """Keep only the words of the texts selected by `row_mask`, preserving row indices."""
        counts = self.counts * row_mask
        indices = concat_ranges(self.offsets[:-1], counts)
        offsets = counts_to_offsets(counts)
        return replace(
            self, starts=self.starts[indices], ends=self.ends[indices], offsets=offsets
        )

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        gaps_and_words = to_binary_array(boundaries, self.data)
        encoded = gaps_and_words.take(
            np.arange(1, len(boundaries), 2)
        ).dictionary_encode()
        return encoded.dictionary.view(pa.string()), encoded.indices.to_numpy()

    def hashes(self, seed: int = 0, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix` bytes."""
        lengths = self.ends - self.starts
        if prefix is not None:
            lengths = np.minimum(lengths, prefix)
        salt = mix64(np.array([seed]))
        hashes = mix64(self._eight_bytes(self.starts, lengths) ^ salt)
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) >> 3
        byte_offsets = 8 * concat_ranges(1, block_counts)
        word_indices = np.repeat(long_words, block_counts)
        tail_blocks = self._eight_bytes(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        position_salts = mix64(byte_offsets.view(np.uint64) ^ salt)
        hashes[long_words] += row_sums(
            mix64(tail_blocks ^ position_salts), counts_to_offsets(block_counts)
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `size`-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the union of half-open word spans, without merging across texts."""
        row_bits = self.rows_of(starts) << 32
        starts, ends = merge_spans(starts + row_bits, ends + row_bits)
        return starts & 0xFFFFFFFF, ends & 0xFFFFFFFF

    def cut(
        self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray
    ) -> pa.StringArray:
        """Remove already merged word spans, and their trailing separators, from the texts."""
        rows = self.rows_of(starts)
        next_word_starts = np.append(self.starts, len(self.data))[ends]
        byte_starts = self.starts[starts] - rows
        byte_ends = np.minimum(next_word_starts, self.text_starts[rows + 1] - 1) - rows
        data, offsets = flatten_bytes(texts.fill_null(""))
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_bytes = counts_to_offsets(byte_ends - byte_starts)[
            np.searchsorted(rows, np.arange(len(offsets)))
        ]
        result = to_binary_array(offsets - removed_bytes, data[keep_mask]).view(
            pa.string()
        )
        return propagate_nulls(texts, result)


def split_words(texts: pa.Array, byte_table: bytes = NON_WHITESPACE) -> Words:
    """Tokenize texts into maximal runs of bytes flagged in `byte_table`. Null text has no words."""
    joined, text_starts = flatten_bytes(_append_space(texts))
    data = joined.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(b"\0" + data.translate(byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    offsets = np.searchsorted(starts, text_starts)
    return Words(np.frombuffer(data, np.uint8), starts, ends, offsets, text_starts)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each `hashes[i:i + size]`, doubling the width per step."""
    width = 1
    while width < size:
        step = min(width, size - width)
        left = hashes[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        left *= GOLDEN_GAMMA
        left += hashes[step:]
        hashes, width = left, width + step
    return hashes


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points, with a space appended to each text, and per-text offsets."""
    padded = _append_space(texts)
    utf32_bytes = flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), counts_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def from_code_points(code_points: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Convert a ragged array of code points to strings."""
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return to_binary_array(char_starts[offsets], data).view(pa.string())


def classify_code_points(
    code_points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return a uint8 class for each code point, calling `classify` once per distinct character."""
    alphabet = np.append(np.arange(128), distinct(code_points[code_points > 127]))
    table = np.zeros(alphabet[-1] + 1, np.uint8)
    table[alphabet] = [classify(chr(code_point)) for code_point in alphabet.tolist()]
    return table.take(code_points)


def propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Return `results` with nulls wherever `inputs` is null."""
    return (
        pc.if_else(inputs.is_valid(), results, None) if inputs.null_count else results
    )


def _append_space(texts: pa.Array) -> pa.StringArray:
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
