"""Encoding and decoding with a byte-level BPE vocabulary in the `tokenizers` JSON format.

Texts are cut into segments at white space, each distinct segment of a chunk is split into pieces
once, and all distinct pieces are merged at once (see `pair_index`). Nothing is shuffled. Segments
beyond plain Latin text are normalised and split by that library, so that its Unicode tables apply.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tickloom.llm.arrays import (
    to_list_array,
    flatten_bytes,
    list_offsets,
    counts_to_offsets,
    concat_ranges,
)
from tickloom.llm.chunks import MEGABYTE, with_computed_columns
from tickloom.llm.pair_index import Merges, apply_merges
from tickloom.llm.words import Words, split_words

_CHUNK_BYTES = 4 * MEGABYTE
# The bytes that byte-level vocabularies write as themselves; the others count up from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + place): byte
    for place, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# No UTF-8 text holds this byte, so it can mark a piece as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"
# The last but one byte of every non-ASCII white-space character in UTF-8.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The split pattern that is built into the format's byte-level step.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The supported normalisers. Only the first changes a plain segment, in any version of Unicode.
_LOWERCASE = {"type": "Lowercase"}
_NORMALIZERS = (
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PLAIN_SEGMENT_PATTERN = r"^ ?[\x21-\x7E\xA1-\x{24F}]*$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, in the form that travels to the tasks.

    `alphabet` gives a byte's token inside a piece (row 0) and at its end (row 1).
    Decoding joins the tokens' `spellings` with `separator`.
    """

    normalizer: Normalizer | None
    splitter: PreTokenizer
    lowercase: bool
    pattern: str
    special: dict[str, int]
    alphabet: np.ndarray
    merges: Merges
    spellings: pa.BinaryArray
    separator: bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; none for a null text."""
        segments = _split_segments(texts)
        distinct_segments, segment_codes = segments.vocabulary()
        pieces = self._pieces(distinct_segments)
        coded = pieces.flatten().dictionary_encode()
        tokens, by_piece = apply_merges(*self._symbols(coded.dictionary), self.merges)
        piece_codes = coded.indices.to_numpy()
        tokens, by_segment = _expand_part_tokens(
            tokens, by_piece, piece_codes, list_offsets(pieces)
        )
        tokens, by_text = _expand_part_tokens(
            tokens, by_segment, segment_codes, segments.offsets
        )
        return to_list_array(by_text, tokens)

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids, special tokens included. Unknown ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        known = (ids >= 0) & (ids < len(self.spellings))
        offsets = list_offsets(token_ids)
        offsets -= np.searchsorted(np.flatnonzero(~known), offsets)
        joined = pc.binary_join(
            to_list_array(offsets, self.spellings.take(ids[known])), self.separator
        )
        return pa.array(
            [data.as_py().decode(errors="replace") for data in joined], pa.string()
        )

    def _pieces(self, segments: pa.StringArray) -> pa.ListArray:
        """Each segment's pieces in UTF-8."""
        longest_first = sorted(self.special, key=len, reverse=True)
        special = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        is_plain = pc.and_not(
            pc.match_substring_regex(segments, _PLAIN_SEGMENT_PATTERN),
            pc.match_substring_regex(segments, special),
        )
        find_pieces = regex.compile(self.pattern).findall
        around_special = re.compile(f"({special})")
        fold = str.lower if self.lowercase else str
        texts, flags = (
            cells.to_numpy(zero_copy_only=False) for cells in (segments, is_plain)
        )
        pieces, offsets = [], [0]
        for text, plain in zip(texts.tolist(), flags.tolist()):
            pieces += (
                find_pieces(fold(text))
                if plain
                else self._split(around_special.split(text))
            )
            offsets.append(len(pieces))
        return to_list_array(offsets, pa.array(pieces, pa.binary()))

    def _split(self, parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            if part in self.special:
                yield _SPECIAL_TOKEN_MARKER + part.encode()
                continue
            normalized = (
                part if self.normalizer is None else self.normalizer.normalize_str(part)
            )
            for piece, _ in self.splitter.pre_tokenize_str(normalized):
                yield bytes(map(_CHAR_TO_BYTE.get, piece))

    def _symbols(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that each piece starts from: one per byte, or its special token."""
        marked = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in self.special],
            pa.binary(),
        )
        which = pc.index_in(pieces, marked)
        data, offsets = flatten_bytes(
            pc.if_else(which.is_valid(), _SPECIAL_TOKEN_MARKER, pieces)
        )
        symbols = self.alphabet[0].take(data)
        last = offsets[1:] - 1
        special_ids = pa.array(self.special.values(), pa.int32()).take(which)
        symbols[last] = pc.coalesce(
            special_ids, self.alphabet[1].take(data[last])
        ).to_numpy()
        return symbols, offsets


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Read a tokenizer file from `folder`, by default the one that `TOKENIZER_DIR` names.

    Its pieces must end where white space follows other text, as with the usual split patterns.
    Options that would change the result and aren't supported raise `ValueError`.
    """
    source = (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    settings = json.loads(source)
    _check_supported(settings)
    model = settings["model"]
    parts = Tokenizer.from_str(source)
    ids = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}

    alphabet = np.zeros((2, 256), np.int32)
    for character, byte in _CHAR_TO_BYTE.items():
        alphabet[:, byte] = ids[character], ids[character + suffix]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)

    as_bytes = settings["decoder"] is not None
    spellings = [b""] * (max((ids | special).values()) + 1)
    for token, number in (ids | special).items():
        plain = token in special or not as_bytes
        spellings[number] = (
            token.encode() if plain else bytes(map(_CHAR_TO_BYTE.get, token))
        )
    return Vocabulary(
        parts.normalizer,
        parts.pre_tokenizer,
        _LOWERCASE in _get_normalizers(settings),
        _get_split_pattern(settings),
        special,
        alphabet,
        Merges.from_rules(rules),
        pa.array(spellings, pa.binary()),
        b"" if as_bytes else b" ",
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add `token_ids` for the whole `text`, and with `round_trip` also their `decoded` text.

    Nothing is added, cut or padded; a special token's string in the text becomes that token. A
    null text is empty. Each row is encoded alone. Columns of the added names are replaced.
    """

    def compute(texts: pa.Array) -> list:
        token_ids = vocabulary.encode(texts)
        return [token_ids, vocabulary.decode(token_ids)] if round_trip else [token_ids]

    added = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_computed_columns(docs, added, compute, max_bytes=_CHUNK_BYTES)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the text of `token_ids`. A null list gives an empty text."""
    return with_computed_columns(
        rows,
        "decoded string",
        lambda ids: [vocabulary.decode(ids)],
        reads=["token_ids"],
    )


def _get_normalizers(settings: dict) -> list[dict]:
    normalizer = settings["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def _get_split_pattern(settings: dict) -> str | None:
    """The regular expression whose matches are the pieces, if the split is that simple."""
    splitter = settings["pre_tokenizer"] or {}
    match splitter.get("pretokenizers", [splitter]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    problems = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout": model.get("dropout"),
        "a prefix for continuing pieces": model.get("continuing_subword_prefix"),
        "whole words that skip the merges": model.get("ignore_merges"),
        "its normalizer": any(
            step not in _NORMALIZERS for step in _get_normalizers(settings)
        ),
        "its pre-tokenizer": _get_split_pattern(settings) is None,
        "its decoder": (settings["decoder"] or {}).get("type", "ByteLevel")
        != "ByteLevel",
        "added tokens that depend on spacing or case": any(
            any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or re.search(r"\s", token["content"])
            for token in settings["added_tokens"]
        ),
    }
    if unsupported := [problem for problem, present in problems.items() if present]:
        raise ValueError(f"not supported in this tokenizer: {', '.join(unsupported)}")


def _split_segments(texts: pa.Array) -> Words:
    """The texts cut wherever white space follows other text, which no piece runs across."""
    words = split_words(texts)
    ends = words.ends
    may_follow_space = words.data[ends - 1] > 127
    may_follow_space &= np.isin(words.data[ends - 2], _MULTIBYTE_SPACE_BYTES)
    is_end = np.zeros(len(words.data), bool)
    is_end[ends[~may_follow_space]] = is_end[words.text_starts[1:] - 1] = True

    ends = np.flatnonzero(is_end)
    offsets = np.searchsorted(ends, words.text_starts)
    starts = np.roll(ends, 1)
    starts[offsets[:-1]] = words.text_starts[:-1]
    return replace(words, starts=starts, ends=ends, offsets=offsets)


def _expand_part_tokens(
    tokens: np.ndarray, by_part: np.ndarray, parts: np.ndarray, by_whole: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """From the tokens of each distinct part and the parts of each whole, each whole's tokens."""
    counts = np.diff(by_part)[parts]
    return (
        tokens[concat_ranges(by_part[parts], counts)],
        counts_to_offsets(counts)[by_whole],
    )
