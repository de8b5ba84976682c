"""Deobfuscate text with noisy-channel decoding.

The source is modeled as plain lowercase words, passed through a channel that may substitute
homoglyphs ("1d10t"), insert separators ("i d i o t", "i.d.i.o.t") or repeat letters ("idiooot").
Each observed character adds a few arcs to a lattice: emit a letter, emit a word boundary, or skip
the character. The Viterbi algorithm finds the path that minimizes the channel cost plus the cost
under a character 4-gram model of the corpus. Costs are in hundredths of a nat.

Nearly every space between longer segments is a real word boundary, so the first pass decodes each
segment independently. A second pass decodes across the few spaces the model finds unlikely
("id iot").
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_list_array,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    stable_argsort,
)
from tickloom.llm.chunks import MEGABYTE, chunks, with_computed_columns
from tickloom.llm.words import (
    ALPHANUMERIC,
    Words,
    classify_code_points,
    to_code_points,
    from_code_points,
    propagate_nulls,
    split_words,
)

# Leetspeak characters, then Cyrillic homoglyphs, mapped to the letters they may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "і": "i",
}
# Homoglyphs that are also common punctuation.
_PUNCTUATION = "!(*+|"
CHUNK_BYTES = 4 * MEGABYTE

# Channel costs for each type of edit.
_LOOK_ALIKE, _FALSE_ACCENT = 200, 600
_DOUBLED_BY_MISTAKE = 500
_STRETCHED_FOR_EFFECT = 30
_STRAY_SEPARATOR, _SEPARATOR_ENDS_WORD = 100, 150
_SPACE_INSIDE_WORD_COST = 600
# Extra penalty for treating a non-punctuation homoglyph among letters as a separator. A skipped
# character has no model cost, so "1d107" would otherwise decode to "d".
_UNLIKELY_SEPARATOR_COST = 700

# Model alphabet: the word boundary, a to z, and five hash buckets shared by all other letters.
_SYMBOLS, _ORDER = 32, 4
_WORD_END, _NOTHING = 0, -1
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_INTERPOLATION_WEIGHT = 0.9

# Nonzero values of a character's `setting`: second of a repeated pair, a repeat in a longer run,
# last in its segment, or part of a segment with no letters, such as a number.
_DOUBLED = 1
_STRETCHED = 2
_LAST = 3
_WITHOUT_LETTERS = 4
_SPACE = ord(" ")
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_WIDTH = (1 + np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0])).astype(np.uint8)
_MAX_STEPS, _CHARACTERS_AT_ONCE = 64, 1 << 16
# A word has a few states per character, but a long number would have thousands of unlikely ones.
_BEAM_WIDTH = 32

# Maps a character and its setting to (output, cost) candidates. An output of "" deletes it.
_Channel = Callable[[str, int], list[tuple[str, int]]]


def learn_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on `text` and return the cost of each symbol in each context.

    Contexts don't cross word boundaries, and each order is interpolated with the next lower one.
    The model has a fixed size of 32 ** 4 entries.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
        for chunk in chunks(batches):
            symbols = classify_code_points(
                to_code_points(pc.utf8_lower(chunk["text"]))[0], _encode_character
            )
            ngrams = symbols.astype(np.int32)
            in_word = np.ones(len(symbols), bool)
            for lag in range(1, _ORDER):
                in_word[lag:] &= symbols[:-lag] != _WORD_END
                ngrams[lag:] += (symbols[:-lag] * in_word[lag:]) * np.int32(
                    _SYMBOLS**lag
                )
            np.add.at(totals, ngrams, 1)
        observed = np.flatnonzero(totals)
        yield pa.record_batch([observed, totals[observed]], names=["cell", "n"])

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_ngrams, "cell long, n long")
        .filter("cell > 0")
    )
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()

    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for order in range(_ORDER):
        ngram_counts = counts.reshape(-1, _SYMBOLS**order, _SYMBOLS).sum(axis=0)
        totals = ngram_counts.sum(axis=1, keepdims=True)
        weight = _INTERPOLATION_WEIGHT * (totals > 0)
        lower_order_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (
            weight * ngram_counts / np.maximum(totals, 1)
            + (1 - weight) * lower_order_probs
        )
    costs = np.rint(-100 * np.log(probs)).astype(np.int16).ravel()
    # A word boundary in an empty context has zero cost.
    costs[0] = 0
    return costs


def restore_text(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add `restored`: the most likely decoding of `text`, as single-spaced lowercase words.

    Digits and symbols that don't decode to a letter are dropped. A null text stays null.
    """
    return with_computed_columns(
        docs,
        "restored string",
        lambda texts: [restore_chunk(texts, model)],
        max_bytes=CHUNK_BYTES,
    )


def restore_chunk(texts: pa.Array, model: np.ndarray) -> pa.StringArray:
    """Deobfuscate one chunk, decoding each distinct space-delimited segment once."""
    segments = _join_spaced_letters(split_words(pc.utf8_lower(texts)))
    vocabulary, codes = segments.vocabulary()
    decoded = _decode_segments(vocabulary, _get_character_candidates, model)

    merge_idx = np.flatnonzero(
        _compute_join_savings(decoded, codes, model) > _SPACE_INSIDE_WORD_COST
    )
    merge_idx = merge_idx[
        segments.rows_of(merge_idx) == segments.rows_of(merge_idx + 1)
    ]
    first_idx, last_idx = merge_spans(merge_idx, merge_idx + 1)
    run_lengths = last_idx + 1 - first_idx
    segment_idx = concat_ranges(first_idx, run_lengths)
    runs = _decode_segments(
        _join_segments(
            counts_to_offsets(run_lengths), decoded.take(codes[segment_idx])
        ),
        _get_spacing_candidates,
        model,
    )

    # Each decoded run replaces its first segment, and its remaining segments become empty.
    codes = codes.copy()
    codes[segment_idx] = len(decoded) + len(runs)
    codes[first_idx] = len(decoded) + np.arange(len(runs))
    restored = pa.concat_arrays([decoded, runs, pa.array([""])]).take(codes)
    return propagate_nulls(texts, _join_segments(segments.offsets, restored))


def _decode_segments(
    segments: pa.Array, channel: _Channel, model: np.ndarray
) -> pa.StringArray:
    """Decode each segment to its most likely words, each followed by one space."""
    points, offsets = to_code_points(segments)
    decoded = _Lattices(points, offsets, channel).decode(model)
    output_idx = np.flatnonzero(decoded)
    is_space = decoded[output_idx] == _SPACE
    output_idx = output_idx[~(is_space & np.append(True, is_space)[:-1])]
    return from_code_points(decoded[output_idx], np.searchsorted(output_idx, offsets))


def _join_segments(offsets: np.ndarray, decoded: pa.StringArray) -> pa.StringArray:
    return pc.ascii_rtrim(pc.binary_join(to_list_array(offsets, decoded), ""), " ")


def _compute_join_savings(
    decoded: pa.StringArray, codes: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the model cost saved by removing the space between each segment and the next.

    Only symbols whose context crosses the space change in cost.
    """
    points, offsets = to_code_points(pc.ascii_rtrim(decoded, " "))
    symbols = np.pad(classify_code_points(points, _encode_character), (0, _ORDER))
    end_contexts = np.zeros(len(decoded), np.int32)
    in_word = np.ones(len(decoded), bool)
    for lag in range(_ORDER - 1):
        symbol = symbols[offsets[1:] - 2 - lag]
        in_word &= symbol != _WORD_END
        end_contexts += symbol * in_word * np.int32(_SYMBOLS**lag)

    joined_ngrams = end_contexts[codes[:-1]]
    split_ngrams, in_word = np.zeros_like(joined_ngrams), np.ones(
        len(joined_ngrams), bool
    )
    savings = model[joined_ngrams * _SYMBOLS].astype(np.int32)
    for step in range(_ORDER - 1):
        symbol = symbols[offsets[:-1] + step][codes[1:]]
        joined_ngrams, split_ngrams = (
            (ngram & _NUM_CONTEXTS - 1) * _SYMBOLS + symbol
            for ngram in (joined_ngrams, split_ngrams)
        )
        savings += (model[split_ngrams] - model[joined_ngrams]) * in_word
        in_word &= symbol != _WORD_END
    return savings


def _encode_character(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return (
        27 + ord(character) % 5
        if unicodedata.category(character)[0] in "LM"
        else _WORD_END
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge three or more single characters into one segment, allowing trailing punctuation."""
    is_alphanumeric = np.frombuffer(ALPHANUMERIC, bool)
    first_char_ends = words.starts + _UTF8_WIDTH[words.data[words.starts]]
    is_continuation = np.zeros(len(words.starts) + 1, bool)
    is_continuation[1:-1] = (words.ends == first_char_ends)[:-1]
    is_continuation[:-1] &= ~is_alphanumeric[words.data[first_char_ends]]
    is_continuation[words.offsets] = False
    is_continuation[1:-1] &= is_continuation[:-2] | is_continuation[2:]
    return replace(
        words,
        starts=words.starts[~is_continuation[:-1]],
        ends=words.ends[~is_continuation[1:]],
        offsets=words.offsets
        - np.searchsorted(np.flatnonzero(is_continuation), words.offsets),
    )


def _get_character_candidates(character: str, setting: int) -> list[tuple[str, int]]:
    """Return channel candidates within a segment: homoglyphs, accents, separators and repeats."""
    if setting == _LAST:
        return [(" ", 0)]
    is_letter = _encode_character(character) != _WORD_END
    is_likely_letter = character in HOMOGLYPHS and character not in _PUNCTUATION
    penalty = (
        _UNLIKELY_SEPARATOR_COST
        if is_likely_letter and setting != _WITHOUT_LETTERS
        else 0
    )
    candidates = [
        (character, 0) if is_letter else (" ", _SEPARATOR_ENDS_WORD + penalty)
    ]
    substitution_cost = _FALSE_ACCENT if is_letter else _LOOK_ALIKE
    candidates += [
        (letter, substitution_cost) for letter in HOMOGLYPHS.get(character, "")
    ]
    base = unicodedata.normalize("NFKD", character)[0].lower()
    if base != character and "a" <= base <= "z":
        candidates.append((base, substitution_cost))
    if setting == _STRETCHED:
        candidates.append(("", _STRETCHED_FOR_EFFECT))
    elif not is_letter:
        candidates.append(("", _STRAY_SEPARATOR + penalty))
    elif setting == _DOUBLED:
        candidates.append(("", _DOUBLED_BY_MISTAKE))
    return candidates


def _get_spacing_candidates(character: str, setting: int) -> list[tuple[str, int]]:
    """Return channel candidates across decoded segments. The only edit is deleting a space."""
    if character == " " and setting != _LAST:
        return [(" ", 0), ("", _SPACE_INSIDE_WORD_COST)]
    return [(character, 0)]


def _within_beam(lattice: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Flag the `_BEAM_WIDTH` lowest-cost states per lattice. States must be sorted by lattice."""
    offsets = run_offsets(lattice)
    oversized = np.flatnonzero(np.diff(offsets) > _BEAM_WIDTH)
    sizes = np.diff(offsets)[oversized]
    states = concat_ranges(offsets[oversized], sizes)
    ranked = states[stable_argsort(lattice[states] << 24 | cost[states])]
    in_beam = np.ones(len(lattice), bool)
    in_beam[ranked[concat_ranges(0, sizes) >= _BEAM_WIDTH]] = False
    return in_beam


class _Lattices:
    """Decoding lattices holding the arcs for each character of space-terminated segments."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray, channel: _Channel):
        is_repeat = np.zeros(len(points) + 2, bool)
        is_repeat[2:-1] = points[1:] == points[:-1]
        settings = is_repeat[1:-1] * np.where(
            is_repeat[:-2] | is_repeat[2:], _STRETCHED, _DOUBLED
        )
        letter_counts = row_sums(
            classify_code_points(points, _encode_character) != _WORD_END, offsets
        )
        settings[np.repeat(letter_counts == 0, np.diff(offsets))] = _WITHOUT_LETTERS
        settings[offsets[1:] - 1] = _LAST
        encoded = pa.array(points * 8 + settings.astype(np.uint32)).dictionary_encode()
        candidate_lists = [
            channel(chr(key // 8), key % 8) for key in encoded.dictionary.to_pylist()
        ]
        arcs = [
            (
                (ord(output), _encode_character(output), cost)
                if output
                else (0, _NOTHING, cost)
            )
            for candidates in candidate_lists
            for output, cost in candidates
        ]
        self._offsets = offsets
        self._kinds = encoded.indices.to_numpy()
        self._fans = np.array(
            [len(candidates) for candidates in candidate_lists], np.int64
        )
        self._first_arcs = counts_to_offsets(self._fans)
        self._points, self._symbols, self._costs = (
            np.array(arcs, np.int64).reshape(-1, 3).T.copy()
        )

    def decode(self, model: np.ndarray) -> np.ndarray:
        """Return the decoded code point for each character, or 0 if it is deleted.

        Segments longer than `_MAX_STEPS`, far longer than any word, are decoded in slices.
        """
        slice_counts = -(-np.diff(self._offsets) // _MAX_STEPS)
        starts = np.repeat(
            self._offsets[:-1], slice_counts
        ) + _MAX_STEPS * concat_ranges(0, slice_counts)
        lengths = np.diff(starts, append=self._offsets[-1])
        decoded = np.zeros(len(self._kinds), np.uint32)
        for start, end in pairwise(run_offsets(starts // _CHARACTERS_AT_ONCE)):
            for positions, arcs in self._best_paths(
                starts[start:end], lengths[start:end], model
            ):
                decoded[positions] = self._points[arcs]
        return decoded

    def _best_paths(
        self, starts: np.ndarray, lengths: np.ndarray, model: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized Viterbi over many lattices. A state is a (lattice, model context) pair."""
        lattice = np.arange(len(starts))
        context = np.zeros_like(lattice)
        cost = np.zeros_like(lattice)
        active, backpointers = lattice, []
        for step in range(lengths.max()):
            kind = self._kinds[starts[lattice[active]] + step]
            arc_counts = self._fans[kind]
            parent = np.repeat(active, arc_counts)
            arc = concat_ranges(self._first_arcs[kind], arc_counts)
            lattice = lattice[parent]
            context = context[parent]
            symbol = self._symbols[arc]

            ngram = context * _SYMBOLS + symbol
            is_deletion = symbol == _NOTHING
            cost = cost[parent] + self._costs[arc] + model[ngram] * ~is_deletion
            unfinished = lengths[lattice] > step + 1
            context = np.where(is_deletion, context, ngram & _NUM_CONTEXTS - 1)
            context *= unfinished & (symbol != _WORD_END)

            state = lattice * _NUM_CONTEXTS + context
            order = np.argsort(state << 24 | cost, kind="stable")
            best = order[np.diff(state[order], prepend=-1) != 0]
            best = best[_within_beam(lattice[best], cost[best])]
            lattice = lattice[best]
            context = context[best]
            cost = cost[best]
            active = np.flatnonzero(unfinished[best])
            finished = np.flatnonzero(~unfinished[best])
            backpointers.append((lattice, parent[best], arc[best], finished))

        states = np.zeros(0, np.int64)
        for step, (lattice, parent, arc, finished) in reversed(
            list(enumerate(backpointers))
        ):
            states = np.append(states, finished)
            yield starts[lattice[states]] + step, arc[states]
            states = parent[states]
