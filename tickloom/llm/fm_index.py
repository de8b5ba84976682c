"""Word-level FM-index for one shard (Ferragina and Manzini, 2000), with batched queries."""

import numpy as np

from tickloom.llm.arrays import counts_to_offsets, run_offsets, stable_argsort

SAMPLE_STEP = 16


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.zeros(len(bits) // 64 + 1, "<u8")
        self._blocks.view(np.uint8)[: len(packed)] = packed
        self._before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[block_idx] + np.bitwise_count(
            self._blocks[block_idx] & mask
        )


class WaveletTree:
    """A balanced, pointerless wavelet tree: all nodes of a level share one bit vector.

    Each level stores its left children before its right children (the wavelet matrix layout), so
    one rank query per level maps a position to its offset in its symbol's leaf.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_right = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = run_offsets(symbols)[:-1]
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels:
            positions = self._descend(level, positions, symbols >> bit & 1)
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            is_right = level.get(positions)
            symbols = 2 * symbols + is_right
            positions = self._descend(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _descend(
        level: BitVector, positions: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(positions)
        return np.where(is_right, level.zeros + ranks, positions - ranks)


class FMIndex:
    """Phrase index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._smaller = counts_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1], len(self._smaller) - 1)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each phrase `symbols[start:start + length]`.

        The range is empty if the phrase doesn't occur. Negative symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._smaller[-1])
        active, match_length = np.arange(len(starts)), 0
        while len(active):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            unmatched = active[symbol < 0]
            high[unmatched] = low[unmatched]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            for bound in (low, high):
                bound[active] = self._smaller[symbol] + self._transform.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix by LF-mapping back to a sampled suffix."""
        starts = np.zeros(len(suffixes), np.int64)
        active, steps = np.arange(len(suffixes)), 0
        while len(active):
            is_sampled = self._sampled.get(suffixes)
            starts[active[is_sampled]] = (
                self._samples[self._sampled.rank(suffixes[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access(suffixes[~is_sampled])
            active = active[~is_sampled]
            suffixes = self._smaller[symbols] + ranks
            steps = steps + 1
        return starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on ties. `text` must end in a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min((63 - size.bit_length()) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = stable_argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        runs = run_offsets(keys[order])
        run_lengths = np.diff(runs)
        ranks[sorted_suffixes] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
