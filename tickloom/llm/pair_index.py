"""Vectorized byte-pair merges over a batch of pieces, using an inverted index of pair positions."""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickloom.llm.arrays import look_up, run_offsets, stable_argsort

_NONE = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge table. Row r of `rules` holds the left, right and merged tokens for rank r.

    `pairs` holds the encoded mergeable pairs in sorted order, and `ranks` holds their ranks.
    """

    rules: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_rules(cls, rules: np.ndarray) -> "Merges":
        """Index the rules. Each token must be created before a rule uses it, as training ensures."""
        creation_ranks = np.full(rules.max(initial=0) + 1, _NONE)
        creation_ranks[rules[:, 2]] = ranks = np.arange(len(rules))
        if (creation_ranks[rules[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pairs = _encode_pairs(rules[:, 0], rules[:, 1])
        order = np.argsort(pairs, kind="stable")
        return cls(rules, pairs[order], order.astype(np.int32))


class _PairIndex:
    """Maps each mergeable pair to the positions of its left token, with a min-heap of ranks.

    Uses lazy deletion: positions invalidated by a merge stay in the index and are skipped on use.
    """

    def __init__(self, merges: Merges):
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        ranks = look_up(
            self._merges.pairs, self._merges.ranks, _encode_pairs(left, right), _NONE
        )
        order = stable_argsort(ranks - _NONE)
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NONE:
                self._positions[rank] = [positions[start:end]]
                heapq.heappush(self._active, rank)

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each variable-length piece until no rule applies, and return tokens and offsets.

    Tokens form a doubly linked list. Each step applies the lowest-ranked active merge at all its
    positions, then reindexes only the adjacent pairs.
    """
    # `_NONE` indexes a trailing sentinel, so piece boundaries need no special case.
    tokens = np.append(symbols, _NONE).astype(np.int32)
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets - 1] = prev_pos[offsets] = _NONE

    index = _PairIndex(merges)
    index.add(np.arange(len(symbols)), tokens[:-1], tokens[next_pos[:-1]])
    while index:
        rank, positions = index.pop_lowest()
        left, right, merged = merges.rules[rank]
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged, _NONE
        next_pos[positions] = next_pos[right_positions]
        # If a left neighbour also just merged, `prev_pos` still points to its removed right token.
        neighbours = prev_pos[positions]
        changed = np.append(positions, neighbours[tokens[neighbours] != _NONE])
        prev_pos[next_pos[positions]] = positions
        index.add(changed, tokens[changed], tokens[next_pos[changed]])

    remaining = np.flatnonzero(tokens != _NONE)
    return tokens[remaining], np.searchsorted(remaining, offsets)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other overlapping pair in a run such as "aaaaa", starting with the first."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
