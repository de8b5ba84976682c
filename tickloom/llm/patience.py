"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the position pairs of matching words, increasing in both sequences.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing
    subsequence is kept. Each gap between anchors is aligned the same way, since a word repeated in
    the full sequence is often unique within a gap. Gaps without anchors fall back to matching their
    common prefix and suffix.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gap = gaps.pop()
        left_unique, right_unique = _find_unique_positions(
            left, left_start, left_end
        ), _find_unique_positions(right, right_start, right_end)
        common = [
            (left_pos, right_unique[word])
            for word, left_pos in left_unique.items()
            if word in right_unique
        ]
        anchors = longest_increasing_subsequence(common) or _match_prefix_and_suffix(
            left, right, *gap
        )
        pairs += anchors
        if anchors:
            for left_pos, right_pos in [*anchors, (left_end, right_end)]:
                if left_start < left_pos and right_start < right_pos:
                    gaps.append((left_start, left_pos, right_start, right_pos))
                left_start = left_pos + 1
                right_start = right_pos + 1
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _find_unique_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in the range to its position, in position order."""
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def _match_prefix_and_suffix(
    left: Sequence,
    right: Sequence,
    left_start: int,
    left_end: int,
    right_start: int,
    right_end: int,
) -> list[Pair]:
    prefix, suffix = [], []
    while (
        left_start < left_end
        and right_start < right_end
        and left[left_end - 1] == right[right_end - 1]
    ):
        left_end, right_end = left_end - 1, right_end - 1
        suffix.append((left_end, right_end))
    while (
        left_start < left_end
        and right_start < right_end
        and left[left_start] == right[right_start]
    ):
        prefix.append((left_start, right_start))
        left_start = left_start + 1
        right_start = right_start + 1
    return prefix + suffix[::-1]
