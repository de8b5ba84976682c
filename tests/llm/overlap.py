"""Pure-Python reference implementation of near-duplicate clustering."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

from tests.llm.corpus import split_on_whitespace


def bag(text: str | None, shingle_size: int = 5) -> Counter:
    """Count the word shingles in the lowercased text."""
    words = split_on_whitespace((text or "").lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return Counter(tuple(words[start : start + shingle_size]) for start in starts)


def compute_jaccard_similarity(left: Counter, right: Counter) -> float:
    """Compute the weighted Jaccard similarity of two shingle bags."""
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / max(left.total() + right.total() - intersection, 1)


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Pair each node with the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        new_root, old_root = sorted((roots[src], roots[dst]))
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return sorted(roots.items())


def compute_exact_clusters(texts: Mapping[int, str | None]) -> list[tuple[int, int]]:
    """Cluster documents by the exact similarity of all pairs that share a shingle."""
    bag_sizes = {}
    inverted_index = defaultdict(list)
    intersections = Counter()
    for doc_id, text in texts.items():
        bag_sizes[doc_id] = (shingle_counts := bag(text)).total()
        for shingle, count in shingle_counts.items():
            inverted_index[shingle].append((doc_id, count))
    for postings in inverted_index.values():
        for (left_id, count), (right_id, other_count) in combinations(postings, 2):
            intersections[left_id, right_id] += min(count, other_count)
    edges = (
        (left_id, right_id)
        for (left_id, right_id), intersection in intersections.items()
        if intersection / (bag_sizes[left_id] + bag_sizes[right_id] - intersection)
        >= 0.8
    )
    return find_component_roots(texts, edges)
