"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(first: Sequence[Hashable], second: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, in increasing order in both sequences.

    Common prefixes and suffixes are matched first. The longest common subsequence of the items
    that are unique on both sides provides anchors, and the gaps between them are aligned in turn.
    """
    matches = []
    gaps = [(range(len(first)), range(len(second)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and first[left[end]] == second[right[end]]:
                matches.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        if not left or not right:
            continue
        left_unique, right_unique = _singles(first, left), _singles(second, right)
        candidates = [
            (idx, right_unique[item])
            for item, idx in left_unique.items()
            if item in right_unique
        ]
        if anchors := _longest_increasing_subsequence(candidates):
            matches += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)


def _singles(items: Sequence[Hashable], indices: range) -> dict[Hashable, int]:
    """Map each item that occurs exactly once within ``indices`` to its index, preserving order."""
    seen = {}
    for idx in indices:
        seen[items[idx]] = None if items[idx] in seen else idx
    return {item: idx for item, idx in seen.items() if idx is not None}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence whose second index also increases, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    reversed_pairs = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]
