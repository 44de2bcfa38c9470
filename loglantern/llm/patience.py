"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, ascending in both sequences.

    The common prefix and suffix match first. In between, the longest common subsequence of unique
    items provides anchors, and the gaps around those anchors are aligned in the same way.
    """
    matches = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_start, left_end, right_start, right_end = pending_ranges.pop()
        while left_start < left_end and right_start < right_end:
            if left[left_start] == right[right_start]:
                matches.append((left_start, right_start))
                left_start = left_start + 1
                right_start = right_start + 1
            elif left[left_end - 1] == right[right_end - 1]:
                left_end, right_end = left_end - 1, right_end - 1
                matches.append((left_end, right_end))
            else:
                break
        left_index, right_index = _index_unique_items(
            left, left_start, left_end
        ), _index_unique_items(right, right_start, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (left_index[item], right_index[item])
                for item in left_index
                if item in right_index
            ]
        )
        if anchors:
            matches += anchors
            lower_bounds, upper_bounds = [
                (left_start - 1, right_start - 1),
                *anchors,
            ], [*anchors, (left_end, right_end)]
            pending_ranges += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in zip(lower_bounds, upper_bounds)
            ]
    return sorted(matches)


def _index_unique_items(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[items[pos]] = None if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting."""
    pile_tops, piles = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        piles[pile : pile + 1] = [(match, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
