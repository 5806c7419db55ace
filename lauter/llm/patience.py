"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs ``(i, j)`` with ``a[i] == b[j]``, strictly increasing in both indices.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of items unique on
    both sides anchors the alignment, and the gaps between anchors are aligned in the same way.
    """
    matches = []
    gaps = [(range(len(a)), range(len(b)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and a[left[end]] == b[right[end]]:
                matches.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        if (
            left
            and right
            and (
                anchors := _longest_increasing_subsequence(
                    _candidate_matches(
                        _index_positions(a, left), _index_positions(b, right)
                    )
                )
            )
        ):
            matches += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(i + 1, k), range(j + 1, m))
                for (i, j), (k, m) in zip(boundaries, boundaries[1:])
            ]
    return sorted(matches)


def _index_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in span:
        positions[items[i]].append(i)
    return positions


def _candidate_matches(
    positions_a: dict[Hashable, list[int]], positions_b: dict[Hashable, list[int]]
) -> list[Match]:
    """Match items that are unique on both sides. If there are none, pair each common item's occurrences in order."""
    common = [
        (positions, positions_b[item])
        for item, positions in positions_a.items()
        if item in positions_b
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    return sorted(
        match for left, right in unique or common for match in zip(left, right)
    )


def _longest_increasing_subsequence(candidates: list[Match]) -> list[Match]:
    """Return the longest subsequence that also increases in ``j``, using patience sorting."""
    pile_tops, tail_nodes = [], []
    for match in candidates:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        tail_nodes[pile : pile + 1] = [(match, tail_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
