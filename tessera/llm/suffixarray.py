"""Suffix array by grouping, in linear time and without recursion.

Suffixes are first grouped by their Lyndon prefixes. Groups are taken in
descending order; a group's members point to the previous smaller suffix, whose
prefix they extend, so the suffixes pointed to move to new groups right above
their old ones. Then the groups are emptied in ascending order: each sorted
suffix settles the place of the suffixes that lead to it.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a sequence of integers from 0 on, in lexicographic order."""
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    counts = np.bincount(symbols)
    firsts = np.cumsum(counts) - counts
    # A group is named by its first place in the suffix array; below[p] is the group that ends before p.
    group = firsts[symbols].tolist()
    width, members, below = [0] * size, {}, [0] * (size + 1)
    order = np.argsort(symbols, kind="stable").tolist()
    for first, count in zip(firsts.tolist(), counts.tolist()):
        if count:
            width[first], below[first + count] = count, first
            members[first] = order[first:first + count]

    previous = [-1] * size
    end = size
    while end:
        own = below[end]
        pointed: dict[int, int] = {}
        for at in members.pop(own):
            if group[at] != own:
                continue
            p = at - 1
            while p >= 0 and group[p] >= own:
                p = previous[p]
            previous[at] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moves.setdefault((-times, group[p]), []).append(p)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            count = len(moved)
            if count == width[old]:
                continue
            top = old + width[old]
            new = top - count
            width[old] -= count
            width[new] = count
            below[top], below[new] = new, old
            moved.sort()
            members[new] = moved
            for p in moved:
                group[p] = new
        end = own

    out = [-1] * size
    following = list(range(size))
    placed = [False] * size

    def settle(at: int) -> None:
        while at >= 0 and not placed[at]:
            placed[at] = True
            place = following[group[at]]
            following[group[at]] = place + 1
            out[place] = at
            at = previous[at]

    # The end of the sequence is smaller than every suffix.
    settle(size - 1)
    for place in range(size):
        settle(out[place] - 1)
    return np.array(out)
