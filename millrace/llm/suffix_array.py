"""Suffix sorting by grouping suffixes with the same Lyndon prefix, in linear time.

A suffix starts with a longest Lyndon word, and suffixes with different ones are ordered by
them.  The first phase finds the groups from the highest down: the suffixes before a group,
which each member reaches by its pointer to the last smaller suffix, get a longer common
prefix, and leave their own group for a higher one next to it.  The second phase goes through
the sorted suffixes from the lowest and puts those that end in front of them next in their group.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Positions of all suffixes of a sequence of numbers in lexicographic order."""
    n = len(text)
    if not n:
        return []
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n  # position of a suffix in order; members of a group stand together
    group = [0] * n  # where the suffix's group starts
    size = [0] * n  # members of the group that starts here
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i], group[i] = at, start
        size[start] += 1
    before = [-1] * n

    top = n
    while top:
        start = group[order[top - 1]]
        reached: dict[int, int] = {}
        for i in sorted(order[start:top]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        by_times: dict[int, list[int]] = {}
        for j, times in reached.items():
            by_times.setdefault(times, []).append(j)
        for times in sorted(by_times, reverse=True):
            left: dict[int, int] = {}
            for j in by_times[times]:
                old = group[j]
                size[old] -= 1
                last = old + size[old]
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
                left[old] = left.get(old, 0) + 1
            for j in by_times[times]:
                old = group[j]
                if old in left:
                    new = old + size[old]
                    for k in range(new, new + left[old]):
                        group[order[k]] = new
                    size[new] = left.pop(old)
        top = start

    result = [0] * n
    free = list(range(n))  # next free place of the group that starts here
    placed = [False] * n
    last = n
    for r in range(-1, n):
        # The empty suffix comes first of all.
        j = (last if r < 0 else result[r]) - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            start = group[j]
            result[free[start]] = j
            free[start] += 1
            j = before[j]
    return result
