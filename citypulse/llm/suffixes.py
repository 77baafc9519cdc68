"""Suffix arrays by grouping suffixes under their Lyndon prefixes, in linear time.

The Lyndon prefix of a suffix is its longest prefix that is smaller than all of its own
suffixes; the suffix behind it is the next smaller one.  So suffixes are ordered by their
Lyndon prefix, and those that share one by the suffix behind it.

First, groups of suffixes are processed in descending order.  They begin as one group for
each symbol.  When a group's turn comes, its prefix is final, and each member extends the
prefix of the previous smaller suffix, which stands to its left.  Suffixes extended by the
same prefix equally often leave their group for a new one right above it.  Then one pass in
ascending order hands every suffix its place: a suffix follows the one behind its prefix.
No suffix is ever renamed and sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; a suffix that ends first is smaller."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    cuts = [*np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])).tolist(), n]
    places = order.tolist()
    members = [places[a:b] for a, b in zip(cuts, cuts[1:])]
    begins, ends, widths = cuts[:-1], cuts[1:], [1] * len(members)
    ending = dict(zip(ends, range(len(members))))  # the group whose range ends at a place
    group = [0] * (n + 1)
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    group[n] = -1
    # Neighbours among the suffixes not yet processed; n (at index -1 too) is outside.
    left, right = list(range(-1, n)), list(range(1, n + 2))
    top = n
    while top > 0:
        g = ending[top]
        own = [i for i in members[g] if group[i] == g]
        members[g] = own
        top, width = begins[g], widths[g]
        times: dict[int, int] = {}
        parent = -1
        for i in own:
            before = left[i]
            if before < 0 or group[before] != g:
                parent = before
            if parent >= 0:
                times[parent] = times.get(parent, 0) + 1
        for i in own:
            a, b = left[i], right[i]
            if a >= 0:
                right[a] = b
            if b < n:
                left[b] = a
        split: dict[tuple[int, int], list[int]] = {}
        for p, k in times.items():
            split.setdefault((group[p], k), []).append(p)
        for old, k in sorted(split, reverse=True) if len(split) > 1 else split:
            moved = split[old, k]
            new, end = len(members), ends[old]
            for p in moved:
                group[p] = new
            members.append(moved)
            begins.append(end - len(moved))
            ends.append(end)
            widths.append(widths[old] + k * width)
            ending[end] = new
            ends[old] = end - len(moved)
            if ends[old] > begins[old]:
                ending[ends[old]] = old
    follows: list[list[int] | None] = [None] * (n + 1)
    for i in range(n):
        behind = i + widths[group[i]]
        if follows[behind] is None:
            follows[behind] = [i]
        else:
            follows[behind].append(i)
    result, free = [0] * n, begins
    for k in range(-1, n):
        waiting = follows[result[k] if k >= 0 else n]
        if waiting:
            for i in waiting:
                g = group[i]
                result[free[g]] = i
                free[g] += 1
    return np.array(result, np.int64)
