"""Suffix arrays by linear grouping.

The longest Lyndon word at the start of a suffix ends where the next smaller
suffix begins.  Suffixes that share this word form a group, and groups in the
order of their words are nearly sorted: inside one, what follows the word decides.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(order: list[int], group: list[int], size: list[int]) -> list[int]:
    """Refine groups by first symbol to groups by Lyndon prefix, and return each suffix's previous smaller one.

    ``order`` holds the suffixes group by group, ``group`` where the group of each
    begins and ``size`` how many it holds from there on.  Groups are final once
    reached from above: each lengthens the words of the smaller suffixes before it.
    """
    place = [0] * len(order)
    for k, i in enumerate(order):
        place[i] = k
    smaller = [-1] * len(order)
    end = len(order)
    while end:
        start = group[order[end - 1]]
        followers: dict[int, int] = {}
        for i in sorted(order[start:end]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                followers[p] = followers.get(p, 0) + 1
        # The more often this group's word follows, the larger the suffix.
        for count in sorted(set(followers.values()), reverse=True):
            longer = [p for p, c in followers.items() if c == count]
            for p in longer:
                g = group[p]
                size[g] -= 1
                last, here = g + size[g], place[p]
                other = order[last]
                order[here], place[other] = other, here
                order[last], place[p] = p, last
            moved = [group[p] + size[group[p]] for p in longer]
            for p, g in zip(longer, moved):
                group[p] = g
                size[g] += 1
        end = start
    return smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` begin, in ascending order; a suffix comes before those that it begins."""
    n = len(symbols) + 1
    closed = np.append(symbols.astype(np.int64), -1)  # the end is smaller than any symbol
    order = np.argsort(closed, kind="stable")
    new = np.flatnonzero(np.diff(closed[order], prepend=-2))
    size, group = np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    size[new] = np.diff(new, append=n)
    group[order] = np.repeat(new, size[new])
    group = group.tolist()
    smaller = _lyndon_groups(order.tolist(), group, size.tolist())

    # Suffixes of one group follow the order of what comes after their word: the next smaller suffix.
    out, free, placed = [n - 1] * n, list(range(n)), bytearray(n)
    for k in range(n):
        i = out[k] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            g = group[i]
            out[free[g]] = i
            free[g] += 1
            i = smaller[i]
    return np.array(out[1:], np.int64)
