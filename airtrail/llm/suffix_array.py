"""Suffix arrays in linear time by grouping, without recursion.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken in
descending order: each tells the nearest smaller suffix before its members that
its own prefix goes on, which splits that suffix's group. The pointers to those
previous smaller suffixes then give the order inside all groups in one ascending
pass.
"""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``text``, in lexicographic order."""
    n = len(text)
    symbols = sorted(set(text))
    number = {symbol: i for i, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    lower = list(range(-1, len(symbols) - 1))
    upper = [*range(1, len(symbols)), -1][: len(symbols)]
    done = bytearray(n)
    previous = [-1] * n
    descending = []
    top = len(symbols) - 1
    while top >= 0:
        own = [i for i in members[top] if group[i] == top]
        own.sort()
        followed: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and (done[j] or group[j] == top):
                j = previous[j]
            previous[i] = j
            if j >= 0:
                followed[j] = followed.get(j, 0) + 1
        for i in own:
            done[i] = 1
        if own:
            descending.append((top, len(own)))
        # A suffix whose prefix goes on with this group's ranks above the rest of its group, and the
        # higher the more often it does. Each new group goes right above the old one, highest first.
        for times in sorted(set(followed.values()), reverse=True):
            new: dict[int, int] = {}
            for j, found in followed.items():
                if found == times:
                    old = group[j]
                    if old not in new:
                        at = new[old] = len(members)
                        members.append([])
                        lower.append(old)
                        upper.append(upper[old])
                        lower[upper[old]] = at
                        upper[old] = at
                    group[j] = new[old]
                    members[new[old]].append(j)
        top = lower[top]

    place = [0] * len(members)
    start = 0
    for g, size in reversed(descending):
        place[g] = start
        start += size
    order = [0] * n
    placed = bytearray(n)
    for rank in range(-1, n):
        # The suffixes whose next smaller one is this: those before it, until one that is smaller still.
        j = (order[rank] if rank >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[place[g]] = j
            place[g] += 1
            placed[j] = 1
            j = previous[j]
    return order
