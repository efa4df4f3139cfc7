"""Suffix arrays by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in ascending order.

    Suffixes are first grouped by their Lyndon prefix, the longest prefix that
    is smaller than all its own suffixes. Groups are taken in descending order.
    A suffix that is taken extends the prefix of the nearest suffix before it
    that is smaller, which so far is in a lower group: that one moves to a new
    group just above its own, the higher the more often its prefix is extended
    at once. As suffixes are unlinked when they are taken, the pointers to the
    previous and next smaller suffix are always at hand, and each suffix is
    taken once.

    What follows a Lyndon prefix is the next smaller suffix. So the order inside
    all groups comes from one pass over the suffixes in ascending order, in
    which each puts those whose next smaller suffix it is into the next free
    place of their groups. No suffixes are compared and no names are given anew.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    members = [part.tolist() for part in np.split(order, cuts)] if n else []
    first = np.empty(n, np.int64)
    first[order] = np.repeat(np.arange(len(members)), np.diff([0, *cuts, n]))
    group = first.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    smaller_before, smaller_after = list(range(-1, n)), list(range(1, n + 1))
    size = [len(m) for m in members]
    room, now, left = [0] * len(members), len(members) - 1, n
    while now >= 0:
        taken = members[now]
        if len(taken) > size[now]:
            taken = [i for i in taken if group[i] == now]
        left -= len(taken)
        room[now] = left
        extended: dict[int, int] = {}  # suffixes that move, and how often each is extended
        for i in taken:
            p, q = smaller_before[i], smaller_after[i]
            smaller_before[q] = p
            if p >= 0:
                smaller_after[p] = q
                if size[group[p]] > 1:  # else it is alone and in its place
                    extended[p] = extended.get(p, 0) + 1
        if extended:
            moved: dict[int, list[int]] = {}
            times = max(extended.values()) if len(extended) < len(taken) else 1
            while times:  # the most extended go highest
                for p, n_times in extended.items():
                    if n_times == times:
                        old = group[p]
                        if old in moved:
                            moved[old].append(p)
                        else:
                            moved[old] = [p]
                for old, some in moved.items():
                    if len(some) == size[old]:
                        continue  # all that are left in the group: it stays as it is
                    size[old] -= len(some)
                    new, up = len(members), above[old]
                    below[up] = above[old] = new
                    below.append(old)
                    above.append(up)
                    members.append(some)
                    size.append(len(some))
                    room.append(0)
                    for p in some:
                        group[p] = new
                moved.clear()
                times = max((t for t in extended.values() if t < times), default=0) if times > 1 else 0
        members[now] = None
        now = below[now]
    sorted_suffixes = [0] * n
    at = -1
    suffix = n
    while True:
        i = suffix - 1
        while i >= 0 and smaller_after[i] == suffix:
            place = room[group[i]]
            room[group[i]] = place + 1
            sorted_suffixes[place] = i
            i = smaller_before[i]
        at += 1
        if at == n:
            return np.array(sorted_suffixes, np.int64)
        suffix = sorted_suffixes[at]
