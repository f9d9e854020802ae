"""Suffix arrays by grouping suffixes under their longest Lyndon prefix."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, in linear time.

    Suffixes start out grouped by first symbol.  Groups are taken from the
    highest to the lowest: each member points to the nearest position before
    it in a lower group, and the positions pointed to move up behind the rest
    of their own group, further the more members point to them.  At the end a
    group holds the suffixes that share their longest Lyndon prefix.  One more
    pass over the groups from the lowest suffix on then puts every suffix in
    its place: what stands before a placed suffix is the next of its group.
    """
    n = len(symbols)
    text = np.concatenate([np.asarray(symbols, np.int64), [np.iinfo(np.int64).min]])
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.searchsorted(ranked, ranked)
    members, place = order.tolist(), np.empty(n + 1, np.int64)
    place[order] = np.arange(n + 1)
    group = np.empty(n + 1, np.int64)
    group[order] = first
    place, group = place.tolist(), group.tolist()
    ends = {}  # of groups that lost members: one past their last
    previous = [-1] * (n + 1)

    end = n
    while end >= 0:
        start = group[members[end]]
        pointed: dict[int, int] = {}
        for s in sorted(members[start:end + 1]) if end > start else (members[end],):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if len(pointed) == 1:
            moves = pointed.items()
        else:
            moves = sorted(pointed.items(), key=lambda item: -item[1])
        at = 0
        moves = list(moves)
        while at < len(moves):
            count, moved = moves[at][1], {}
            while at < len(moves) and moves[at][1] == count:
                p = moves[at][0]
                old = group[p]
                last = ends.get(old)
                if last is None:
                    last = old
                    ends[old] = last = int(np.searchsorted(first, old, side="right"))
                last -= 1
                other, where = members[last], place[p]
                members[where], members[last] = other, p
                place[other], place[p] = where, last
                ends[old] = last
                moved.setdefault(old, []).append(p)
                at += 1
            for old, those in moved.items():
                new = ends[old]
                ends[new] = new + len(those)
                for p in those:
                    group[p] = new
        end = start - 1

    # ``group`` now orders the suffixes; each group is filled from its start.
    out, free, placed = [n] + [0] * n, dict(), [False] * (n + 1)
    placed[n] = True
    for i in range(n + 1):
        s = out[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            at = free.get(g, g)
            out[at], free[g], placed[s] = s, at + 1, True
            s = previous[s]
    return np.array(out[1:], np.int64)
