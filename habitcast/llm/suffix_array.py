"""Suffix arrays by grouping: linear time, without renaming and recursion."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    Suffixes are first grouped by their longest Lyndon prefix. Groups are taken in descending
    order; each member points to the nearest suffix before it that belongs to a smaller group, and
    that suffix's prefix grows by the member's. Suffixes that have grown leave for a group of their
    own just above the old one, further up the more copies they took in. Then, from the smallest
    suffix on, every suffix puts those whose Lyndon prefix ends where it starts at the front of
    what is left of their group.
    """
    n = len(text)
    # a group is known by the first of the places that it takes up in the result
    counts = [0] * 257
    for c in text:
        counts[c + 1] += 1
    for c in range(256):
        counts[c + 1] += counts[c]
    group = [counts[c] for c in text]
    end = {counts[c]: counts[c + 1] for c in range(256) if counts[c + 1] > counts[c]}
    members: dict[int, list[int]] = {start: [] for start in end}
    for i, g in enumerate(group):
        members[g].append(i)
    length, smaller = [1] * n, [-1] * n
    last = {stop: start for start, stop in end.items()}

    at = n
    while at:
        at = start = last[at]
        own = length[0]
        taken: dict[int, int] = {}
        for i in members[start]:
            if group[i] != start:
                continue  # it left for a higher group
            own = length[i]
            p = i - 1
            while p >= 0 and group[p] > start:
                p = smaller[p]
            if p >= 0 and group[p] == start:
                p = smaller[p]  # members come in text order, so this one is done
            smaller[i] = p
            if p >= 0:
                taken[p] = taken.get(p, 0) + 1
        if len(taken) == 1:
            (p, k), = taken.items()
            moves = [(k, group[p], p)]
        else:
            moves = [(k, group[p], p) for p, k in taken.items()]
            moves.sort(reverse=True)
        for (k, old), grown in groupby(moves, itemgetter(0, 1)):
            grown = [p for _, _, p in grown]
            stop = end[old]
            new = stop - len(grown)
            for p in grown:
                length[p] += k * own
            if new == old:
                continue  # the whole group grew alike
            grown.reverse()
            for p in grown:
                group[p] = new
            members[new], end[new], last[stop] = grown, stop, new
            end[old], last[new] = new, old

    ending: list[list[int] | None] = [None] * (n + 1)
    for i, size in enumerate(length):
        if (there := ending[i + size]) is None:
            ending[i + size] = [i]
        else:
            there.append(i)
    order = [0] * n
    front = dict.fromkeys(members, 0)

    def place(suffixes: list[int] | None) -> None:
        for p in suffixes or ():
            g = group[p]
            order[g + front[g]] = p
            front[g] += 1

    place(ending[n])
    for at in range(n):
        place(ending[order[at]])
    return order
