"""Suffix arrays by linear grouping.

Every suffix begins with a longest Lyndon word: the part before the next
smaller suffix.  The first phase sorts suffixes into groups by that word.
Groups are taken in descending order; each one extends the words of the
suffixes that come before its members, which are found over pointers to the
previous suffix of a lower group, and so move up in their own group's place.
The second phase goes through the suffix array from its start and puts into
the next free place of their groups all suffixes whose word ends where the
present suffix begins.  Nothing is renamed or sorted again.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` in order; a suffix that another begins with comes first."""
    n = len(symbols) + 1
    text = [*symbols, min(symbols, default=0) - 1]
    starts: dict[int, list[int]] = {}
    for i, s in enumerate(text):
        starts.setdefault(s, []).append(i)
    # Groups are numbered as they arise; above and below link them in order.
    members = [starts[s] for s in sorted(starts)]
    n_groups = len(members)
    below, above = list(range(-1, n_groups - 1)), [*range(1, n_groups), -1]
    length = [1] * n_groups
    group = [0] * n
    for g, m in enumerate(members):
        for i in m:
            group[i] = g
    previous, done = [-1] * n, bytearray(n)

    g = n_groups - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]  # others have moved up since
        own.sort()
        members[g] = own
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = previous[j]
            previous[i], done[i] = j, 1
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, k in times.items():
            moved.setdefault((-k, group[j]), []).append(j)
        # Followed more often by this group's word is higher; each new group goes right above the old one.
        for k, old in sorted(moved):
            new, up = len(members), above[old]
            members.append(moved[k, old])
            length.append(length[old] - k * length[g])
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
            for j in moved[k, old]:
                group[j] = new
        lowest, g = g, below[g]

    place, free = [0] * len(members), 0
    while lowest >= 0:
        place[lowest] = free
        free += len(members[lowest])
        lowest = above[lowest]
    out = [n - 1] * n
    for at in range(n):
        start = out[at]
        j = start - 1
        while j >= 0 and j + length[group[j]] == start:
            g = group[j]
            out[place[g]] = j
            place[g] += 1
            j = previous[j]
    return out[1:]
