"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter


def suffix_array(text: str) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    ``text`` must end with a character that is smaller than all others and
    occurs nowhere else.

    Suffixes start out grouped by their first character. Groups are taken from
    the highest down. Every suffix of a group points to the nearest suffix
    before it that lies in a lower group (its previous smaller one), and the
    suffixes pointed at move to new groups right above their old ones, further
    up the more pointers they got. Each then shares its longest Lyndon prefix
    with the rest of its group. A last pass over the array puts every group's
    suffixes in order: a suffix is placed when the next smaller one after it is
    reached, by following the same pointers.
    """
    size = len(text)
    by_character: dict[str, list[int]] = {}
    for place, character in enumerate(text):
        by_character.setdefault(character, []).append(place)
    members = [by_character[c] for c in sorted(by_character)]
    group = [0] * size
    for g, places in enumerate(members):
        for place in places:
            group[place] = g
    counts = [len(places) for places in members]
    below = [*range(-1, len(members) - 1)]
    above = [*range(1, len(members)), -1]
    bottom = 0
    # jump[i + 1] leads to the nearest place at or before i whose group is still to come.
    jump = [*range(size + 1)]
    previous = [-1] * size

    g = len(members) - 1
    while g >= 0:
        places = members[g]
        if len(places) != counts[g]:
            places = members[g] = [p for p in places if group[p] == g]
        for p in places:
            jump[p + 1] = p
        found = []
        for p in places:
            k = p
            while jump[k] != k:
                jump[k] = jump[jump[k]]
                k = jump[k]
            if k:
                previous[p] = k - 1
                found.append(k - 1)
        if len(found) == 1:
            moves = [found]
        else:
            times = Counter(found)
            moves = [[] for _ in range(max(times.values(), default=0))]
            for p, n in times.items():
                moves[-n].append(p)
        for moved in moves:
            fresh: dict[int, int] = {}
            left = Counter([group[p] for p in moved]) if len(moved) > 1 else None
            for p in moved:
                old = group[p]
                if (left[old] if left and old not in fresh else 1) == counts[old] and old not in fresh:
                    continue
                new = fresh.get(old)
                if new is None:
                    new = fresh[old] = len(members)
                    members.append([])
                    counts.append(0)
                    up = above[old]
                    above.append(up)
                    below.append(old)
                    above[old] = new
                    if up >= 0:
                        below[up] = new
                members[new].append(p)
                counts[new] += 1
                counts[old] -= 1
                group[p] = new
        g = below[g]

    free, start, g = [0] * len(members), 0, bottom
    while g >= 0:
        free[g] = start
        start += counts[g]
        g = above[g]
    order = [-1] * size
    order[0] = size - 1
    placed = bytearray(size)
    placed[size - 1] = 1
    for place in order:
        p = place - 1
        while p >= 0 and not placed[p]:
            placed[p] = 1
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            p = previous[p]
    return order
