"""Groups by shingle overlap equal those found by comparing every pair of texts."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.frames import documents, odd_documents
from tillroll.llm import shingle_overlap as so


def shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))} if words else set()


def by_hand(rows):
    sets = [shingles(row[1]) for row in rows]
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[n][0] for n in range(len(rows)) if group[n] == g and rows[n][0] is not None), default=None) for g in set(group)}
    return sorted((str(r[0]), len(s), str(first[g]), r[0] == first[g]) for r, s, g in zip(rows, sets, group, strict=True))


def near_copies(seed):
    """Chains and stars of edited copies, beside texts that share a long passage."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(300)]
    rows = odd_documents(seed)
    passage = rng.choices(words, k=120)
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([6, 30, 90, 300]))
        for _ in range(rng.choice([1, 3, 9])):
            edited = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((1000 + len(rows), " ".join(edited), None, ""))
            if rng.random() < 0.5:
                text = edited
        rows.append((1000 + len(rows), " ".join(passage + rng.choices(words, k=90)), None, ""))
    return [*rows, (None, rows[-1][1], None, ""), (1001, "same id other text here", None, ""), (1001, rows[5][1], None, "")]


def found(spark, rows):
    groups = so.overlap_groups(documents(spark, rows), shingle=4)
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return sorted((str(r[0]), r[1], str(r[2]), r[3]) for r in groups.collect())


def test_equals_comparing_every_pair(spark, monkeypatch):
    rows = near_copies(3)
    assert found(spark, rows) == by_hand(rows)
    monkeypatch.setattr(so, "BLOCK_CLASSES", 2)
    assert found(spark, rows) == by_hand(rows)


def test_no_documents(spark):
    assert found(spark, []) == [] and found(spark, [(1, None, None, "")]) == [("1", 0, "1", True)]


def test_links_of_one_list_connect_what_overlaps():
    rng = np.random.default_rng(2)
    base = np.sort(rng.choice(10_000, 200, replace=False))
    sets = [np.sort(np.concatenate([[-5], rng.choice(base, 190, replace=False), rng.choice(range(20_000, 30_000), n)])) for n in (0, 5, 9, 150, 3)]
    links = so.list_links(-5, np.arange(5), sets, 80)
    assert {n for link in links for n in link} == {0, 1, 2, 4} and len(links) == 3
    assert so.list_links(int(sets[0][1]), np.arange(5), sets, 80) == []
