"""SimHash groups against all pairs, and the searches they rest on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.llm.frames import documents, odd_documents
from tillroll.llm import fingerprints, near_duplicates
from tillroll.llm.components import connected_components


def groups_by_pairs(values, most):
    """The smallest member reachable from each value, over all pairs."""
    name = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= most and name[a] > name[b]:
                    name[a], changed = name[b], True
    return name


def test_links_connect_what_pairs_connect(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    values = sorted({int(c) ^ (int(np.uint64(1) << np.uint64(a)) if a < 63 else 0) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 62, (9, 2))})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for largest in (50_000, 6):
        monkeypatch.setattr(near_duplicates, "LARGEST_BUCKET", largest)
        found = connected_components(near_duplicates.fingerprint_links(table, 3))
        names = {r["node"]: r["component"] for r in found.collect()}
        assert {v: names.get(v, v) for v in values} == groups_by_pairs(values, 3)


def test_masks_cover_every_small_difference():
    rng = np.random.default_rng(2)
    sample = rng.integers(0, 2**63, 300).astype(np.uint64)
    for most in (1, 3, 4):
        masks = near_duplicates.search_masks(sample, 1_000_000, most)
        for _ in range(300):
            apart = sum(1 << int(b) for b in rng.choice(64, most, replace=False))
            assert any(mask & apart == 0 for mask in masks)


def test_groups_of_odd_documents(spark):
    rows = odd_documents()
    found = near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    names = groups_by_pairs(sorted(set(prints.values())), 3)
    for row in found:
        same = [d for d, p in prints.items() if names[p] == names[row["fingerprint"]]]
        assert row["component_id"] == min(same)
    assert prints[0] == prints[1] == prints[2] == 0
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "lang", "score"]
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in found}
    assert near_duplicates.near_duplicate_groups(documents(spark, rows).limit(0)).count() == 0


def test_fingerprint_search_finds_all_within_radius(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(-(2**62), 2**62, (20, 4))
    near = base.copy()
    for k, row in enumerate(near):
        for bit in rng.choice(256, k % 7, replace=False):
            row[bit // 64] ^= np.int64(np.uint64(1) << np.uint64(bit % 64))
    table = [spark.createDataFrame([(r.tolist(),) for r in rows], "fingerprint array<bigint>") for rows in (base, near)]
    found = fingerprints.within_radius(*table, radius=4).collect()
    assert sorted(r["bits"] for r in found) == sorted(k % 7 for k in range(20) if k % 7 <= 4)


def test_fingerprints_and_successors(spark):
    docs = documents(spark).select("doc_id", "text").withColumn("print", fingerprints.fingerprint(F.col("text")))
    rows = {r["doc_id"]: r for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    order = sorted(rows, reverse=True)
    assert len(order) == docs.count()
    for doc, after in zip(order, [*order[1:], order[0]], strict=True):
        assert rows[doc]["next_text"] == rows[after]["text"]
    assert rows[5]["print"] == rows[6]["print"] and rows[0]["print"] == [0, 0, 0, 0]
    like = docs.where("doc_id = 5").select(fingerprints.likeness(F.col("print"), F.col("print"))).first()[0]
    assert like == 1.0
