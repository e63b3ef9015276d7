"""Hard negatives equal those found by scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, _row string"


def by_hand(rows, is_anchor):
    known = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for at, (anchor, v, label) in enumerate(known):
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(v, w, strict=False)), i, other) for n, (i, w, other) in enumerate(known) if n != at]
        scored.sort()
        for positive, pid, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            out += [(anchor, pid, rank, i, -positive, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)]
    return sorted(out)


def odd_vectors(seed, count, size=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for n in range(count):
        v = [x + rng.gauss(0, 0.7) for x in rng.choice(centres)]
        rows.append((n, centres[0] if rng.random() < 0.3 else v, rng.randrange(3), "clash"))
    rows += [(900, None, 1, ""), (901, [], 1, ""), (902, [None] * size, 1, ""), (903, [float("nan")] * size, 0, "")]
    rows += [(910, [1.0, float("inf")], 0, ""), (920, [0.0] * size, 1, ""), (930, [1.0, 2.0], 0, ""), (None, centres[0], 0, "")]
    return rows + [(940, centres[1], None, ""), (950, centres[2], 2, ""), (950, centres[2], 2, ""), (960, centres[3], 7, "")]


def mined(spark, rows, **options):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, **options)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(tuple(r) for r in found.collect())


def test_equals_scoring_every_pair(spark, monkeypatch):
    rows = odd_vectors(1, 400)
    want = by_hand(rows, lambda i: i % 10 == 0)
    assert len(want) > 300 and mined(spark, rows) == want
    monkeypatch.setattr(hn, "ROWS", 100)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    assert mined(spark, rows) == want


def test_nothing_to_mine(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 0, "")]) == []
    assert mined(spark, [(10, [1.0], 0, "")]) == []


@pytest.mark.parametrize("seed", range(5))
def test_bounds_hold_every_score(seed):
    rng = np.random.default_rng(seed)
    rows, anchors = rng.integers(-300, 300, (80, 5)), rng.integers(-300, 300, (30, 5))
    rows[:3], anchors[:2] = 0, rows[5:7]
    references = hn.pick_references(rows, 4)
    angles = hn.angles_to(rows, references)
    tile = np.argsort(angles[:, 0])[:10]
    norms = np.linalg.norm(rows[tile], axis=1)
    low, high = hn.score_bounds(
        hn.angles_to(anchors, references), np.linalg.norm(anchors, axis=1), angles[tile].min(0), angles[tile].max(0), norms.min(), norms.max()
    )
    scores = hn.exact_products(anchors, rows[tile])
    assert (scores == anchors @ rows[tile].T).all()
    assert (low[:, None] <= scores).all() and (scores <= high[:, None]).all()
    assert (high < 300**2 * 5).any()
