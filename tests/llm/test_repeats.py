"""Repeated passages, repeated bytes and suffix arrays against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.frames import documents, odd_documents
from tillroll.llm import repeated_bytes, repeated_passages
from tillroll.llm.suffix_order import suffix_array
from tillroll.llm.texts import words


def kept_items(rows, split, size):
    """What stays of every document when items of windows that start earlier are taken out."""
    seen, out = set(), {}
    for doc, text, *_ in sorted(rows):
        items = split(text or "")
        keep = [True] * len(items)
        for k in range(len(items) - size + 1):
            window = tuple(items[k : k + size])
            if window in seen:
                keep[k : k + size] = [False] * size
            seen.add(window)
        out[doc] = [i for i, k in zip(items, keep, strict=True) if k]
    return out


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(["a", "ab", "abcd"])) for _ in range(rng.randint(0, 20))) + "\0"
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


@pytest.mark.parametrize("size", [4, 20])
def test_repeated_passages(spark, size):
    rows = odd_documents()
    docs = documents(spark, rows)
    joined = repeated_passages.with_spans(docs, repeated_passages.repeated_spans(docs, size))
    kept = repeated_passages.kept_words(F.col("text"), F.col("_spans"))
    cut = repeated_passages.remove_spans(F.col("text"), F.col("_spans"))
    expected = kept_items(rows, words, size)
    found = joined.select("doc_id", "text", kept.alias("kept"), cut.alias("cut")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row["kept"]["text"]) == b" ".join(expected[row["doc_id"]])
        assert row["kept"]["n_removed"] == len(words(row["text"] or "")) - len(expected[row["doc_id"]])
        assert words(row["cut"] or "") == expected[row["doc_id"]]
        assert row["kept"]["n_removed"] or row["cut"] == row["text"]


@pytest.mark.parametrize(("size", "anchor"), [(20, 9), (100, 50)])
def test_repeated_bytes(spark, size, anchor):
    rows = odd_documents()
    docs = documents(spark, rows)
    joined = repeated_passages.with_spans(docs, repeated_bytes.repeated_spans(docs, size, anchor))
    kept = joined.select("doc_id", repeated_bytes.kept_bytes(F.col("text"), F.col("_spans")).alias("kept")).collect()
    expected = kept_items(rows, lambda t: list(t.encode()), size)
    assert {r["doc_id"]: bytes(r["kept"]) for r in kept} == {doc: bytes(left) for doc, left in expected.items()}


@pytest.mark.parametrize("most", [2, 20])
def test_crowded_anchors_are_split(spark, monkeypatch, most):
    """One line of 60 bytes in many surroundings, some of which agree for a few bytes more (made-up text)."""
    monkeypatch.setattr(repeated_bytes, "CROWDED_SEGMENTS", most)
    rng = random.Random(5)
    line = "".join(rng.choice("abcdefghij ") for _ in range(60))
    sides = ["".join(rng.choice("klmno") for _ in range(50)) for _ in range(6)]
    rows = []
    for n in range(80):
        left, right = rng.choice(sides)[-rng.randint(0, 50) :], rng.choice(sides)[: rng.randint(0, 50)]
        rows.append((n, f"{rng.random()}{left}{line}{right}{rng.random()}", None, ""))
    docs = documents(spark, rows)
    joined = repeated_passages.with_spans(docs, repeated_bytes.repeated_spans(docs, 100, 50))
    kept = joined.select("doc_id", repeated_bytes.kept_bytes(F.col("text"), F.col("_spans")).alias("kept")).collect()
    expected = kept_items(rows, lambda t: list(t.encode()), 100)
    assert {r["doc_id"]: bytes(r["kept"]) for r in kept} == {doc: bytes(left) for doc, left in expected.items()}


def test_rows_that_repeat_an_id_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(40))
    docs = documents(spark, [(7, text, None, ""), (7, text, None, ""), (None, "short", None, "")])
    for module in (repeated_passages, repeated_bytes):
        assert module.repeated_spans(docs).count() == 0
        assert module.repeated_spans(docs.limit(0)).count() == 0
