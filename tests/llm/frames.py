"""Small document tables for the tests, made up here."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, score string"


def odd_documents(seed: int = 3, rows: int = 60) -> list[tuple]:
    """Random texts over few words, with copies, overlaps, empty, NULL, very short, odd and long ones."""
    rng = random.Random(seed)
    vocabulary = ["la", "Le", "café", "x", "dog,", "run", "naïve", "ß", "tree", "9", "It's", "ÉTÉ", "sun", "日本語"]
    passage = " ".join(rng.choice(vocabulary) for _ in range(45))
    texts: list[str | None] = [None, "", " \n\t ", "a", "a", passage, passage, f"x {passage} y", "no " * 200, "ab" * 400]
    while len(texts) < rows:
        words = [rng.choice(vocabulary) for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.4:
            words[len(words) // 2 : len(words) // 2] = passage.split()[rng.randint(0, 10) : rng.randint(25, 45)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return [(n, text, rng.choice(["fr", "en", None]), "kept") for n, text in enumerate(texts)]


def documents(spark, rows: list[tuple] | None = None):
    """The rows as a table in three partitions, out of order."""
    rows = odd_documents() if rows is None else rows
    return spark.createDataFrame(rows[::2] + rows[1::2], SCHEMA).coalesce(3)
