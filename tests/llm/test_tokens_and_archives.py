"""Round trips of token ids and web archives, and benchmark passages against brute force."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.frames import documents, odd_documents
from tillroll.llm import byte_bpe, decontamination, warc


def test_stitched_chunks_encode_like_whole_texts(spark):
    rng = random.Random(6)
    marks = ["a", "été", "  ", "\n\n", " ", "'ll", "12", "!?", "\n b", "日本", "it's", " \t"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 400))) for _ in range(60)]
    rows = [(n, t, None, "") for n, t in enumerate([*texts, None, "", "x" * 900, " " * 900, "<|endoftext|>"])]
    path = byte_bpe.default_ranks_path()
    encoding = byte_bpe._encoding(path, byte_bpe.SPLIT_PATTERN)
    encoded = byte_bpe.encode_texts(documents(spark, rows), path, chunk_chars=64, overlap_chars=16)
    found = encoded.withColumn("back", byte_bpe.decode_ids(F.col("token_ids"), path)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row["token_ids"] == encoding.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_archive_round_trip(spark, scratch_dir):
    pages = [(1, "http://a/\r\nb", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "v", ""), (5, "w", "WARC/1.1\r\n\r\n\r\nWARC-Type: x"), (6, "w", "<p>é</p>")]
    for least, stored in ((0, {6, 4, 5}), (5, {6, 3, 4, 5})):
        path = os.path.join(scratch_dir, f"archive-{least}")
        warc.write_captures(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path, least_bytes=least)
        rows = warc.assemble_captures(warc.read_records(spark, path)).collect()
        assert len(rows) == len(pages)
        for row in rows:
            page = int(row["metadata"][0]["fields"].split(":")[1])
            payload = (pages[page - 1][2] or "").encode()
            capture = row["capture"]
            assert row["request"]["concurrent_to"] == capture["record_id"]
            assert (capture["type"] == "response") == (page in stored)
            assert capture["payload_bytes"] == len(payload)
            assert capture["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert capture["payload"] is None or bytes(capture["payload"]) == payload


def test_index_finds_every_window():
    rng = np.random.default_rng(4)
    for _ in range(60):
        text = np.append(rng.integers(0, 4, rng.integers(1, 60)), 0)
        windows = np.array([[0, a, b] for a in range(4) for b in range(1, 4)])
        index = decontamination.FMIndex(text, 3)
        low, high = index.search(windows)
        for window, a, b in zip(windows, low, high, strict=True):
            own = window[window > 0]
            places = [k for k in range(len(text) - len(own) + 1) if (text[k : k + len(own)] == own).all()]
            assert sorted(index.locate(np.arange(a, max(a, b)))) == places


def test_benchmark_windows(spark, monkeypatch):
    rows = odd_documents()
    items = [(1, rows[5][1]), (2, rows[20][1]), (10, "La, café"), (11, None), (12, "?"), (None, rows[30][1]), (2, rows[20][1])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for name, text in items:
        own = decontamination.item_words(text)
        for k in range(max(1, len(own) - 4) if own else 0):
            windows.setdefault(tuple(own[k : k + 5]), set()).update([] if name is None else [str(name)])
    for block in (1_000_000, 10):
        monkeypatch.setattr(decontamination, "PHRASE_WORDS", block)
        found = decontamination.benchmark_matches(documents(spark, rows), benchmark, size=5)
        found = {r["doc_id"]: r for r in found.withColumn("n_hit", decontamination.words_in_spans(F.col("spans"))).collect()}
        assert len(found) == len(rows)
        for doc, text, *_ in rows:
            own, hit, names = decontamination.item_words(text), set(), set()
            for window, owners in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(own[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        names |= owners
            assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["items"]) == (len(own), len(hit), sorted(names))
    assert {r["n_words"] > 0 for r in decontamination.benchmark_matches(documents(spark, rows), benchmark.limit(0)).collect()} == {True, False}
