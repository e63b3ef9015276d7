"""Language, toxicity and language-model scores on small corpora made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.frames import documents, odd_documents
from tillroll.llm import language_id, lattice_scores, toxicity


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))

    learn = [(n, text(lang), lang, "") for n, lang in enumerate(["aa", "bb"] * 10)]
    profiles = language_id.language_profiles(documents(spark, [*learn, (98, None, "aa", ""), (99, "x", None, "")]))
    new = [(n, text(lang), lang, "") for n, lang in enumerate(["aa", "bb"] * 10)]
    rows = [*new, (50, None, "und", ""), (51, " 12 !", "und", "")]
    found = documents(spark, rows).select("lang", language_id.predict_language(F.col("text"), profiles).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    nothing = documents(spark, rows).select(language_id.predict_language(F.col("text"), profiles.limit(0)).alias("p"))
    assert {r["p"]["lang"] for r in nothing.collect()} == {"und"}


def test_long_texts_count_like_short_ones(monkeypatch):
    text = "Ab cd éf " * 300
    whole = language_id._grams(text)
    monkeypatch.setattr(language_id, "_PIECE", 9 * 100)
    pieces = language_id._grams(text)
    assert (whole[0] == pieces[0]).all() and abs(whole[1] - pieces[1]).max() <= 3


def test_toxicity_learns_the_telling_words(spark):
    rng = random.Random(8)

    def text(bad):  # the insult is a nonsense word
        return " ".join([*rng.choices(["sun", "tree", "walk", "blue", "tea"], k=20), *(["Grumblefink!"] if bad else [])])

    rows = [(n, text(n % 4 == 0), n % 4 == 0) for n in range(200)]
    examples = spark.createDataFrame([(n, t, int(b)) for n, t, b in rows] + [(900, None, 1), (901, "", 0)], "doc_id bigint, text string, toxic int")
    index = toxicity.fit_examples(examples)
    asked = spark.createDataFrame([("you grumblefink", 1), ("blue tea", 0), (None, 0), ("", 0)], "text string, toxic int")
    for row in asked.select("toxic", toxicity.score_toxicity(F.col("text"), index).alias("s")).collect():
        assert (row["s"]["score"] >= 0.5) == bool(row["toxic"])
    both = asked.select(*(toxicity.score_toxicity(F.col("text"), index, evidence=e).alias(f"s{e:d}") for e in (False, True))).collect()
    assert all(r.s0.score == r.s1.score and r.s0.terms is None and r.s1.terms is not None for r in both)
    none = toxicity.fit_examples(examples.limit(0))
    assert asked.select(toxicity.score_toxicity(F.col("text"), none)["score"]).count() == 4


def test_block_search_finds_the_nearest(monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    weights = rng.random((12, 50)) * (rng.random((12, 50)) < 0.4)
    term, example = np.nonzero(weights)
    index = toxicity.index_vectors(np.arange(12, dtype=np.uint64), np.ones(12), example, term, weights[term, example], np.zeros(50, int), np.ones(50), np.arange(50), 0.5)
    for _ in range(50):
        at, vector = np.sort(rng.choice(12, 3, replace=False)), rng.random(3)
        cosines = vector @ weights[at]
        for rest in (0.0003, 0.3, 0.9):
            monkeypatch.setattr(toxicity, "REST", rest)
            assert np.allclose(index.nearest(at, vector, 6)[1], np.sort(cosines[cosines > 0])[::-1][:6])


def test_toxicity_in_a_language_with_few_examples(spark):
    rng = random.Random(5)
    words = {lang: [f"{lang}{''.join(rng.choices('aeioumnst', k=4))}" for _ in range(60)] for lang in ("b", "k")}

    def text(lang, bad):  # the insults are nonsense words
        return " ".join([*rng.choices(words[lang], k=25), *([f"{lang}grumblefink"] if bad else [])])

    rows = [(n, text("b", n % 10 == 0), int(n % 10 == 0)) for n in range(400)]
    rows += [(1000 + n, text("k", n < 5), int(n < 5)) for n in range(40)]
    index = toxicity.fit_examples(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    asked = spark.createDataFrame([(lang, text(lang, bad), bad) for lang in words for bad in (True, False) for _ in range(10)], "lang string, text string, toxic boolean")
    scored = asked.select("lang", "toxic", toxicity.score_toxicity(F.col("text"), index)["score"].alias("score")).collect()
    for lang in words:
        assert all((r["score"] >= 0.5) == r["toxic"] for r in scored if r["lang"] == lang)


def test_word_probability_sums_over_all_cuts():
    pieces = lattice_scores.read_pieces(lattice_scores.default_vocabulary_path())
    scores = np.log(np.random.default_rng(1).random((pieces.size, 2)) / pieces.size)
    word, plain = b"theing", {}
    text = b" " + word
    for (a, b), (_, ids) in pieces.edges(np.frombuffer(text, np.uint8).astype(np.uint64)[None]).items():
        plain[a, b] = scores[ids[0], 0]

    def total(at):
        return 1.0 if at == len(text) else sum(math.exp(s) * total(b) for (a, b), s in plain.items() if a == at)

    found = lattice_scores.word_log_probabilities([word, b"x" * 3000], pieces, scores)
    assert math.isclose(found[0, 0], math.log(total(0)), rel_tol=1e-9) and np.isfinite(found).all()
    expected = lattice_scores.expected_pieces([word], np.ones((1, 2)), pieces, scores)
    assert 1 <= expected[:, 0].sum() <= len(text)


def test_the_longest_piece_is_an_edge_too():
    """A word that is one long piece of the vocabulary can be cut into just that piece."""
    pieces = lattice_scores.read_pieces(lattice_scores.default_vocabulary_path())
    text = " действительно".encode()
    edges = pieces.edges(np.frombuffer(text, np.uint8).astype(np.uint64)[None])
    assert len(text) > 20 and (0, len(text)) in edges


def test_base_scores_and_counts(spark, monkeypatch):
    monkeypatch.setattr(lattice_scores, "FREQUENT_WORDS", 5)
    rows = odd_documents()
    docs = documents(spark, rows).withColumn("learn", F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r for r in lattice_scores.score_texts(docs, "learn", "lang").collect()}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    counts = Counter(t for doc, own in tokens.items() if doc % 3 for t in own)
    size, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for doc, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (size + 0.5 * (kinds + 1))) for t in own)
        row = found[doc]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), size)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and -1e6 < row["score"] < 0
    assert lattice_scores.score_texts(docs.limit(0), "learn").count() == 0


def test_longer_unspaced_texts_are_less_likely(spark):
    rng = random.Random(6)
    run = "".join(rng.choices("abcdefghijklmnop", k=4000))
    docs = documents(spark, [*odd_documents(), *[(1000 + n, run[:n], None, "") for n in (500, 1000, 2000, 4000)]])
    found = lattice_scores.score_texts(docs.withColumn("learn", F.col("doc_id") < 1000), "learn", "lang").where("doc_id >= 1000")
    scores = [r["score"] for r in found.orderBy("doc_id").collect()]
    assert all(1.7 < longer / shorter < 2.3 for shorter, longer in zip(scores, scores[1:], strict=False))
