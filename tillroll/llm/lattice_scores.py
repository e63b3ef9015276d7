"""Language-model scores from a subword lattice.

A word can be cut into pieces of an existing vocabulary in many ways. Every
piece has a probability, a cut's probability is the product over its pieces,
and a word's is the sum over all its cuts, found by a forward recursion over
its bytes in log space. Words seen in learning are pieces too: a fixed part of
each count is taken off and handed to the smaller pieces, whose probabilities
are learned by expectation-maximisation over the same lattice. All this runs
once per distinct word instead of once per occurrence.

Texts of one kind (a language, say) share a set of probabilities; a text's
probability is the sum over all kinds, so a text's own kind need not be known.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import lowered_words
from tillroll.storage import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words scored from a table that every task holds; all other words are joined.
FREQUENT_WORDS = 100_000
#: What is taken off every word's count for the smaller pieces.
DISCOUNT = 0.75
#: Most kinds of text told apart: the most frequent ones; all others count as one more.
KINDS = 7
#: Part of every kind's probability that follows the whole corpus.
SHARED = 0.05
_FLUSH = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def default_vocabulary_path() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Pieces:
    """The vocabulary, looked up by a running hash of bytes; a piece that starts a word begins with a space."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            found = [base64.b64decode(line.split()[0]) for line in lines]
        self.size, self.longest = len(found), max(map(len, found))
        hashes = np.zeros(self.size, np.uint64)
        for place in range(self.longest):
            longer = np.array([len(p) > place for p in found])
            byte = np.array([p[place] if len(p) > place else 0 for p in found], np.uint64)
            hashes = np.where(longer, (hashes + byte + np.uint64(1)) * _STEP, hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.sieve = np.zeros(1 << 22, bool)
        self.sieve[hashes >> np.uint64(42)] = True

    def edges(self, text: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For each start and end in a matrix of equally long texts, the rows with a piece there and its id."""
        found, width = {}, text.shape[1]
        hashes = np.zeros(text.shape, np.uint64)
        for size in range(1, min(self.longest, width) + 1):
            hashes = (hashes[:, : width - size + 1] + text[:, size - 1 :] + np.uint64(1)) * _STEP
            starts, rows = np.nonzero(self.sieve[hashes >> np.uint64(42)].T)
            keys = hashes[rows, starts]
            at = np.minimum(np.searchsorted(self.hashes, keys), self.size - 1)
            real = self.hashes[at] == keys
            starts, rows, ids = starts[real], rows[real], self.order[at[real]]
            cuts = np.searchsorted(starts, np.arange(width - size + 2))
            for start in range(width - size + 1):
                part = slice(cuts[start], cuts[start + 1])
                if part.start < part.stop:
                    found[start, start + size] = rows[part], ids[part]
        return found


@lru_cache(maxsize=2)
def read_pieces(path: str) -> Pieces:
    """The vocabulary of a rank file, read once per process."""
    return Pieces(path)


def _equal_lengths(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of equally long words and a matrix of their bytes behind a space."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        width = int(sizes[group[0]]) if len(group) else 0
        for at in range(0, len(group), max(1, 2_000_000 // (width + 1))):
            some = group[at : at + max(1, 2_000_000 // (width + 1))]
            text = np.frombuffer(b"".join(b" " + words[k] for k in some), np.uint8).reshape(len(some), width + 1)
            yield some, text.astype(np.uint64)


def _forward(edges: dict, rows: int, width: int, scores: np.ndarray) -> np.ndarray:
    """Log probability of each prefix (place, row, kind), summed over its cuts."""
    sums = np.full((width + 1, rows, scores.shape[1]), -np.inf)
    sums[0] = 0.0
    for start, end in sorted(edges, key=lambda edge: (edge[1], edge[0])):
        at, ids = edges[start, end]
        sums[end, at] = np.logaddexp(sums[end, at], sums[start, at] + scores[ids])
    return sums


def word_log_probabilities(words: list[bytes], pieces: Pieces, scores: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability over all its cuts, for each kind (column) of ``scores``."""
    out = np.full((len(words), scores.shape[1]), -np.inf)
    for places, text in _equal_lengths(words):
        out[places] = _forward(pieces.edges(text), *text.shape, scores)[-1]
    return out


def expected_pieces(words: list[bytes], weights: np.ndarray, pieces: Pieces, scores: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words' cuts, for each kind; ``weights`` has a row a word."""
    out = np.zeros(scores.shape)
    for places, text in _equal_lengths(words):
        edges, (rows, width) = pieces.edges(text), text.shape
        sums = _forward(edges, rows, width, scores)
        share = np.zeros_like(sums)
        share[width] = weights[places]
        for start, end in sorted(edges, key=lambda edge: (-edge[1], edge[0])):
            at, ids = edges[start, end]
            part = share[end, at] * np.exp(sums[start, at] + scores[ids] - sums[end, at])
            share[start, at] += part
            for kind in range(out.shape[1]):
                out[:, kind] += np.bincount(ids, part[:, kind], len(out)) if len(ids) > 5000 else 0
            if len(ids) <= 5000:
                np.add.at(out, ids, part)
    return out


def _many(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    """Batches put together to about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def count_words(docs: DataFrame, kind_col: str, kinds: int, text_col: str = "text") -> DataFrame:
    """``word`` (binary), ``total`` and one count ``k0``, ``k1``... for each kind: its occurrences in those rows.

    ``kind_col`` numbers the kinds from 0; rows where it is NULL count in ``total`` only.
    """
    names = [f"k{n}" for n in range(kinds)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int | None, Counter] = {}

        def rows(limit: int) -> Iterator[pa.RecordBatch]:
            for kind, counts in sums.items():
                if len(counts) > limit:
                    n, none = np.fromiter(counts.values(), np.int64, len(counts)), np.zeros(len(counts), np.int64)
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), n, *[n if k == kind else none for k in range(kinds)]], names=["word", "total", *names])
                    counts.clear()

        for batch in batches:
            for text, kind in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts = sums.setdefault(kind, Counter())
                counts.update(lowered_words(text.as_py() or ""))
                if len(counts) > _FLUSH:
                    yield from rows(_FLUSH)
        yield from rows(0)

    schema = "word binary, total bigint, " + ", ".join(f"{n} bigint" for n in names)
    counts = docs.select(text_col, kind_col).mapInArrow(count, schema)
    return counts.groupBy("word").agg(*[F.sum(n).alias(n) for n in ("total", *names)])


def learn_piece_scores(counts: DataFrame, kinds: int, vocabulary_path: str | None = None, rounds: int = 2) -> np.ndarray:
    """Natural log probability of every piece (row) for every kind (column), from :func:`count_words`.

    Each distinct word of a kind gives the smaller pieces the same part of its
    count, so all weigh alike. Starts from equal probabilities. Each round sums
    expected piece counts over all words; only these sums, one row per piece of
    the vocabulary, reach the driver.
    """
    path = vocabulary_path or default_vocabulary_path()
    size = read_pieces(path).size
    scores = np.full((size, kinds), -np.log(size))
    columns = [(F.col(f"k{n}") > 0).cast("double") for n in range(kinds)]
    learned = counts.select("word", F.array(*columns).alias("weights")).where(F.exists("weights", lambda w: w > 0))
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(scores.shape)
            for table in _many(batches):
                sums += expected_pieces(table["word"].to_pylist(), _matrix(table["weights"], len(table)), read_pieces(path), scores)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch([used, *sums[used].T], names=["piece", *[f"k{n}" for n in range(kinds)]])

        found = learned.mapInArrow(expect, "piece bigint, " + ", ".join(f"k{n} double" for n in range(kinds)))
        rows = found.groupBy("piece").agg(*[F.sum(f"k{n}") for n in range(kinds)]).toPandas().to_numpy()
        sums = np.full((size, kinds), 0.01)
        sums[rows[:, 0].astype(int)] += rows[:, 1:]
        scores = np.log(sums / sums.sum(axis=0))
    return scores


def _mixed(seen: np.ndarray, cut: np.ndarray, totals: np.ndarray, distinct: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability for each kind, from its counts and the log probability of its cuts.

    All sums stay in log space, as a long word's probability is too small for a float.
    """
    with np.errstate(divide="ignore"):
        counted = np.log(np.maximum(seen - DISCOUNT, 0))
    own = np.logaddexp(counted, np.log(DISCOUNT * distinct + 1) + cut) - np.log(totals + 1)
    corpus = np.logaddexp.reduce(own + np.log(prior), axis=1)
    return np.logaddexp(np.log(1 - SHARED) + own, np.log(SHARED) + corpus[:, None])


def score_texts(
    docs: DataFrame,
    learn_col: str,
    kind_col: str | None = None,
    vocabulary_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10 probabilities of every text under the lattice model and under plain word counts.

    A text is its lower-cased words and one end. Both models learn from the
    rows whose ``learn_col`` is true; ``kind_col`` names their kind and is not
    read for scoring. Returns ``id_col`` (bigint), ``n_tokens``, ``n_known``
    (tokens seen in learning), ``train_tokens``, ``base_score`` (word counts with
    0.5 added) and ``score`` (lattice). A NULL or empty text is an end alone.
    Rows that repeat an id are scored one by one.
    """
    path = vocabulary_path or default_vocabulary_path()
    kind = F.coalesce(F.col(kind_col).cast("string"), F.lit("")) if kind_col else F.lit("")
    docs = docs.select(F.col(id_col).cast("bigint").alias("_id"), text_col, F.when(F.col(learn_col), kind).alias("_kind"))
    sizes = docs.where("_kind is not null").groupBy("_kind").count()
    texts = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    largest = [r["_kind"] for r in sizes.orderBy(F.desc("count"), "_kind").limit(KINDS).collect()]
    place = F.array_position(F.array(*[F.lit(k) for k in largest]), F.col("_kind")) if largest else F.lit(0)
    docs = docs.withColumn("_kind", F.when(F.col("_kind").isNotNull(), F.when(place > 0, place - 1).otherwise(len(largest))))
    kinds = len(largest) + 1
    counts = materialize(count_words(docs, "_kind", kinds, text_col), "word_counts")

    names = [f"k{n}" for n in range(kinds)]
    sums = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names], *[F.count(F.when(F.col(n) > 0, 1)) for n in names], F.count(F.when(sum(F.col(n) for n in names) > 0, 1))).first()
    totals, distinct = np.array(sums[:kinds], float), np.array(sums[kinds:-1], float)
    tokens, different = int(totals.sum()) + texts, sums[-1] + (texts > 0)
    rest = log10(tokens + 0.5 * (different + 1))
    end_base, end = log10(texts + 0.5) - rest, log10((texts + 1) / (tokens + 2))
    scores = learn_piece_scores(counts, kinds, path)
    prior = (totals + 1) / (totals + 1).sum()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _many(batches):
            seen = np.column_stack([table[n].to_numpy() for n in names])
            cut = word_log_probabilities(table["word"].to_pylist(), read_pieces(path), scores)
            mixed = _mixed(seen, cut, totals, distinct, prior) / np.log(10) + log10((tokens - texts + 1) / (tokens + 2))
            yield pa.record_batch([table["word"].combine_chunks(), table["total"].combine_chunks(), seen.sum(axis=1), *mixed.T], names=["word", "total", "learned", *names])

    schema = "word binary, total bigint, learned bigint, " + ", ".join(f"{n} double" for n in names)
    scored = materialize(counts.mapInArrow(score, schema), "word_scores")
    top = scored.orderBy(F.desc("total"), "word").limit(FREQUENT_WORDS).toArrow()
    learned = top["learned"].to_numpy()
    per_word = np.column_stack([learned > 0, np.log10(learned + 0.5) - rest, *[top[n].to_numpy() for n in names]])
    shared = docs.sparkSession.sparkContext.broadcast((top["word"].to_pylist(), per_word))

    columns = ["n_known", "base", *names]
    ends = np.array([texts > 0, end_base, *[end] * kinds], float)
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), *[pa.float64()] * len(columns)]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its sums over frequent words, and one for each other word it has."""
        frequent, values = shared.value
        place, none = {w: n for n, w in enumerate(frequent)}, [0.0] * len(columns)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out: list[tuple] = []
                for row, doc, text in zip(*(c[at : at + 500] for c in batch.columns), strict=True):
                    row, doc, found = row.as_py(), doc.as_py(), lowered_words(text.as_py() or "")
                    places = np.array([place.get(w, -1) for w in found], np.int64)
                    rare = Counter([found[k] for k in np.flatnonzero(places < 0)])
                    # No word holds a space, so this key joins nothing and does not pile up in one task.
                    out.append((row, doc, b" %d" % row, len(found) + 1, *(values[places[places >= 0]].sum(axis=0) + ends)))
                    out += [(row, doc, word, n, *none) for word, n in rare.items()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=["row", "_id", "word", "n", *columns])

    parts = docs.select(F.monotonically_increasing_id().alias("row"), "_id", text_col).mapInArrow(
        split, "row bigint, _id bigint, word binary, n bigint, " + ", ".join(f"{n} double" for n in columns)
    )
    rare = scored.select("word", "learned", *[F.col(n).alias(f"_{n}") for n in names])
    joined, is_text = parts.join(rare, "word", "left"), F.col("learned").isNull()
    by_text = joined.groupBy("row").agg(
        F.first("_id").alias(id_col),
        F.sum(F.when(is_text, F.col("n"))).alias("n_tokens"),
        F.sum(F.when(is_text, F.col("n_known")).otherwise(F.when(F.col("learned") > 0, F.col("n")).otherwise(0))).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        F.sum(F.when(is_text, F.col("base")).otherwise(F.col("n") * (F.log10(F.col("learned") + 0.5) - rest))).alias("base_score"),
        *[(F.sum(F.when(is_text, F.col(n)).otherwise(F.col("n") * F.col(f"_{n}"))) + log10(prior[k])).alias(n) for k, n in enumerate(names)],
    )
    best = F.greatest(*names, F.lit(float("-inf")))
    return by_text.withColumn("score", best + F.log10(sum(F.pow(F.lit(10.0), F.col(n) - best) for n in names))).drop("row", *names)
