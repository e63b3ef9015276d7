"""Toxicity scores from the nearest labelled examples.

Texts are vectors over all terms of the labelled examples, weighted by term
frequency, inverse document frequency and how well a term tells toxic from other
examples. Without the last, the subject of a long text outweighs the few words
that make it toxic, and its nearest examples are those on the same subject.

Inverted lists hold the examples of every term, and for every term and block of
examples the largest weight in the block. A search sums the lists of the text's
heaviest terms, bounds by block what its other terms can add, and completes the
cosine of each example that could still be among the nearest, so these are
exact. Their votes, weighted by cosine, give the score, and they and their
shared terms are its evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.storage import materialize

#: Most labelled examples the index may hold for each label; beyond it a fixed choice by hash of the text is taken.
EXAMPLES = 4096
#: Most labelled rows to learn from; more are thinned by a hash of their id.
LABELS = 50_000
BLOCK = 64
#: Part of a text's squared length that a search leaves to the bounds at first.
REST = 0.0003
_FLUSH = 300_000
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, A-Z in lower case; every character beyond ASCII counts as a letter."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Lists:
    """Lists of places and weights, one after another; list ``n`` starts at ``starts[n]``.

    Lists that name over an eighth of the places are also kept as plain rows,
    which add up several times faster.
    """

    def __init__(self, lists: np.ndarray, places: np.ndarray, weights: np.ndarray, count: int, width: int) -> None:
        order = np.lexsort((places, lists))
        self.places, self.weights = places[order].astype(np.int32), weights[order].astype(np.float32)
        self.starts = np.searchsorted(lists[order], np.arange(count + 1))
        crowded = np.flatnonzero(8 * np.diff(self.starts) > width)
        self.row = np.full(count, -1, np.int32)
        self.row[crowded] = np.arange(len(crowded))
        self.rows = np.zeros((len(crowded), width), np.float32)
        entries, sizes = self.entries(crowded)
        self.rows[np.repeat(np.arange(len(crowded)), sizes), self.places[entries]] = self.weights[entries]

    def entries(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of the lists ``at`` are, and how many each list has."""
        sizes = self.starts[at + 1] - self.starts[at]
        return np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes

    def sums(self, at: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """For each place the sum of its weights in the lists ``at``, times their factors."""
        row = self.row[at]
        short = row < 0
        entries, sizes = self.entries(at[short])
        total = np.bincount(self.places[entries], self.weights[entries] * np.repeat(factors[short], sizes), self.rows.shape[1])
        return total + factors[~short].astype(np.float32) @ self.rows[row[~short]]


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, by term and by example, with a bound for every term and block.

    ``hashes`` are those of the terms, in ascending order; a term's place among
    them is its number. ``scratch`` has a zero for every term between searches.
    """

    hashes: np.ndarray
    idf: np.ndarray
    by_term: Lists
    by_example: Lists
    bounds: Lists
    labels: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    prior: float
    scratch: np.ndarray

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The numbers of the known terms, their weights as a vector of length 1, and the terms."""
        hashes = np.array([xxh64_intdigest(term) for term in counts], np.uint64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(0, len(self.hashes) - 1))
        known = np.flatnonzero(self.hashes[at] == hashes) if len(self.hashes) else np.empty(0, np.int64)
        at, names = at[known], list(counts)
        weights = (1 + np.log(np.array(list(counts.values()), float)[known])) * self.idf[at]
        return at, weights / np.linalg.norm(weights) if len(at) else weights, [names[n] for n in known.tolist()]

    def nearest(self, at: np.ndarray, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosine, and the cosines; ties go to the first example."""
        size = len(self.labels)
        order = np.argsort(-vector, kind="stable")
        rest = np.cumsum(vector[order[::-1]] ** 2)[::-1] <= REST * (vector @ vector)
        heavy, light = order[~rest], order[rest]
        sums = self.by_term.sums(at[heavy], vector[heavy])
        found = np.arange(size)
        if len(light):
            room = self.bounds.sums(at[light], vector[light])
            least = np.partition(sums, size - k)[size - k] if size > k else 0.0
            found = np.flatnonzero(sums + np.repeat(room, BLOCK)[:size] >= least - 1e-5)
            self.scratch[at] = vector
            entries, sizes = self.by_example.entries(found)
            owner = np.repeat(np.arange(len(found)), sizes)
            sums = np.bincount(owner, self.by_example.weights[entries] * self.scratch[self.by_example.places[entries]], len(found))
            self.scratch[at] = 0
        if len(found) > k:
            near = sums >= np.partition(sums, len(sums) - k)[len(sums) - k]
            found, sums = found[near], sums[near]
        order = np.lexsort((found, -sums))[:k]
        found, sums = found[order], sums[order]
        return found[sums > 0], sums[sums > 0]


def index_vectors(
    hashes: np.ndarray, idf: np.ndarray, example: np.ndarray, term: np.ndarray, weight: np.ndarray, labels: np.ndarray, counts: np.ndarray, ids: np.ndarray, prior: float
) -> ExampleIndex:
    """An index of examples given as entries of example, term and weight; alike examples should lie side by side."""
    blocks_in_all = -(-len(labels) // BLOCK)
    by_term = Lists(term, example, weight, len(idf), len(labels))
    terms, blocks = np.repeat(np.arange(len(idf), dtype=np.int32), np.diff(by_term.starts)), by_term.places // BLOCK
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1])])[: len(terms)])
    most = np.maximum.reduceat(by_term.weights, first) if len(first) else by_term.weights
    bounds = Lists(terms[first], blocks[first], most, len(idf), blocks_in_all)
    return ExampleIndex(hashes, idf, by_term, Lists(example, term, weight, len(labels), len(idf)), bounds, labels, counts, ids, prior, np.zeros(len(idf)))


def term_weights(toxic: np.ndarray, other: np.ndarray, all_toxic: int, all_other: int) -> np.ndarray:
    """IDF of terms in so many toxic and other examples, times the square of how well they tell the two apart.

    The latter is the log-likelihood ratio. A little is added to it, so every
    term has a weight.
    """
    n, total = toxic + other, all_toxic + all_other
    share = all_toxic / max(1, total)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    ratio = 2 * (
        part(toxic, n * share) + part(other, n * (1 - share))
        + part(all_toxic - toxic, (total - n) * share) + part(all_other - other, (total - n) * (1 - share))
    )
    return np.log((total + 1) / n) * (np.maximum(ratio, 0) + 0.1) ** 2


def _term_counts(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """In how many toxic and other examples every term is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [Counter(), Counter()]

        def rows(limit: int) -> Iterator[pa.RecordBatch]:
            if sum(map(len, sums)) > limit:
                for label, counts in enumerate(sums):
                    n, none = pa.array(counts.values(), pa.int64()), pa.array([0] * len(counts), pa.int64())
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), n if label else none, none if label else n], names=["term", "toxic", "other"])
                    counts.clear()

        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                sums[label].update(set(terms(text.as_py())))
                yield from rows(_FLUSH)
        yield from rows(0)

    counts = examples.select(text_col, label_col).mapInArrow(count, "term binary, toxic bigint, other bigint")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", most: int = LABELS) -> DataFrame:
    """``docs`` with their labels, for at most ``most`` rows of ``labels``.

    The bound keeps the labels small enough for every task to hold them, so no
    text is shuffled to meet its label.
    """
    some = labels.orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(some), id_col)


def fit_examples(
    examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = EXAMPLES
) -> ExampleIndex:
    """Index the labelled rows of ``examples`` (label 1 toxic, 0 not; other labels and NULL texts are left out).

    Term statistics cover all of them. The index holds at most ``most`` examples
    a label, and its votes are weighted back to the true share of each label.
    All terms of the examples it holds are indexed.
    """
    examples = examples.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("_id"), text_col, F.col(label_col).cast("int").alias("_label")
    )
    order = F.xxhash64("_id")
    labels = materialize(examples.select("_label", order.alias("order")), "example_labels")
    sizes = {r[0]: r[1] for r in labels.groupBy("_label").count().collect()}
    last = [labels.where(F.col("_label") == k).orderBy("order").limit(most).agg(F.max("order")).first()[0] for k in (0, 1)]
    some = examples.where(order <= F.when(F.col("_label") == 1, F.lit(last[1])).otherwise(F.lit(last[0])).cast("bigint"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(terms(x.as_py())) for x in batch.column(1)]
            columns = [pa.array([list(c) for c in found], pa.list_(pa.binary())), pa.array([list(c.values()) for c in found], pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), batch.column(2), *columns], names=["id", "label", "terms", "n"])

    rows = materialize(some.mapInArrow(count, "id bigint, label int, terms array<binary>, n array<int>"), "example_terms")
    held = pa.concat_tables([rows.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(most).toArrow() for k in (0, 1)])
    used = rows.select(F.explode("terms").alias("term")).distinct()
    known = _term_counts(examples, text_col, "_label").join(used, "term", "left_semi").toArrow()
    hashes = np.array([xxh64_intdigest(term.as_py()) for term in known["term"]], np.uint64)
    order = np.argsort(hashes)
    known, hashes = known.take(order), hashes[order]
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    idf = term_weights(known["toxic"].to_numpy().astype(float), known["other"].to_numpy().astype(float), toxic, other)

    example = np.repeat(np.arange(len(held), dtype=np.int32), pc.list_value_length(held["terms"]).to_numpy())
    term = pc.index_in(pc.list_flatten(held["terms"]), value_set=known["term"].combine_chunks()).to_numpy()
    weight = (1 + np.log(pc.list_flatten(held["n"]).to_numpy())) * idf[term]
    weight /= np.sqrt(np.bincount(example, weight**2, len(held)))[example]
    labels, ids = held["label"].to_numpy().astype(np.int64), pc.fill_null(held["id"], 0).to_numpy()
    counts = np.array([other, toxic]) / np.maximum(1, np.bincount(labels, minlength=2))
    # Examples with the same heaviest term share a block.
    heaviest = np.zeros(len(held), np.int64)
    order = np.lexsort((weight, example))
    heaviest[example[order]] = term[order]
    order = np.lexsort((ids, heaviest))
    rank = np.argsort(order).astype(np.int32)
    return index_vectors(hashes, idf, rank[example], term, weight, labels[order], counts[labels[order]], ids[order], (toxic + 1) / (toxic + other + 2))


def score_toxicity(text: Column, index: ExampleIndex, neighbours: int = 15, evidence: bool = True) -> Column:
    """A struct ``score`` (0 to 1), ``examples`` (ids of the nearest, most alike first) and ``terms`` for a text column.

    ``terms`` are all that the text shares with the index, the heaviest first. A
    text that shares none, an empty or NULL one included, gets the share of toxic
    examples. Without ``evidence``, which can be as long as the text, ``examples``
    and ``terms`` are NULL.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)

    def one(text: str | None) -> dict:
        index = shared.value
        at, vector, names = index.vector(Counter(terms(text)))
        near, cosines = index.nearest(at, vector, neighbours) if len(at) else ((), ())
        if not len(near):
            return {"score": index.prior, "examples": [], "terms": []} if evidence else {"score": index.prior}
        votes = cosines**4 * index.counts[near]
        score = (float(votes @ index.labels[near]) + 0.1 * index.prior) / (float(votes.sum()) + 0.1)
        if not evidence:
            return {"score": score}
        heaviest = np.argsort(-vector, kind="stable").tolist()
        return {"score": score, "examples": index.ids[near].tolist(), "terms": [names[t].decode("utf-8", "replace") for t in heaviest]}

    kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.int64())), ("terms", pa.list_(pa.string()))])

    @F.arrow_udf("struct<score:double,examples:array<bigint>,terms:array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        # Evidence takes far more room as Python lists than in Arrow, so few rows are held that way at once.
        parts = [pa.array([one(t.as_py()) for t in texts[at : at + 256]], kind) for at in range(0, len(texts), 256)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return score(text)
