"""Passages of benchmark items inside a training corpus, found with FM-indexes.

Every shard of documents gets an FM-index over its words: the text's
Burrows-Wheeler transform in a wavelet tree, and the position of every few
suffixes. Phrases of the benchmark are looked up by backward search, word by
word from their end, all at once; their occurrences are located by stepping
through the index to the next known position. Words that no phrase contains
cannot be part of an occurrence, so only the runs between them are indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import text_slices

#: Bytes of documents per index, words of benchmark text searched for at once, and steps between known positions.
SHARD_BYTES, PHRASE_WORDS, STEP = 4 << 20, 1_000_000, 8
#: A word with whatever follows it up to the next word.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+[^0-9A-Za-z\x80-\xff]*")
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def item_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Phrases:
    """Windows of benchmark items: word numbers from 1, aligned at their last word, and the item each comes from."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    sizes: np.ndarray
    owners: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, list[bytes]]], size: int) -> Phrases:
        """All windows of ``size`` words; an item with fewer words, but not none, is one window."""
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, found in items:
            codes = [numbers.setdefault(w, len(numbers) + 1) for w in found]
            for at in range(max(1, len(codes) - size + 1) if codes else 0):
                owners.setdefault(tuple(codes[at : at + size]), set()).update([] if name is None else [name])
        windows = np.zeros((len(owners), size), np.int64)
        for row, window in enumerate(owners):
            windows[row, size - len(window) :] = window
        return cls(numbers, windows, (windows > 0).sum(axis=1), [sorted(o) for o in owners.values()])


class FMIndex:
    """Backward search over a sequence of numbers; 0 separates runs and is never part of a match."""

    def __init__(self, text: np.ndarray, largest: int) -> None:
        size = len(text)
        gaps = text == 0
        # Each separator counts as a number of its own, so no comparison goes past one.
        ranks = np.where(gaps, np.cumsum(gaps) - 1, text + gaps.sum())
        width = 1
        while True:
            ahead = np.zeros(size, np.int64)
            ahead[:-width] = ranks[width:] + 1
            keys = ranks * (size + largest + 2) + ahead
            order = np.argsort(keys, kind="stable")
            steps = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
            ranks = np.empty(size, np.int64)
            ranks[order] = steps
            width *= 2
            if steps[-1] == size - 1 or width >= size:
                break
        self.last = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        self.known = np.where((order % STEP == 0) | (self.last == 0), order, -1)
        self.levels: list[tuple[int, int, np.ndarray]] = []
        left = self.last
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (left >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, size - int(counts[-1]), counts))
            left = np.concatenate([left[ones == 0], left[ones == 1]])

    def rank(self, numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each number occurs in the transform before a place."""
        start = np.zeros_like(places)
        for bit, zeros, counts in self.levels:
            one = (numbers >> bit) & 1 == 1
            places = np.where(one, zeros + counts[places], places - counts[places])
            start = np.where(one, zeros + counts[start], start - counts[start])
        return places - start

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each window."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last))
        for column in reversed(range(windows.shape[1])):
            live = np.flatnonzero((windows[:, column] > 0) & (low < high))
            numbers = windows[live, column]
            low[live] = self.first[numbers] + self.rank(numbers, low[live])
            high[live] = self.first[numbers] + self.rank(numbers, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each found by stepping back to a known one."""
        out, at, steps = np.full(len(rows), -1), rows.copy(), 0
        live = np.arange(len(rows))
        while len(live):
            known = self.known[at[live]]
            out[live[known >= 0]] = known[known >= 0] + steps
            live = live[known < 0]
            numbers = self.last[at[live]]
            at[live] = self.first[numbers] + self.rank(numbers, at[live])
            steps += 1
        return out


def shard_matches(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[int], list[str]]]:
    """For each text its number of words, the merged spans of words in occurrences, and the items found."""
    found = [item_words(t) for t in texts]
    ends = np.cumsum([len(f) for f in found])
    get = phrases.numbers.get
    codes = np.fromiter((get(w, 0) for f in found for w in f), np.int64, ends[-1])
    nothing = [(len(f), [], []) for f in found]
    if not len(phrases.sizes):
        return nothing
    cuts = np.unique(np.concatenate([[0], ends, np.flatnonzero(codes == 0), np.flatnonzero(codes == 0) + 1]))
    starts, sizes = cuts[:-1], np.diff(cuts)
    runs = (sizes >= phrases.sizes.min()) & (codes[np.minimum(starts, len(codes) - 1)] > 0) if len(codes) else np.zeros(0, bool)
    if not runs.any():
        return nothing
    starts, sizes = starts[runs], sizes[runs]
    # Each run is followed by a separator; source has every place's word in the shard.
    first = np.cumsum(sizes + 1) - sizes - 1
    source = np.repeat(starts - first, sizes + 1) + np.arange((sizes + 1).sum())
    text = codes[np.minimum(source, len(codes) - 1)]
    text[first + sizes] = 0
    index = FMIndex(text, len(phrases.numbers))
    low, high = index.search(phrases.windows)
    hits = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(hits)), hits)
    rows = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + low[window]
    place = source[index.locate(rows)]
    doc = np.searchsorted(ends, place, side="right")
    begins = np.concatenate([[0], ends[:-1]])
    items: dict[int, set[str]] = {}
    pairs = np.unique(np.column_stack([doc, window]), axis=0)
    for d, w in pairs.tolist():
        items.setdefault(d, set()).update(phrases.owners[w])
    marks = np.zeros(len(codes) + 1, np.int64)
    np.add.at(marks, place, 1)
    np.add.at(marks, place + phrases.sizes[window], -1)
    inside = np.cumsum(marks)[:-1] > 0
    for d in items:
        own = np.concatenate([[False], inside[begins[d] : ends[d]], [False]])
        nothing[d] = (len(found[d]), np.flatnonzero(own[1:] != own[:-1]).tolist(), sorted(items[d]))
    return nothing


def _phrase_blocks(benchmark: DataFrame, size: int, id_col: str, text_col: str) -> Iterator[Phrases]:
    held, count = [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        held.append((name, item_words(text)))
        count += len(held[-1][1])
        if count >= PHRASE_WORDS:
            yield Phrases.of(held, size)
            held, count = [], 0
    if held or not count:
        yield Phrases.of(held, size)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items`` to ``id_col`` for every document.

    ``spans`` has start and end (exclusive) of each merged span of words inside
    an occurrence of ``size`` consecutive words of an item, one pair after
    another; ``items`` the ids, as sorted text, of the items with occurrences.
    NULL texts have no words, repeated items count once, and items without an id
    give spans but no name. The benchmark is read in blocks of bounded size, each
    searched for in all documents.
    """
    results = []
    for phrases in _phrase_blocks(benchmark, size, item_id_col, item_text_col):

        def match(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for some in text_slices(batches, text_col, SHARD_BYTES):
                columns = zip(*shard_matches(some.column(1).to_pylist(), phrases), strict=True)
                kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
                yield pa.record_batch([some.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]], names=["_id", "n_words", "spans", "items"])

        kind = docs.schema[id_col].dataType.simpleString()
        results.append(docs.select(id_col, text_col).mapInArrow(match, f"_id {kind}, n_words bigint, spans array<int>, items array<string>"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    if len(results) > 1:
        found = found.groupBy("_id").agg(
            F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.withColumnRenamed("_id", id_col)


def _merged(spans: Column) -> Column:
    @F.arrow_udf("array<int>")
    def merge(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows.to_pylist():
            merged: list[int] = []
            for a, b in sorted(zip(row[::2], row[1::2], strict=True)):
                if merged and a <= merged[-1]:
                    merged[-1] = max(merged[-1], b)
                else:
                    merged += [a, b]
            out.append(merged)
        return pa.array(out, pa.list_(pa.int32()))

    return merge(spans)


def words_in_spans(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(
        F.transform(spans, lambda edge, n: F.when(n % 2 == 1, edge).otherwise(-edge)), F.lit(0).cast("bigint"), lambda total, x: total + x
    )
