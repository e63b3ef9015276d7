"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits must agree
closely in some part of them. The bits are grouped into parts, correlated bits
together, and each part gets a threshold of its own; as long as the thresholds
plus one add up to ``max_bits`` + 1, every link shows up in at least one part.
A dynamic programme picks the thresholds with the fewest expected candidates.
Fingerprints that share a part's bits, but for as many as its threshold, meet
in one bucket, where they are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.texts import bit_majorities, lowered_words
from tillroll.storage import materialize

WIDTH = 64
#: Fingerprints drawn to estimate candidate counts; they steer the speed of the search, never its result.
SAMPLE = 2048
#: A bucket with more fingerprints than this is split by further bits.
LARGEST_BUCKET = 50_000


def shingle_hashes(text: str, shingle: int, seed: int = 42) -> list[int]:
    """XXH64 of every run of ``shingle`` lower-cased words joined by spaces; of all words if there are fewer."""
    found = lowered_words(text)
    if len(found) <= shingle:
        return [xxh64_intdigest(b" ".join(found), seed)] if found else []
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-shingle]])
    return [xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), (ends[shingle - 1 :] - 1).tolist(), strict=True)]


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (bigint) of every text: a bit is set if over half the shingle hashes set it.

    Repeated shingles count each time. NULL texts and those without words have
    fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        done = [np.empty(0, np.uint64)]
        for at in range(0, len(texts), 256):
            hashes = [np.array(shingle_hashes(t.as_py() or "", shingle), np.uint64) for t in texts[at : at + 256]]
            done.append(bit_majorities(np.concatenate(hashes), None, np.array([len(h) for h in hashes])))
        return pa.array(np.concatenate(done).view(np.int64), pa.int64())

    return docs.select(id_col, simhash(F.col(text_col)).alias("fingerprint"))


def _grouped_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into ``parts`` groups of nearly equal size, each bit beside those it varies with."""
    bits = (sample[:, None] >> np.arange(WIDTH, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, groups = list(range(WIDTH)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < (WIDTH + k) // parts:
            group.append(left.pop(int(np.argmax(related[np.ix_(group, left)].sum(axis=0)))))
        groups.append(group)
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    return sum(1 << b for b in bits)


def search_masks(sample: np.ndarray, rows: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree on the bits of at least one mask.

    ``sample`` holds some of the ``rows`` distinct fingerprints. Every number of
    parts is tried; for each, the thresholds that minimise probes plus expected
    candidate pairs are found part by part over the thresholds still to give.
    """
    pairs = sample[:, None] ^ sample[None, :]
    best: tuple[float, list[int]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in _grouped_bits(sample, parts):
            width = len(group)
            apart = np.bincount(np.bitwise_count(pairs & np.uint64(_mask(group))).ravel(), minlength=WIDTH + 1)
            apart[0] -= len(sample)
            options: list[tuple[float, list[int]]] = [(0.0, [])]
            for threshold in range(max_bits + 1):
                if comb(width, threshold) > 4096:
                    break
                seen = apart[: threshold + 1].sum() / max(1, len(sample) * (len(sample) - 1))
                chance = max(seen, sum(comb(width, d) for d in range(threshold + 1)) / 2.0**width)
                masks = [_mask(group) & ~_mask(c) for c in combinations(group, threshold)]
                options.append((20.0 * rows * len(masks) + chance * rows * rows / 2, masks))
            grown: dict[int, tuple[float, list[int]]] = {}
            for given, (cost, masks) in plans.items():
                for more, (extra, new) in enumerate(options):
                    if given + more <= max_bits + 1 and cost + extra < grown.get(given + more, (float("inf"),))[0]:
                        grown[given + more] = (cost + extra, masks + new)
            plans = grown
        best = min(best, plans.get(max_bits + 1, (float("inf"), [])), key=lambda plan: plan[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << WIDTH) if value >> (WIDTH - 1) else value


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect whatever such links connect at all, at most one per value."""
    links, frontier, left = [], [], values
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
            continue
        at = frontier.pop()
        near = np.bitwise_count(left ^ at) <= max_bits
        if near.any():
            found = left[near]
            links += [(int(at), int(f)) for f in found]
            frontier.extend(found)
            left = left[~near]
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal (mask, key); a run may go on in the next batch."""
    rest = np.empty((0, 3), np.int64)

    def emit(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(rows)]])
        several = ends - starts > 1
        links = []
        for a, b in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
            links += spanning_links(rows[a:b, 2], max_bits)
        both = np.array(links, np.int64).reshape(-1, 2)
        return pa.record_batch({"a": pa.array(both[:, 0]), "b": pa.array(both[:, 1])})

    for batch in batches:
        rows = np.concatenate([rest, np.column_stack([batch.column(i).to_numpy() for i in range(3)]).astype(np.int64)])
        if not len(rows):
            continue
        last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
        cut = int(last[-1]) + 1 if len(last) else 0
        rest = rows[cut:]
        if cut:
            yield emit(rows[:cut])
    if len(rest):
        yield emit(rest)


def fingerprint_links(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``max_bits`` of each other.

    ``values`` has one column ``fingerprint`` without repeats. Not every link is
    listed: inside a bucket a fingerprint is linked once to the group it joins,
    which keeps the groups the same and the output no longer than the buckets.
    """
    rows = values.count()
    picked = values.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).collect()
    sample = np.array([r[0] for r in picked], np.int64).view(np.uint64)
    if rows < 2:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)

    def keyed(frame: DataFrame, key: list[F.Column], masks: list[int]) -> DataFrame:
        tables = F.array(*[
            F.struct(F.xxhash64(*key, F.lit(n)).alias("mask") if key else F.lit(n).cast("bigint").alias("mask"),
                     F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for n, m in enumerate(masks)
        ])
        return frame.select("fingerprint", F.explode(tables).alias("t")).select("t.mask", "t.key", "fingerprint")

    found, level, depth = None, keyed(values, [], search_masks(sample, rows, max_bits)), 0
    while True:
        crowded = None
        if rows > LARGEST_BUCKET:
            counts = level.groupBy("mask", "key").count()
            crowded = materialize(counts.where(F.col("count") > LARGEST_BUCKET).drop("count"), "crowded_buckets")
            crowded = None if crowded.isEmpty() else crowded
        ready = level if crowded is None else level.join(crowded, ["mask", "key"], "left_anti")
        links = ready.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(
            lambda batches: _bucket_links(batches, max_bits), "a bigint, b bigint"
        )
        found = links if found is None else found.unionByName(links)
        if crowded is None:
            return found
        # Linked fingerprints also agree on one of max_bits + 1 blocks of any other cut of the bits.
        depth += 1
        order = np.random.default_rng(depth).permutation(WIDTH).tolist()
        blocks = [_mask(order[k :: max_bits + 1]) for k in range(max_bits + 1)]
        level = keyed(level.join(crowded, ["mask", "key"], "left_semi"), [F.col("mask"), F.col("key")], blocks)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id``, the smallest id linked to the row, its own included.

    Rows link when their fingerprints differ in at most ``max_bits`` bits.
    NULL ids take part, but a group is named by a NULL only if it has no other
    id. Rows that repeat an id are kept, each with its own text's fingerprint.
    An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "fingerprint_classes")
    grouped = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    named = classes.join(grouped, classes["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_group")
    )
    names = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return prints.join(named.join(names, "_group").select("fingerprint", "component_id"), "fingerprint").select(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id; all columns stay.

    Rows without an id stay, and rows that repeat an id count as one document.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits, id_col, text_col)
    extra = groups.where(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("_extra")).distinct()
    return docs.join(extra, docs[id_col] == extra["_extra"], "left_anti")
