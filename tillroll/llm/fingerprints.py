"""Document fingerprints: weighted SimHash and a search within a Hamming radius.

Terms are pairs of neighbouring words. Each occurrence votes on every bit of
the fingerprint with the bit of its hash, weighted by the length of the pair,
because long words say more about a text than short ones. Texts that share
most of their terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.texts import bit_majorities, lowered_words

#: A fingerprint is an array of so many 64-bit words.
LANES = 4
_SPREAD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights (1 to 15) of the word pairs of a text; its first word also counts alone."""
    found = lowered_words(text)
    hashes = np.fromiter(map(xxh64_intdigest, found), np.uint64, len(found))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    before, size_before = np.zeros_like(hashes), np.zeros_like(sizes)
    before[1:], size_before[1:] = hashes[:-1], sizes[:-1]
    return hashes * np.uint64(3) + (before >> np.uint64(7)) * _SPREAD[0], np.clip((sizes + size_before) // 2, 1, 15)


def _lane(hashes: np.ndarray, lane: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _SPREAD[lane]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _SPREAD[(lane + 1) % LANES]
    return mixed ^ (mixed >> np.uint64(32))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: ``LANES`` bigints. NULL texts and those without words give zeros."""

    @F.arrow_udf("array<bigint>")
    def simhash(texts: pa.Array) -> pa.Array:
        done = [np.empty((0, LANES), np.uint64)]
        for at in range(0, len(texts), 256):
            parts = [_terms(t.as_py() or "") for t in texts[at : at + 256]]
            hashes, weights = (np.concatenate([p[i] for p in parts]) for i in range(2))
            sizes = np.array([len(p[0]) for p in parts])
            done.append(np.column_stack([bit_majorities(_lane(hashes, k), weights, sizes) for k in range(LANES)]))
        lanes = np.concatenate(done).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(lanes) + 1, dtype=np.int32) * LANES), pa.array(lanes.ravel()))

    return simhash(text)


def as_hex(prints: Column) -> Column:
    """A fingerprint as lower-case hex digits."""
    return F.lower(F.array_join(F.transform(prints, lambda lane: F.lpad(F.hex(lane), 16, "0")), ""))


def bits_apart(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(LANES)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term weights, 0 to 1, from the share of bits in which they differ."""
    return F.greatest(F.lit(0.0), F.cos(bits_apart(a, b) * (np.pi / (64 * LANES))))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints of ``queries`` and ``prints`` that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint``; the result has ``query``,
    ``fingerprint`` and ``bits``. The words of a fingerprint are cut into blocks,
    more of them than ``radius``, so a match agrees on a whole block. Each
    block leads one permuted table in which both sides are looked up, and a
    pair is reported by the first table in which it meets.
    """
    cuts = -(-(radius + 1) // LANES)
    width = 64 // cuts
    places = [(lane, cut * width) for lane in range(LANES) for cut in range(cuts)]

    def block(prints: Column, n: int) -> Column:
        lane, low = places[n]
        return F.shiftrightunsigned(prints[lane], low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))

    def tables(frame: DataFrame, name: str) -> DataFrame:
        one = frame.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.struct(F.lit(n).alias("table"), block(F.col(name), n).alias("lead")) for n in range(len(places))])
        return one.select(name, F.explode(keys).alias("key")).select(name, "key.table", "key.lead")

    met = tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "lead"])
    agree = F.array(*[block(F.col("query"), n) == block(F.col("fingerprint"), n) for n in range(len(places))])
    first = F.array_position(agree, True) - 1 == F.col("table")
    return met.where(first).select("query", "fingerprint", bits_apart(F.col("query"), F.col("fingerprint")).alias("bits")).where(
        F.col("bits") <= radius
    )


def with_next(docs: DataFrame, id_col: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the row that follows in descending order of the whole-number ``id_col``; after the last comes the first.

    Rows are dealt to ranges of ids. The first row of each range is also sent to
    the range before it, so every row finds its successor in its own range, and
    texts are shuffled once. Rows without an id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(id_col).isNotNull())
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = np.unique(np.array(docs.agg(F.percentile_approx(id_col, shares)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array((len(bounds) - np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False))).astype(np.int32))

    dealt = docs.withColumn("_range", range_of(F.col(id_col).cast("bigint")))
    heads = sorted(dealt.groupBy("_range").agg(F.max(id_col)).collect())
    before = {head: heads[k - 1][0] for k, (_, head) in enumerate(heads)}

    @F.arrow_udf("int")
    def range_before(ids: pa.Array) -> pa.Array:
        return pa.array(map(before.get, ids.to_pylist()), pa.int32())

    guest = range_before(F.col(id_col).cast("bigint"))
    dealt = dealt.withColumn("_guest", guest)
    places = F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
        F.when(F.col("_guest").isNotNull(), F.struct(F.col("_guest").alias("range"), F.lit(True).alias("guest"))),
    ))
    rows = dealt.withColumn("_place", F.explode(places)).withColumn("_range", F.col("_place.range"))
    successor = Window.partitionBy("_range").orderBy(F.col("_place.guest"), F.col(id_col).desc())
    for name in columns:
        rows = rows.withColumn(f"{prefix}{name}", F.lead(name).over(successor))
    return rows.where(~F.col("_place.guest")).drop("_range", "_place", "_guest")
