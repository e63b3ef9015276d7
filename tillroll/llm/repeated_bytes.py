"""Strings of bytes that repeat anywhere in a corpus, found with suffix arrays.

A string of ``size`` bytes is a repeat if it also starts earlier. Strings are
brought together by content: each one picks the anchor, a shorter string
inside it, whose hash is smallest. Neighbouring strings mostly pick the same
anchor and travel as one segment, so a corpus gives few segments per kilobyte.

Equal segments settle each other by hash. Where an anchor has segments that
differ, the first of each is cut from its text, the anchor shrinks to a single
character, and a suffix array over the segments puts equal strings side by
side. Only these segments are sorted, never whole documents.

An anchor that occurs in very many surroundings is made longer by the bytes
beside it, which splits its segments while equal strings stay together. This is
repeated until no anchor has more segments than one suffix array should hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.suffix_order import suffix_array
from tillroll.llm.texts import text_slices
from tillroll.storage import materialize

#: Bytes of text per block, bytes hashed at once, and bytes of text per bucket of segments.
BLOCK_BYTES, PIECE_BYTES, BUCKET_BYTES = 4 << 20, 1 << 18, 24 << 20
#: Mean number of segments per suffix array.
SORTED_SEGMENTS = 2_000
#: Most segments of one anchor, whose suffix array then takes some seconds and about 0.3 GB; anchors with more are made longer.
CROWDED_SEGMENTS = 8_000
_STEP = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 20) - 1)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def _anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every string of ``size`` bytes, put together from strings of doubling length."""
    count, done, out, width, power = len(data) - size + 1, 0, None, 1, _STEP
    run = _CODES[data]
    while True:
        if size & width:
            part = run[done : done + count]
            out = part.copy() if out is None else out * np.uint64(power) + part
            done += width
        if 2 * width > size:
            break
        run = run[:-width] * np.uint64(power) + run[width:]
        width, power = 2 * width, power * power % (1 << 64)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(_STEP)
    return out ^ (out >> np.uint64(32))


def segments(data: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, place of the anchor and anchor hash of every segment of one stretch of bytes."""
    hashes = _anchor_hashes(data, anchor)
    keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    least, width, span = keys, 1, size - anchor + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    at = (least[first] & _PLACE).astype(np.int64)
    return first, np.diff(np.append(first, len(least))), at, hashes[at]


def _block_segments(data: bytes, ends: np.ndarray, size: int, anchor: int) -> np.ndarray:
    """Segments of documents that lie one after another: first string, count, place of the anchor, and two hashes."""
    flat, out, starts = np.frombuffer(data, np.uint8), [np.empty((5, 0), np.uint64)], np.concatenate([[0], ends[:-1]])
    doc = 0
    while doc < len(ends):
        last = max(doc + 1, int(np.searchsorted(ends, starts[doc] + PIECE_BYTES, side="right")))
        for low in range(int(starts[doc]), int(ends[last - 1]), PIECE_BYTES):
            piece = flat[low : min(low + PIECE_BYTES + size - 1, int(ends[last - 1]))]
            if len(piece) < size:
                continue
            first, count, at, hashes = segments(piece, size, anchor)
            first, at = first + low, at + low
            # Strings that run over the end of their document do not count.
            inner = starts[doc:last][(starts[doc:last] > low)]
            own = np.searchsorted(inner, first, side="right")
            limits = np.append(inner, ends[last - 1])
            spill = np.flatnonzero(first + count - 1 + size > limits[own])
            extra = []
            for k in spill.tolist():
                a, stop = int(first[k]), int(first[k] + count[k])
                count[k] = 0
                while a < stop:
                    limit = int(limits[np.searchsorted(inner, a, side="right")])
                    b = min(stop, limit - size + 1)
                    if b > a:
                        extra.append((a, b - a, int(at[k]), int(hashes[k])))
                    a = max(b, limit)
            rows = np.stack([c.astype(np.uint64) for c in (first, count, at, hashes)])[:, count > 0]
            if extra:
                rows = np.concatenate([rows, np.array(extra, np.uint64).T], axis=1)
            cuts = zip(rows[0].tolist(), (rows[0] + rows[1] + np.uint64(size - 1)).tolist(), strict=True)
            content = np.fromiter((xxh64_intdigest(data[a:b]) for a, b in cuts), np.uint64, rows.shape[1])
            out.append(np.concatenate([rows, content[None]]))
        doc = last
    return np.concatenate(out, axis=1)


def _spans(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Maximal spans (rows of start and end) covered by runs of ``counts`` strings from ``places`` on."""
    order = np.argsort(places, kind="stable")
    start, end = places[order], np.maximum.accumulate((places + counts - 1 + size)[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(start) - 1]])
    return np.column_stack([start[new], end[last]])


#: Bytes move up by two, so that 0 can end a text to sort and 1 its segments.
_UP = {b: b + 2 for b in range(256)}
_SEGMENT = np.dtype([("doc", "<i8"), ("place", "<i8"), ("count", "<i4"), ("lead", "<i4"), ("anchor", "<u8"), ("content", "<u8")])
_FOUND = "_id bigint, place bigint, count int, lead int, anchor bigint, sorted boolean"


def _found_rows(rows: np.ndarray, sort: bool) -> pa.Table:
    columns = [rows["doc"], rows["place"], rows["count"], rows["lead"], rows["anchor"].view(np.int64)]
    return pa.table([*map(pa.array, columns), pa.array(np.full(len(rows), sort))], names=["_id", "place", "count", "lead", "anchor", "sorted"])


def _packed(rows: np.ndarray) -> bytes:
    """Records as byte planes, column by column, with ids and places as differences."""
    rows = rows.copy()
    for name in ("doc", "place"):
        rows[name] = np.diff(rows[name], prepend=0)
    return b"".join(np.ascontiguousarray(np.ascontiguousarray(rows[n]).view(np.uint8).reshape(len(rows), _SEGMENT[n].itemsize).T).tobytes() for n in _SEGMENT.names)


def _unpacked(data: bytes) -> np.ndarray:
    count, at = len(data) // _SEGMENT.itemsize, 0
    rows = np.empty(count, _SEGMENT)
    for name in _SEGMENT.names:
        kind = _SEGMENT[name]
        planes = np.frombuffer(data, np.uint8, count * kind.itemsize, at).reshape(kind.itemsize, count)
        rows[name] = np.ascontiguousarray(planes.T).view(kind).ravel()
        at += count * kind.itemsize
    for name in ("doc", "place"):
        rows[name] = np.cumsum(rows[name])
    return rows


def _first_of_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by anchor, content, document and place; for each row the number of its first equal."""
    rows = rows[np.lexsort((rows["place"], rows["doc"], rows["content"], rows["anchor"]))]
    new = np.concatenate([[True], (rows["anchor"][1:] != rows["anchor"][:-1]) | (rows["content"][1:] != rows["content"][:-1])])[: len(rows)]
    return rows, np.flatnonzero(new)[np.cumsum(new) - 1] if len(rows) else np.empty(0, np.int64)


def _later(rows: np.ndarray, lead: np.ndarray) -> np.ndarray:
    return (rows["doc"] > rows["doc"][lead]) | (rows["place"] > rows["place"][lead])


def _settle(table: pa.Table) -> pa.Table:
    """Of one bucket: segments that repeat an earlier one, and the first of each where an anchor has several."""
    rows, lead = _first_of_each(np.concatenate([_unpacked(d.as_py()) for d in table["rows"]]))
    later = _later(rows, lead)
    first = rows[lead == np.arange(len(rows))]
    _, group, sizes = np.unique(first["anchor"], return_inverse=True, return_counts=True)
    return pa.concat_tables([_found_rows(rows[later], False), _found_rows(first[sizes[group] > 1], True)])


def _repeats(table: pa.Table, size: int, anchor: int) -> pa.Table:
    """Of the segments of some anchors, the strings that also start earlier in another segment."""
    width = size - anchor + 1
    ids, places, counts = (table[c].to_numpy() for c in ("_id", "place", "count"))
    names = {a: chr(0x10000 + n) for n, a in enumerate(pc.unique(table["anchor"]).to_pylist())}
    parts, starts, owner, at = [], {}, [], 0
    for n, (a, left, right) in enumerate(zip(table["anchor"].to_pylist(), table["before"].to_pylist(), table["after"].to_pylist(), strict=True)):
        part = f"{left.decode('latin-1')}{names[a]}{right.decode('latin-1')}"
        for k in range(counts[n]):
            starts[at + k] = len(owner)
            owner.append((int(ids[n]), int(places[n]) + k))
        parts.append(part)
        at += len(part) + 1
    text = "\x01".join(p.translate(_UP) for p in parts) + "\x01\x00"
    out, equal, key = [], [], ""

    def close() -> None:
        if len(equal) > 1:
            least = min(equal)
            out.extend(e for e in equal if e > least)

    for place in suffix_array(text):
        n = starts.get(place)
        if n is None:
            continue
        if (now := text[place : place + width]) != key:
            close()
            equal, key = [], now
        equal.append(owner[n])
    close()
    return pa.table([pa.array([o[k] for o in out], pa.int64()) for k in range(2)], names=["_id", "place"])


def _around_longer_anchors(cut: DataFrame, size: int, anchor: int) -> DataFrame:
    """Segments around anchors of ``anchor`` bytes, split into segments around anchors longer by half of the rest.

    A string with that many bytes before its anchor takes them in, any other
    string takes in the bytes after it. Equal strings thus get equal anchors.
    """
    more = (size - anchor + 1) // 2
    lead, before, after = F.octet_length("before"), F.col("before"), F.col("after")
    turn = F.greatest(lead - more + 1, F.lit(0))
    count = F.least("count", turn)

    def segment(place: Column, count: Column, side: str, taken: Column, before: Column, after: Column) -> Column:
        values = {"place": place, "count": count.cast("int"), "anchor": F.xxhash64("anchor", F.lit(side), taken), "before": before, "after": after}
        return F.struct("_id", *[value.alias(name) for name, value in values.items()])

    left = segment(
        F.col("place"), count, "before", F.substring(before, lead - more + 1, F.lit(more)),
        F.substring(before, F.lit(1), lead - more), F.substring(after, F.lit(1), count - 1 + size - anchor - lead),
    )
    right = segment(
        F.col("place") + turn, F.col("count") - turn, "after", F.substring(after, 1, more),
        F.substring(before, turn + 1, lead), F.substring(after, F.lit(more + 1), F.octet_length("after")),
    )
    split = cut.select(F.explode(F.array(left, right)).alias("s")).select("s.*").where("count > 0")
    return split.withColumn("content", F.xxhash64("anchor", F.octet_length("before"), "before", "after"))


def _sorted_repeats(cut: DataFrame, segments: int, size: int, anchor: int) -> DataFrame:
    """Strings of ``cut`` that also start earlier, found by suffix arrays over about :data:`SORTED_SEGMENTS` segments each."""
    groups = 1 + segments // SORTED_SEGMENTS
    grouped = cut.select("_id", "place", "count", "anchor", "before", "after", F.pmod("anchor", F.lit(groups)).alias("group")).groupBy("group")
    return grouped.applyInArrow(lambda t: _repeats(t, size, anchor), "_id bigint, place bigint").withColumn("count", F.lit(1))


def _crowded_repeats(cut: DataFrame, size: int, anchor: int) -> list[DataFrame]:
    """Runs of repeated strings in the segments of crowded anchors."""
    runs, crowded = [], True
    while crowded:
        pieces = _around_longer_anchors(cut, size, anchor)
        anchor += (size - anchor + 1) // 2
        # Written tables on both sides let adaptive execution split the rows of a frequent segment or anchor.
        first = materialize(pieces.groupBy("content").agg(F.min(F.struct("_id", "place")).alias("first")), "first_segments")
        pieces = materialize(pieces.join(first, "content").withColumn("later", F.struct("_id", "place") > F.col("first")).drop("first", "content"), "split_segments")
        runs.append(pieces.where("later").select("_id", "place", "count"))
        if anchor == size:
            break
        sizes = materialize(pieces.where("not later").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchor_sizes")
        several = pieces.where("not later").join(sizes, "anchor")
        few = F.col("n") <= CROWDED_SEGMENTS
        kept, crowded = sizes.agg(F.coalesce(F.sum(F.when(few, F.col("n"))), F.lit(0)), F.coalesce(F.bool_or(~few), F.lit(False))).first()
        runs.append(_sorted_repeats(several.where(few), kept, size, anchor))
        cut = several.where(~few)
    return runs


def repeated_spans(docs: DataFrame, size: int = 100, anchor: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` (bigint) and ``spans`` of every document with bytes in a repeated string of ``size`` bytes.

    ``spans`` lists start and end (exclusive) of each maximal span by byte, one
    pair after another. Whole-number ids name the documents: rows that repeat an
    id are copies of one document and do not make each other repeats, and a
    NULL id comes before all others. Texts that are NULL or shorter than ``size``
    bytes have no spans.
    """
    least = np.iinfo(np.int64).min
    total = int(docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0])
    buckets = 1 + total // BUCKET_BYTES
    docs = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(least)).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, some in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
            ids = some.column(0).to_numpy()
            texts = [t.encode("utf-8", "surrogatepass") for t in some.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            first, count, at, hashes, content = _block_segments(b"".join(texts), ends, size, anchor)
            doc = np.searchsorted(ends, first.astype(np.int64), side="right")
            rows = np.empty(len(first), _SEGMENT)
            rows["doc"], rows["place"] = ids[doc], first.astype(np.int64) - np.concatenate([[0], ends])[doc]
            rows["count"], rows["lead"], rows["anchor"], rows["content"] = count, at - first, hashes, content
            rows, lead = _first_of_each(rows)
            later = _later(rows, lead)
            sent = rows[(lead == np.arange(len(rows)))]
            bucket = (sent["anchor"] >> np.uint64(20)) % np.uint64(buckets)
            sent = sent[np.lexsort((sent["place"], sent["doc"], bucket))]
            used, cuts = np.unique(np.sort(bucket), return_index=True)
            out = [(int(b), _packed(part)) for b, part in zip(used, np.split(sent, cuts[1:]), strict=False)]
            repeats = rows[later][np.lexsort((rows["place"][later], rows["doc"][later]))]
            out.append((-1 - (task * 1009 + n) % buckets, _packed(repeats)))
            yield pa.record_batch([pa.array([r[0] for r in out], pa.int64()), pa.array([r[1] for r in out], pa.binary())], names=["bucket", "rows"])

    def settle(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return _found_rows(np.concatenate([_unpacked(d.as_py()) for d in table["rows"]]), False)
        return _settle(table)

    found = materialize(docs.mapInArrow(blocks, "bucket bigint, rows binary").groupBy("bucket").applyInArrow(settle, _FOUND), "byte_segments")
    differing = found.where("sorted")
    sizes = materialize(differing.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED_SEGMENTS), "crowded_anchors")
    segments, crowded = differing.count(), not sizes.isEmpty()
    if crowded:
        differing = differing.join(sizes, "anchor", "left")
    many = F.col("n").isNotNull() if crowded else F.lit(False)
    wanted = differing.groupBy("_id").agg(F.collect_list(F.struct("place", "count", "lead", "anchor", many.alias("crowded"))).alias("wanted"))
    data = F.col("text").cast("binary")
    cut = docs.join(wanted, "_id").dropDuplicates(["_id"]).select("_id", data.alias("data"), F.explode("wanted").alias("w")).select(
        "_id", "w.place", "w.count", "w.anchor", "w.crowded",
        F.substring(F.col("data"), F.col("w.place").cast("int") + 1, F.col("w.lead")).alias("before"),
        F.substring(F.col("data"), (F.col("w.place") + F.col("w.lead") + anchor + 1).cast("int"), F.col("w.count") - 1 + size - anchor - F.col("w.lead")).alias("after"),
    )
    runs = found.where("not sorted").select("_id", "place", "count")
    if crowded:
        cut = materialize(cut, "cut_segments")
        for more in _crowded_repeats(cut.where("crowded"), size, anchor):
            runs = runs.unionByName(more)
    runs = runs.unionByName(_sorted_repeats(cut.where("not crowded"), segments, size, anchor))

    def join_runs(table: pa.Table) -> pa.Table:
        spans = _spans(table["place"].to_numpy(), table["count"].to_numpy(), size)
        return pa.table([pa.array([table["_id"][0].as_py()]), pa.array([spans.ravel().astype(np.int32)], pa.list_(pa.int32()))], names=["_id", "spans"])

    spans = runs.groupBy("_id").applyInArrow(join_runs, "_id bigint, spans array<int>")
    return spans.select(F.when(F.col("_id") != least, F.col("_id")).alias(id_col), "spans")


def kept_bytes(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of a text outside its spans; all of them if ``spans`` is NULL. They may cut characters."""

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, spans, strict=True):
            data = text.as_py()
            edges = [0, *(cut.as_py() or []), len(data)]
            out.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pa.array(out, pa.binary())

    return keep(F.coalesce(text, F.lit("")).cast("binary"), spans)
