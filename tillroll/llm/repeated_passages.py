"""Passages of words that repeat anywhere in a corpus.

Every window of ``size`` words is hashed by a rolling polynomial (Rabin-Karp)
over the hashes of its words, and the windows are counted by hash. Of equal
windows the first stays, by document id and place; the words that the others
cover merge into maximal spans to remove.

Windows travel in blocks: a task sends, for each bucket of hashes, one row that
holds the first window of every hash in a few megabytes of text. A passage
that occurs everywhere is thus sent once per block of text, not once per
occurrence, and the number of buckets follows the size of the corpus, so no
bucket outgrows a task. Bucket and hash come from different polynomials.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.texts import free_name, text_slices, words

#: Bytes of text per block, and per bucket of windows.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 12 << 20
_BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_WORD = re.compile(rb"[^ \t-\r]+\s*", re.ASCII)
_ROW = "bucket bigint, block string, local boolean, docs binary, places binary, hashes binary"


def window_hashes(hashes: np.ndarray, size: int, base: np.uint64) -> np.ndarray:
    """The polynomial hash modulo 2**64 of every run of ``size`` word hashes."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size if len(out) else 0):
        out = out * base + hashes[k : k + len(out)]
    return out ^ (out >> np.uint64(32))


def _packed(places: np.ndarray) -> bytes:
    """Ascending numbers as the byte planes of their differences, which compress well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def _doc_table(ids: np.ndarray, first: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([np.diff(ids, prepend=0), np.diff(first, prepend=0)]).astype(np.int64).tobytes(), 1)


def _doc_places(table: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document id and place within the document of places within a block."""
    ids, first = np.cumsum(np.frombuffer(zlib.decompress(table), np.int64).reshape(2, -1), axis=1)
    at = np.searchsorted(first, places, side="right") - 1
    return ids[at], places - first[at]


def _block_rows(ids: np.ndarray, texts: list[str | None], name: str, size: int, buckets: int) -> pa.RecordBatch:
    """The rows that one block of documents, in order of id, sends to the buckets, and one with its own repeats."""
    found = [words(t or "") for t in texts]
    first = np.cumsum([0, *map(len, found)])
    hashes = np.fromiter((h for f in found for h in map(xxh64_intdigest, f)), np.uint64, first[-1])
    keys = window_hashes(hashes, size, _BASES[0])
    starts = np.arange(len(keys))
    whole = starts + size <= np.repeat(first[1:], np.diff(first))[: len(keys)]
    starts, keys = starts[whole], keys[whole]
    table = _doc_table(ids, first[:-1])
    _, at, group = np.unique(keys, return_index=True, return_inverse=True)
    doc, place = _doc_places(table, starts)
    lead = at[group]
    later = (doc > doc[lead]) | (place > place[lead])
    sent = np.sort(at)
    bucket = (window_hashes(hashes, size, _BASES[1])[starts[sent]] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, cuts = np.unique(bucket[order], return_index=True)
    rows = [(int(xxh64_intdigest(name) % buckets), name, True, table, _packed(starts[later]), b"")]
    for b, part in zip(used.tolist(), np.split(sent[order], cuts[1:]), strict=False):
        rows.append((b, name, False, table, _packed(starts[part]), keys[part].tobytes()))
    return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["bucket", "block", "local", "docs", "places", "hashes"])


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one bucket, the windows that are not the first with their hash, by block."""
    rows = table.to_pylist()
    blocks = [r for r in rows if not r["local"]]
    out = [(r["block"], r["docs"], r["places"]) for r in rows if r["local"]]
    if blocks:
        places = [_unpacked(r["places"]) for r in blocks]
        keys = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in blocks])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        several = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        source = np.repeat(np.arange(len(blocks)), [len(p) for p in places])
        doc_place = [_doc_places(r["docs"], p) for r, p in zip(blocks, places, strict=True)]
        doc, place = (np.concatenate([d[k] for d in doc_place])[several] for k in range(2))
        order = np.lexsort((place, doc, keys[several]))
        several, doc, place = several[order], doc[order], place[order]
        new = np.concatenate([[True], keys[several][1:] != keys[several][:-1]])[: len(several)]
        lead = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.sort(several[(doc > doc[lead]) | (place > place[lead])])
        flat = np.concatenate(places)
        cuts = np.searchsorted(source[later], np.arange(len(blocks) + 1))
        out += [(r["block"], r["docs"], _packed(flat[later[a:b]])) for r, a, b in zip(blocks, cuts, cuts[1:], strict=False) if a < b]
    return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.string(), pa.binary(), pa.binary()))], names=["block", "docs", "places"])


def _document_spans(table: pa.Table, size: int) -> pa.Table:
    """Of one block, the maximal spans of words covered by later windows, by document."""
    starts = np.unique(np.concatenate([_unpacked(p) for p in table["places"].to_pylist()]))
    if not len(starts):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.list_(pa.int32()))], names=["_id", "spans"])
    doc, place = _doc_places(table["docs"][0].as_py(), starts)
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + size)])
    last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(doc) - 1]])
    ids, pairs = doc[new], np.column_stack([place[new], place[last] + size]).astype(np.int32)
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    offsets = np.concatenate([cuts, [len(ids)]]).astype(np.int32) * 2
    return pa.table([pa.array(ids[cuts]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs.ravel()))], names=["_id", "spans"])


def repeated_spans(docs: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` (bigint) and ``spans`` of every document with words in a repeated window.

    ``spans`` lists start and end (exclusive) of each span by word number, one
    pair after another. Whole-number ids name the documents: rows that repeat
    an id are copies of one document and do not make each other repeats, and a
    NULL id comes before all others. Texts that are NULL or have fewer words than
    a window have no spans.
    """
    least = np.iinfo(np.int64).min
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    buckets = 1 + int(total) // BUCKET_BYTES

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, some in enumerate(text_slices(batches, text_col, BLOCK_BYTES)):
            ids = some.column(0).fill_null(least).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            yield _block_rows(ids[order], some.column(1).take(pa.array(order)).to_pylist(), f"{task}-{n}", size, buckets)

    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), text_col).mapInArrow(blocks, _ROW)
    later = rows.groupBy("bucket").applyInArrow(_later_windows, "block string, docs binary, places binary")
    spans = later.groupBy("block").applyInArrow(lambda t: _document_spans(t, size), "_id bigint, spans array<int>")
    merged = spans.groupBy("_id").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return merged.select(F.when(F.col("_id") != least, F.col("_id")).alias(id_col), "spans")


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", name: str = "_spans") -> DataFrame:
    """``docs`` with their spans in a new column ``name``, NULL where there are none."""
    key = free_name([*docs.columns, name], "_spans_id")
    named = spans.select(F.col(id_col).alias(key), F.col("spans").alias(name))
    return docs.join(named, docs[id_col].eqNullSafe(named[key]), "left").drop(key)


def _keep(count: int, spans: list[int]) -> np.ndarray:
    keep = np.ones(count, bool)
    for a, b in zip(spans[::2], spans[1::2], strict=True):
        keep[a:b] = False
    return keep


def kept_words(text: Column, spans: Column) -> Column:
    """A struct ``n_words``, ``n_removed`` and ``text``, the words outside the spans joined by one space."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:binary>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, cut in zip(texts, spans, strict=True):
            found = words(text.as_py() or "")
            left = found
            if cut.is_valid:
                left = [found[k] for k in np.flatnonzero(_keep(len(found), cut.values.to_pylist()))]
            rows.append((len(found), len(found) - len(left), b" ".join(left)))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind, strict=True)], fields=list(kind))

    return keep(text, spans)


def remove_spans(text: Column, spans: Column, word: re.Pattern[bytes] = _WORD) -> Column:
    """The text without the words of its spans and what separates them from the next word.

    ``word`` matches a word with what follows it. Texts without spans do not change.
    """

    @F.arrow_udf("string")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, spans, strict=True):
            value = text.as_py()
            if value and cut.as_py():
                data = value.encode("utf-8", "surrogatepass")
                starts = [m.start() for m in word.finditer(data)]
                edges = np.array([*starts, len(data)])
                keep = _keep(len(starts), cut.values.to_pylist())
                value = (data[: edges[0]] + b"".join(data[edges[k] : edges[k + 1]] for k in np.flatnonzero(keep))).decode("utf-8", "surrogatepass")
            out.append(value)
        return pa.array(out, pa.string())

    return remove(text, spans)
