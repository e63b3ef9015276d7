"""Near-duplicate documents by the share of word shingles that they have in common.

One hash function orders all shingles. A document's sketch holds its smallest
hashes, and the inverted lists of these values bring documents together. Texts
whose sketch holds too few values of other documents have no partner and leave
early, so a passage that many different texts share makes no long lists. Where
two documents meet, the smallest values of both together estimate their
overlap; pairs near enough are compared on their full sets.

Documents with equal sets are one class throughout. Inside a list a class is
linked once to the group it joins, so groups of copies never grow into all their
pairs. Long lists are split into pairs of blocks, in which every two classes
still meet.

Sketches decide by chance: a pair at the threshold is missed with a probability
of about ``RISK``, and sooner found the more alike it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import shingle_hashes
from tillroll.storage import materialize

#: Smallest hashes that a sketch holds.
KEEP = 64
RISK = 1e-8
#: Classes and shingles of one block of a long list.
BLOCK_CLASSES, BLOCK_SHINGLES = 2_048, 2_000_000


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct hashes of a text's shingles, in ascending order."""
    return np.unique(np.array(shingle_hashes(text or "", shingle), np.uint64).view(np.int64))


def least_shared(percent: int) -> int:
    """Values of a full joint sketch that two sets share at least if their overlap is ``percent``, but for ``RISK``."""
    p, below = percent / 100, 0.0
    for shared in range(KEEP):
        below += comb(KEEP, shared) * p**shared * (1 - p) ** (KEEP - shared)
        if below > RISK:
            return shared
    return KEEP


def lists_needed(percent: int) -> int:
    """How many of a sketch's smallest values need an inverted list for two such sets to meet, but for ``RISK``."""
    return min(KEEP, ceil(log(RISK) / log(1 - percent / 100))) if percent < 100 else 1


def sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_size`` of the shingle set, ``_class`` (a hash of the set, NULL if empty) and ``_kept``, its smallest values."""

    @F.arrow_udf("struct<_size:bigint,_class:bigint,_kept:array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle) for t in texts]
        classes = [xxh64_intdigest(s.tobytes()) - 2**63 if len(s) else None for s in sets]
        kept = pa.array([s[:KEEP] for s in sets], pa.list_(pa.int64()))
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()), kept]
        return pa.StructArray.from_arrays(columns, ["_size", "_class", "_kept"])

    found = docs.select(F.col(id_col).alias("_id"), sketch(F.col(text_col)).alias("_found"))
    return found.select("_id", "_found.*")


def list_links(value: int, classes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the classes of one list that connect all that overlap enough.

    Pairs whose smallest common value is not ``value`` meet in the list of that
    value and are left to it.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    width = min(KEEP, int(sizes.max()))
    filled = np.arange(width) < sizes[:, None]
    kept = np.where(filled, flat[np.minimum(starts[:, None] + np.arange(width), len(flat) - 1)], len(values))
    wanted, floor, places = int(np.searchsorted(values, value)), least_shared(percent), np.arange(1, width + 1)
    rank, held = np.zeros(len(values) + 1, np.int32), np.zeros(len(values), bool)

    links, frontier, left = [], [], np.arange(len(classes))
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
            continue
        at = frontier.pop()
        near = left[100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at])]
        if not len(near):
            continue
        own = kept[at][filled[at]]
        rank[own] = places[: len(own)]
        ranks = rank[kept[near]]
        rank[own] = 0
        common = ranks > 0
        so_far = np.cumsum(common, axis=1)
        # The i-th common value is preceded by those before it in either sketch, of which i - 1 are the same.
        estimate = (common & (ranks + places - so_far <= KEEP)).sum(axis=1)
        joint = np.minimum(len(own) + filled[near].sum(axis=1) - so_far[:, -1], KEEP)
        enough = np.where(joint < KEEP, 100 * estimate >= percent * joint, estimate >= floor)
        near = near[enough & (kept[near, np.argmax(common, axis=1)] == wanted)]
        if not len(near):
            continue
        mine = flat[starts[at] : ends[at]]
        held[mine] = True
        lengths = sizes[near]
        first = np.cumsum(lengths) - lengths
        places_of_all = np.repeat(starts[near] - first, lengths) + np.arange(lengths.sum())
        shared = np.add.reduceat(held[flat[places_of_all]].astype(np.int64), first)
        held[mine] = False
        found = near[100 * shared >= percent * (lengths + sizes[at] - shared)]
        links += [(int(classes[at]), int(classes[f])) for f in found]
        frontier.extend(found.tolist())
        left = np.setdiff1d(left, found, assume_unique=True)
    return links


def _links_in_lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of equal (_value, _cell); a run may go on in the next batch."""
    run: tuple | None = None
    classes: list[int] = []
    sets: list[np.ndarray] = []

    def finish() -> Iterator[pa.RecordBatch]:
        links = np.array(list_links(run[0], np.array(classes), sets, percent) if len(classes) > 1 else [], np.int64).reshape(-1, 2)
        if len(links):
            yield pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in range(3)]
        for value, cell, name, packed in zip(*columns, batch.column(3), strict=True):
            if (value, cell) != run:
                if run is not None:
                    yield from finish()
                run, classes, sets = (value, cell), [], []
            if name not in classes[-1:]:
                classes.append(name)
                sets.append(np.frombuffer(packed.as_buffer(), np.int64).copy())
    if run is not None:
        yield from finish()


def _overlap_links(docs: DataFrame, classes: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that connect all whose sets overlap by ``percent``."""
    values = classes.select("_class", "_size", F.explode("_kept").alias("_value"))
    common = values.groupBy("_value").agg(F.count("*").alias("_n")).where("_n > 1").select("_value")
    few = F.ceil(F.col("_size") * percent / 100)
    least = F.when(F.col("_size") * 100 <= KEEP * percent, few).otherwise(F.lit(least_shared(percent)))
    shared = values.join(common, "_value").groupBy("_class", "_size").agg(F.count("*").alias("_n")).where(F.col("_n") >= least)
    some = materialize(classes.join(shared.select("_class"), "_class"), "possible_partners")

    entries = some.select("_class", "_size", F.explode(F.slice("_kept", 1, lists_needed(percent))).alias("_value"))
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("_size") / BLOCK_SHINGLES)).cast("int")
    members = F.count("*").alias("_n"), F.bit_xor(F.xxhash64("_class")).alias("_all"), F.min("_class").alias("_least")
    lists = entries.groupBy("_value").agg(*members, blocks.alias("_blocks")).where("_n > 1")
    # Of lists with the same members the one with the smallest value sees every pair first.
    lists = lists.groupBy("_n", "_all", "_least", "_blocks").agg(F.min("_value").alias("_value")).select("_value", "_blocks")
    # Two blocks meet in the cell named for both; a list of one block is a single cell.
    block, other = F.pmod("_class", "_blocks").cast("int"), F.sequence(F.lit(0), F.col("_blocks") - 1)
    pairs = F.transform(F.filter(other, lambda b: b != block), lambda b: F.least(b, block) * F.col("_blocks") + F.greatest(b, block))
    cells = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(pairs)
    entries = entries.join(lists, "_value").select("_value", F.explode(cells).alias("_cell"), "_class")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle).tobytes() for t in batch.column(0)]
            classes = pa.array([xxh64_intdigest(s) - 2**63 for s in sets], pa.int64())
            yield pa.record_batch([classes, pa.array(sets, pa.binary())], names=["_class", "_set"])

    wanted = materialize(some.select(F.col("_first").alias("_id")).distinct(), "possible_partners")
    sets = docs.join(wanted, "_id").select("_text").mapInArrow(full_sets, "_class bigint, _set binary")
    met = entries.join(sets, "_class").select("_value", "_cell", "_class", "_set")
    return met.repartition("_value", "_cell").sortWithinPartitions("_value", "_cell", "_class").mapInArrow(
        lambda batches: _links_in_lists(batches, percent), "a bigint, b bigint"
    )


def overlap_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (the smallest id linked to the row, its own included) and ``kept``.

    Rows link when their sets of lower-cased word shingles share at least
    ``percent`` percent of all the shingles that either has. A text with fewer
    words than a shingle has one shingle, all its words; NULL texts and those
    without words have none and link with nothing. ``kept`` marks the row that
    stands for its group. Rows that repeat an id are kept, and a group is named
    by a NULL id only if it has no other. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = materialize(sketches(docs, shingle, "_id", "_text"), "shingle_sketches")
    known = rows.where("_class IS NOT NULL").groupBy("_class")
    classes = materialize(known.agg(F.min("_id").alias("_first"), F.first("_size").alias("_size"), F.first("_kept").alias("_kept")), "shingle_classes")
    grouped = connected_components(_overlap_links(docs, classes, shingle, percent))
    named = classes.join(grouped, classes["_class"] == grouped["node"], "left").select(
        "_class", "_first", F.coalesce("component", "_class").alias("_group")
    )
    names = named.groupBy("_group").agg(F.min("_first").alias("_name"))
    found = rows.join(named.join(names, "_group").select("_class", "_name"), "_class", "left")
    name = F.coalesce("_name", "_id")
    return found.select(
        F.col("_id").alias(id_col), F.col("_size").alias("n_shingles"), name.alias("component_id"), F.col("_id").eqNullSafe(name).alias("kept")
    )
