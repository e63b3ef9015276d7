"""Small helpers shared by the text operators: tables, words, folds and bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name = f"_{name}"
    return name


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()


def lowered_words(text: str) -> list[bytes]:
    """:func:`words` with A-Z in lower case; other letters stay as they are."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``max_bytes`` of text, or a single longer row.

    NULL texts come out as empty ones.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text_col)
        batch = batch.set_column(at, text_col, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            base = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def bit_majorities(hashes: np.ndarray, weights: np.ndarray | None, sizes: np.ndarray) -> np.ndarray:
    """Per run of hashes, the 64-bit word whose bits are set in over half of the run's weight.

    ``hashes`` holds the runs one after another and ``sizes`` their lengths;
    an empty run gives 0. ``weights`` are whole numbers from 1 to 15, or None
    for equal weights. Four bits are summed at once in 16-bit lanes of a
    64-bit word, over pieces short enough for no lane to overflow.
    """
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    starts = (np.cumsum(sizes) - sizes)[filled]
    piece = 4096
    pieces = -(-sizes[filled] // piece)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts, pieces) + piece * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    lanes = np.uint64(0x0001000100010001)
    total = sizes[filled].astype(np.int64)
    if weights is not None:
        weights = weights.astype(np.uint64)
        total = np.add.reduceat(weights, starts).astype(np.int64)
    result = np.zeros(len(filled), np.uint64)
    for shift in range(16):
        bits = (hashes >> np.uint64(shift)) & lanes
        if weights is not None:
            bits *= weights
        sums = np.add.reduceat(bits, cuts)
        for lane in range(4):
            ones = np.add.reduceat((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF), first).astype(np.int64)
            result |= (2 * ones > total).astype(np.uint64) << np.uint64(shift + 16 * lane)
    out[filled] = result
    return out
