"""Hard negatives: vectors of another label that score nearly as high with an anchor as its own label does.

Vectors are scaled to whole numbers, so scores are exact inner products. Each
vector is stored with its angles to a few reference directions. The angle
between two vectors is at least the difference and at most the sum of their
angles to any reference, which bounds their cosine and, with their norms, their
score. Vectors with alike angles lie in one tile; only where a tile's bounds
overlap the range of scores that an anchor looks for are scores computed.

Anchors meet all vectors in pairs of bounded blocks, each a task of its own
that hands on no more than the best few rows of every anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.storage import materialize

#: Vectors and anchors that meet in one task.
ROWS, ANCHORS = 65_536, 8_192
#: Vectors whose angles are bounded together.
TILE = 1_024
#: Reference directions, and the rows from which they are picked. They steer the speed, never the result.
REFERENCES, SAMPLE = 16, 1_024

_HIT = "_anchor bigint, _window int, _id bigint, _score bigint"


def scaled_vector(vector: Column, scale: int) -> Column:
    """Whole numbers ``floor(scale * x)``; NULL if the vector or any component is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of numbers as rows, the shorter ones filled with zeros."""
    sizes = np.array(column.value_lengths() if isinstance(column, pa.Array) else column.combine_chunks().value_lengths(), np.int64)
    flat = column.flatten() if isinstance(column, pa.Array) else column.combine_chunks().flatten()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat.to_numpy(zero_copy_only=False)
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


def pick_references(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample that lie far apart: each next one has the smallest cosine to those before it."""
    norms = _norms(sample)
    units = sample[norms > 0] / norms[norms > 0, None]
    chosen: list[int] = []
    nearest = np.full(len(units), -np.inf)
    while len(chosen) < min(count, len(units)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of every vector to every reference; a zero vector is at a right angle to all."""
    width = min(vectors.shape[1], references.shape[1])
    norms = np.maximum(_norms(vectors), 1e-300)
    return np.arccos(np.clip(vectors[:, :width] @ references[:, :width].T / norms[:, None], -1, 1))


def score_bounds(
    angles: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray, shortest: float, longest: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each anchor's scores with a tile whose angles lie between ``least`` and ``most``.

    ``angles`` and ``norms`` are those of the anchors, ``shortest`` and
    ``longest`` the norms of the tile. The bounds allow for rounding.
    """
    low = np.max(np.maximum(np.maximum(least - angles, angles - most), 0), axis=1, initial=0)
    high = np.min(np.minimum(angles + most, 2 * np.pi - angles - least), axis=1, initial=np.pi)
    up, down = np.cos(low), np.cos(np.maximum(high, low))
    slack = 1 + 1e-6 * norms * longest
    return norms * np.where(down < 0, longest, shortest) * down - slack, norms * np.where(up > 0, longest, shortest) * up + slack


def exact_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers in the narrowest type in which no partial sum is rounded."""
    width = min(anchors.shape[1], vectors.shape[1])
    largest = _norms(anchors).max(initial=0) * _norms(vectors).max(initial=0)
    if largest >= 2.0**55:
        raise ValueError("scores are too large to compare exactly; use a smaller scale")
    kind = np.float32 if largest < 2.0**23 else np.float64 if largest < 2.0**52 else np.int64
    return (anchors[:, :width].astype(kind) @ vectors[:, :width].astype(kind).T).astype(np.int64)


def _first_by_anchor(hits: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` hits (anchor, window, id, score) of each anchor and window, the highest score first, then the smallest id."""
    hits = hits[np.lexsort((hits[:, 2], -hits[:, 3], hits[:, 1], hits[:, 0]))]
    new = np.concatenate([[True], (hits[1:, :2] != hits[:-1, :2]).any(axis=1)])[: len(hits)]
    starts = np.flatnonzero(new)
    return hits[np.arange(len(hits)) - np.repeat(starts, np.diff(np.append(starts, len(hits)))) < k]


def search_block(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best ``k`` of ``rows`` for every window of scores of every anchor, of its own label or of any other."""
    vectors, asked = _matrix(rows["_vector"]), _matrix(anchors["_vector"])
    angles, asked_angles = (np.stack(t["_angles"].to_numpy(zero_copy_only=False)) for t in (rows, anchors))
    norms, asked_norms = _norms(vectors), _norms(asked)
    ids, row, label = (rows[c].to_numpy() for c in ("_id", "_row", "_label"))
    asked_row, asked_label = anchors["_row"].to_numpy(), anchors["_label"].to_numpy()
    windows = anchors["_windows"].to_pylist()
    width = max(map(len, windows), default=0)
    low, high = np.full((2, len(windows), width), np.nan)
    exact = np.zeros((2, len(windows), width), np.int64)
    for at, own in enumerate(windows):
        for n, window in enumerate(own):
            exact[:, at, n] = low[at, n], high[at, n] = window["low"], window["high"]

    order = np.argsort(np.argmin(angles, axis=1), kind="stable") if angles.shape[1] else np.arange(len(ids))
    floor = np.full((len(windows), width), np.iinfo(np.int64).min)
    best = np.empty((0, 4), np.int64)
    for start in range(0, len(order), TILE):
        tile = order[start : start + TILE]
        tile = tile[np.argsort(ids[tile], kind="stable")]
        lengths = norms[tile]
        below, above = score_bounds(
            asked_angles, asked_norms, angles[tile].min(axis=0), angles[tile].max(axis=0), lengths.min(), lengths.max()
        )
        overlaps = (above[:, None] >= np.maximum(low, floor)) & (below[:, None] <= high)
        found = [best]
        for part in np.array_split(np.flatnonzero(overlaps.any(axis=1)), max(1, len(asked) // 512)):
            if not len(part):
                continue
            scores = exact_products(asked[part], vectors[tile])
            fits = (label[tile] == asked_label[part, None]) == same_label
            fits &= row[tile] != asked_row[part, None]
            for n in range(width):
                inside = fits & (scores >= np.maximum(exact[0, part, n], floor[part, n])[:, None]) & (scores <= exact[1, part, n, None])
                inside &= overlaps[part, n, None]
                at, place = np.nonzero(inside)
                hits = np.column_stack([part[at], np.full(len(at), n), ids[tile[place]], scores[at, place]])
                found.append(_first_by_anchor(hits, k))
        best = _first_by_anchor(np.concatenate(found), k)
        last = best[k - 1 :]
        full = (last[:, :2] == best[: len(last), :2]).all(axis=1)
        floor[last[full, 0], last[full, 1]] = last[full, 3]
    columns = [asked_row[best[:, 0]], best[:, 1].astype(np.int32), best[:, 2], best[:, 3]]
    return pa.table(columns, names=["_anchor", "_window", "_id", "_score"])


def _search(vectors: DataFrame, anchors: DataFrame, size: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows of each anchor's windows over all vectors, with ``_place`` 1 for the best."""
    cells = -(-size // ROWS), -(-anchors.count() // ANCHORS)

    def dealt(frame: DataFrame, own: int, all_of_other: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("_row"), F.lit(cells[own])).alias("_" + "ra"[own])
        other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, all_of_other) - 1).cast("bigint"))).alias("_" + "ar"[own])
        return frame.select(*[F.col(c).alias(c) for c in frame.columns], mine, other).groupBy("_r", "_a")

    if not all(cells):
        return vectors.sparkSession.createDataFrame([], _HIT + ", _place int")

    def search(own: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(own) or not len(rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names=["_anchor", "_window", "_id", "_score"])
        return search_block(own, rows, k, same_label)

    found = dealt(anchors, 1, cells[0]).cogroup(dealt(vectors, 0, cells[1])).applyInArrow(search, _HIT)
    best = Window.partitionBy("_anchor", "_window").orderBy(F.desc("_score"), "_id")
    return found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest rows of other labels that are hard to tell apart.

    Anchors are the rows for which ``is_anchor`` holds. A row's score is the
    inner product with the anchor of both vectors, scaled by ``scale`` and
    rounded down. Positives are the first ``positives`` other rows of the
    anchor's label by score, then id. Negatives of a positive are the first
    ``negatives`` rows of another label that score at most as high as the
    positive and at least ``least_percent`` percent of it.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, a label, a
    vector or any of its components take no part, nor do vectors with infinite
    components. Rows that repeat an id are rows of their own. Missing components
    of shorter vectors count as 0.
    """
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("_id"), F.col(label_col).cast("bigint").alias("_label"),
        scaled_vector(F.col(vector_col), scale).alias("_vector"), F.coalesce(is_anchor, F.lit(False)).alias("_asks"),
    ).where("_id IS NOT NULL AND _label IS NOT NULL AND _vector IS NOT NULL")
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "scaled_vectors")
    some = rows.orderBy(F.xxhash64("_row")).limit(SAMPLE).select("_vector").toArrow()
    references = pick_references(_matrix(some["_vector"]), REFERENCES) if len(some) else np.zeros((0, 0))

    @F.arrow_udf("array<double>")
    def angles(column: pa.Array) -> pa.Array:
        return pa.array(list(angles_to(_matrix(column), references)), pa.list_(pa.float64()))

    rows = materialize(rows.withColumn("_angles", angles("_vector")), "vector_angles")
    size = rows.count()
    anchors, rows = rows.where("_asks").drop("_asks"), rows.drop("_asks")
    any_score = F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    near = _search(rows, anchors.withColumn("_windows", F.array(any_score)), size, positives, same_label=True)
    near = materialize(near.select(F.col("_anchor").alias("_row"), F.col("_place").alias("_window"), F.col("_id").alias("_positive"), F.col("_score").alias("_high")), "positives")

    # The least whole score that is at least so many percent of the positive's.
    least = -F.call_function("div", -F.col("_high") * least_percent, F.lit(100))
    low = F.when(F.col("_high") < 0, F.lit(2**62)).otherwise(F.when(least * 100 < F.col("_high") * least_percent, least + 1).otherwise(least))
    windows = near.withColumn("_low", low).groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("_window", F.col("_low").alias("low"), F.col("_high").alias("high")))).alias("_windows")
    )
    hard = _search(rows, anchors.join(windows, "_row"), size, negatives, same_label=False)
    hard = hard.select(F.col("_anchor").alias("_row"), (F.col("_window") + 1).alias("_window"), "_place", "_id", "_score")
    named = near.join(anchors.select("_row", F.col("_id").alias("_named")), "_row")
    return hard.join(named, ["_row", "_window"]).select(
        F.col("_named").alias("anchor_id"), F.col("_positive").alias("positive_id"), F.col("_place").alias("rank"),
        F.col("_id").alias("negative_id"), F.col("_high").alias("positive_score"), F.col("_score").alias("negative_score"),
    )
