"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (1 to 3 letters, words
padded with a space) of a language in order. A text's own most frequent
n-grams are compared with each profile: every n-gram adds how many places it
is out of order, or the most possible if the profile lacks it. The language
with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: n-grams per profile and per text.
PLACES = 400
#: How sharply the score follows the mean distance per n-gram.
SHARPNESS = 40.0
_PIECE = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as sorted 63-bit codes (21 bits a character) and their counts.

    Very long texts are read in pieces that are cut at characters, so memory is bounded.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = np.where(_letters()[codes], codes, 32)
        codes = np.concatenate([[32], codes, [32]])
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << 21 | codes[1:]
        triples = codes[:-2] << 42 | pairs[1:]
        triples = triples[codes[1:-1] != 32]
        found.append(np.unique(np.concatenate([codes[codes != 32], pairs, triples]), return_counts=True))
    if len(found) == 1:
        return found[0]
    return _sum(found)


def _sum(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes, places = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(places, np.concatenate([p[1] for p in parts])).astype(np.int64)


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", places: int = PLACES) -> DataFrame:
    """``lang``, ``gram`` (bigint code) and ``place`` (0 first) of the most frequent n-grams of every language.

    Counts cover all rows with a language; they are summed inside each task
    before the shuffle. Equal counts are ordered by code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}

        def flush(limit: int) -> Iterator[pa.RecordBatch]:
            for lang in list(sums):
                sums[lang] = [_sum(sums[lang])]
                codes, counts = sums[lang][0]
                if len(codes) > limit:
                    del sums[lang]
                    yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": counts})

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500).to_pydict()
                for text, lang in zip(some[text_col], some[lang_col], strict=True):
                    sums.setdefault(lang, []).append(_grams(text))
                yield from flush(1_000_000)
        yield from flush(0)

    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < places).drop("n")


def predict_language(text: Column, profiles: DataFrame, places: int = PLACES) -> Column:
    """A struct ``lang`` and ``score`` for a text column.

    The profiles, at most ``places`` rows a language, are gathered once. The
    score, 0 to 1, is the winner's share when distances are turned into
    weights. NULL texts, texts without letters and any text when nothing was
    learned give ``und`` with score 0. Ties go to the first language by name.
    """
    rows = profiles.select("lang", "gram", "place").collect()
    langs = sorted({r["lang"] for r in rows})
    known = np.array(sorted({r["gram"] for r in rows}), np.int64)
    at = np.full((len(langs), len(known) + 1), -1, np.int64)
    for r in rows:
        at[langs.index(r["lang"]), np.searchsorted(known, r["gram"])] = r["place"]

    def one(text: str | None) -> dict:
        codes, counts = _grams(text or "")
        if not len(codes) or not langs:
            return {"lang": UNKNOWN, "score": 0.0}
        top = codes[np.argsort(-counts, kind="stable")[:places]]
        found = np.searchsorted(known, top)
        found[known[np.minimum(found, len(known) - 1)] != top] = len(known)
        ranks = at[:, found]
        apart = np.where(ranks < 0, places, np.abs(ranks - np.arange(len(top)))).mean(axis=1) / places
        best = int(np.argmin(apart))
        return {"lang": langs[best], "score": float(1 / np.exp(SHARPNESS * (apart[best] - apart)).sum())}

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py()) for t in texts], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict(text)
