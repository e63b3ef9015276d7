"""Byte-level BPE encoding and decoding with an existing table of ranks.

Long texts are cut into overlapping chunks that are pre-tokenised in
parallel. A pre-token ends where the text to its right decides, so once two
neighbouring chunks both start a pre-token at the same character, they agree
from there on. The first such character inside an overlap is where the two
chunks are stitched; the pieces between stitches are then encoded
independently and their ids put in order.

Decoding looks up each id's bytes and concatenates them, so characters that
span several tokens come back whole.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Splits a text into pre-tokens: contractions, then letters, digits or other marks with one leading space, then space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str, pattern: str) -> dict[int, bytes]:
    encoding = _encoding(path, pattern)
    return {rank: token for token, rank in encoding._mergeable_ranks.items()}


def _ids(text: Column, path: str, pattern: str) -> Column:
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = _encoding(path, pattern)
        parts = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int32)
        values = np.concatenate(parts).astype(np.int32) if parts else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return encode(text)


def _scan(chunk: Column, core: int, pattern: str) -> Column:
    """Pre-token starts of a chunk that follow a character other than space: those before ``core``'s end and after.

    The last match is left out, as the next chunk may lengthen it.
    """
    overlap = "struct<head:array<int>,tail:array<int>>"

    @F.arrow_udf(overlap)
    def scan(chunks: pa.Array, width: pa.Array) -> pa.Array:
        rows = []
        for text, extra in zip(chunks.to_pylist(), width.to_pylist(), strict=True):
            cuts = [m.end() for m in regex.finditer(pattern, text)][:-1]
            cuts = [c for c in cuts if (c < extra or c >= core) and not text[c - 1].isspace()]
            rows.append({"head": [c for c in cuts if c < extra], "tail": [c - core for c in cuts if c >= core]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return scan(chunk, F.col("_overlap"))


def encode_texts(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    out: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 65_536,
    overlap_chars: int = 2_048,
) -> DataFrame:
    """Add ``out``: each text's token ids; a NULL or empty text has none.

    All other columns stay; one already called ``out`` is replaced. Texts up to
    ``chunk_chars`` characters are encoded where they are read. Longer ones are
    cut as the module describes; where two chunks never agree inside an overlap
    (one run of letters longer than that), the text is encoded in one piece.
    The pieces find their row again by its place in ``docs``, so ``docs`` must
    come from a stored table, not straight from a shuffle.
    """
    path = ranks_path or default_ranks_path()
    docs = docs.drop(out)
    kept = [c for c in docs.columns]
    size = F.coalesce(F.length(text_col), F.lit(0))
    short = docs.where(size <= chunk_chars).withColumn(out, _ids(F.col(text_col), path, pattern))

    row = F.struct(*[F.col(c) for c in kept]).alias("_row")
    long = docs.where(size > chunk_chars).select(F.monotonically_increasing_id().alias("_key"), row, F.col(text_col).alias("_text"))
    starts = F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / chunk_chars).cast("int"))
    chunks = long.select("_key", "_text", F.explode(starts).alias("_n")).select(
        "_key", "_n", F.lit(overlap_chars).alias("_overlap"),
        F.col("_text").substr(F.col("_n") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)).alias("_chunk"),
    )
    parts = chunks.repartition(F.col("_key"), F.col("_n"))
    scanned = parts.withColumn("_cuts", _scan(F.col("_chunk"), chunk_chars, pattern))
    order = Window.partitionBy("_key").orderBy("_n")
    common = F.array_min(F.array_intersect("_cuts.head", F.lag("_cuts.tail").over(order)))
    stitched = (
        scanned.withColumn("_from", F.when(F.col("_n") == 0, 0).otherwise(common))
        .withColumn("_next", F.lead("_from").over(order))
        .withColumn("_torn", F.max(F.col("_from").isNull()).over(Window.partitionBy("_key")))
    )
    end = F.coalesce(F.col("_next") + chunk_chars, F.length("_chunk"))
    pieces = stitched.where(~F.col("_torn")).select(
        "_key", "_n", F.col("_chunk").substr(F.col("_from") + 1, end - F.col("_from")).alias("_piece")
    )
    torn = stitched.where("_torn").groupBy("_key").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("_n", F.col("_chunk").substr(1, chunk_chars).alias("t")))), lambda x: x["t"]
        ), "").alias("_piece")
    ).select("_key", F.lit(0).alias("_n"), "_piece")
    encoded = pieces.unionByName(torn).select("_key", "_n", _ids(F.col("_piece"), path, pattern).alias("_ids"))
    joined = encoded.groupBy("_key").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_n", "_ids"))), lambda x: x["_ids"])).alias(out)
    )
    whole = long.select("_key", "_row").join(joined, "_key").select("_row.*", out)
    return short.unionByName(whole)


def decode_ids(ids: Column, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that the token ids of an array column stand for; NULL and empty arrays give no bytes."""
    path = ranks_path or default_ranks_path()

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        token = _token_bytes(path, pattern).__getitem__
        return pa.array([b"".join(map(token, x.values.to_pylist())) if x.is_valid else b"" for x in column], pa.binary())

    # Were the ids handed over as they are, Spark would nest the encoder in this call and run it a second time.
    return decode(F.coalesce(ids, F.array().cast("array<int>")))
