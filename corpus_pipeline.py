"""From raw documents to token ids: the steps of the training-corpus pipeline.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All but the last return the columns of
``documents``; the result of each is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, decontamination, near_duplicates, repeated_passages, toxicity
from tillroll.llm.texts import fold, free_name, read_table
from tillroll.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; NULL and empty texts stay unless most labels are toxic."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    index = toxicity.fit_examples(toxicity.labelled_texts(docs.select("doc_id", "text"), labels))
    return docs.where(toxicity.score_toxicity(F.col("text"), index, evidence=False)["score"] < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, max_bits=3)


def _cut_spans(docs: DataFrame, spans: DataFrame, **word) -> DataFrame:
    """``docs`` with the words of ``spans`` cut from their texts, in the same columns; a text without spans does not change."""
    name = free_name(docs.columns, "_spans")
    joined = repeated_passages.with_spans(docs, spans, name=name)
    cut = joined.withColumn("text", repeated_passages.remove_spans(F.col("text"), F.col(name), **word)).drop(name)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 20 or more words that also start earlier in the corpus."""
    return _cut_spans(docs, repeated_passages.repeated_spans(docs, size=20))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that share ten consecutive words with a benchmark item."""
    found = decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark"), size=10)
    return _cut_spans(docs, found.where(F.size("spans") > 0).select("doc_id", "spans"), word=decontamination.WORD)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    encoded = byte_bpe.encode_texts(docs)
    decoded = byte_bpe.decode_ids(F.col("token_ids"))
    exact = decoded == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", exact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", cut_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
