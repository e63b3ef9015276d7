"""Corpus jobs as functions of (spark, folder) over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    lattice_scores,
    near_duplicates,
    repeated_bytes,
    repeated_passages,
    shingle_overlap,
    toxicity,
    warc,
)
from tillroll.llm.texts import fold, read_table
from tillroll.storage import fresh_folder, materialize


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters of documents that are not held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    profiles = language_id.language_profiles(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.predict_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    index = toxicity.fit_examples(toxicity.labelled_texts(docs, labels))
    found = docs.select("doc_id", "held_out", toxicity.score_toxicity(F.col("text"), index).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.examples").alias("nearest_examples"), F.col("found.terms").alias("matched_terms"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), _sha256(ids).alias("ids_sha256"),
        _sha256(byte_bpe.decode_ids(F.col("token_ids"))).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct shingles and the smallest id among those that share four fifths of them."""
    return shingle_overlap.overlap_groups(read_table(spark, folder, "documents"), shingle=4, percent=80)


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents").withColumn("learn", fold("doc_id", 5) != 1)
    scored = lattice_scores.score_texts(docs, "learn", kind_col="lang")
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far a document's fingerprint moves when its second half is replaced by the start of the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    pairs = fingerprints.with_next(docs, "doc_id", ["text", "fingerprint"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), size - half), F.col("next_text").substr(F.lit(1), half))
    pairs = pairs.select("doc_id", size.cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    pairs = pairs.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
        fingerprints.as_hex(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from a web archive written from the table: payload size, digest and record type."""
    path = fresh_folder(spark, "archive")
    warc.write_captures(read_table(spark, folder, "pages"), path, least_bytes=0)
    captures = warc.assemble_captures(warc.read_records(spark, path, payloads=False))
    page = F.regexp_extract(F.col("metadata")[0]["fields"], r"page-id: (-?\d+)", 1).cast("bigint")
    pages = materialize(captures.select("capture_id", page.alias("page_id"), "capture"), "captures")
    stored = pages.where("capture.type = 'response'").select(F.col("capture_id").alias("stored_id"), F.col("page_id").alias("refers_to"))
    return pages.join(stored, pages["capture.refers_to"] == stored["stored_id"], "left").select(
        "page_id", "capture.payload_bytes", "capture.payload_digest", F.col("capture.type").alias("record_type"), "refers_to"
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of 20-word windows that also start earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spans = repeated_passages.repeated_spans(docs, size=20)
    joined = repeated_passages.with_spans(docs, spans)
    kept = joined.select("doc_id", repeated_passages.kept_words(F.col("text"), F.col("_spans")).alias("kept"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", _sha256(F.col("kept.text")).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that also start earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    joined = repeated_passages.with_spans(docs, repeated_bytes.repeated_spans(docs, size=100))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    kept = joined.select("doc_id", size.alias("n_bytes"), "_spans", repeated_bytes.kept_bytes(F.col("text"), F.col("_spans")).alias("kept"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.shiftright(F.size(F.coalesce("_spans", F.array().cast("array<int>"))), 1).cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is found in ten-word windows of benchmark items, and of which items."""
    found = decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), size=10
    )
    hit = decontamination.words_in_spans(F.col("spans"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
