"""Idempotent micro-batch sinks.

Each micro-batch writes its rows to ``<table>/batch=<id>``, replacing that
folder if the batch is re-run after a failure, so a restart from the
checkpoint never double counts. Readers take, for every key, the row of
the highest batch: the latest restatement of that key.

Every ``compact_every`` batches the sink also writes the merged latest rows
as a snapshot ``<table>_snapshots/upto=<id>``; readers then start from the
newest snapshot and only read batches written after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}_snapshots"


def write_batch(
    df: DataFrame,
    batch_id: int,
    table: str,
    schema: StructType | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
) -> None:
    """Replace ``table/batch=<batch_id>`` with ``df``; snapshot the merged table every ``compact_every`` batches."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")
    if compact_every and schema is not None and keys and (batch_id + 1) % compact_every == 0:
        merged = read_latest(df.sparkSession, table, schema, keys, upto=batch_id)
        merged.write.mode("overwrite").parquet(f"{_snapshots(table)}/upto={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch`` number."""
    full = StructType([*schema.fields]).add("batch", "long")
    return spark.read.schema(full).parquet(table)


def _latest_snapshot(spark: SparkSession, table: str, schema: StructType, upto: int | None) -> DataFrame | None:
    try:
        snaps = spark.read.schema(StructType([*schema.fields]).add("upto", "long")).parquet(_snapshots(table))
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col("upto") <= upto)
    newest = snaps.select(F.max("upto")).scalar()
    return snaps.filter(F.col("upto") == newest).withColumnRenamed("upto", "batch")


def read_latest(
    spark: SparkSession, table: str, schema: StructType, keys: list[str], upto: int | None = None
) -> DataFrame:
    """Per key, the row from the highest batch (NULL keys form their own group).

    Starts from the newest snapshot, if any, and reads only later batches.
    ``upto`` limits the view to batches up to that number.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    rows = read_batches(spark, table, schema)
    if upto is not None:
        rows = rows.filter(F.col("batch") <= upto)
    snapshot = _latest_snapshot(spark, table, schema, upto)
    if snapshot is not None:
        start = snapshot.select(F.max("batch")).scalar()
        rows = snapshot.unionByName(rows.filter(F.col("batch") > start))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
