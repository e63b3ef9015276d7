"""Distributed ranks over a whole table.

A rank over all rows (no partition key) would pull every row into one
task. Instead rows are range-partitioned by the value, each partition is
counted, and a row's rank is the count of all rows in lower partitions
plus its rank inside its own partition. Equal values always land in the
same range partition, so ties are counted exactly. The range-partitioned
rows are checkpointed once, because range bounds come from sampling and
two evaluations could draw different bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.storage import ensure_checkpoint_dir


def count_below(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    NULL values are placed first by the range partitioner and count as
    smaller than any value.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(value)).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(F.col(value))) - 1)
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_pid", "_offset", "_local")
    )


def count_below_few_values(df: DataFrame, value: str, out: str) -> DataFrame:
    """Like :func:`count_below`, for a column with few distinct values (days, order counts).

    Rows are first counted per distinct value; a running total over that
    small histogram gives each value's count of smaller rows, joined back by
    value. The histogram has at most as many rows as distinct values.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    running = hist.select(
        value,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("bigint").alias(out),
    )
    return df.join(running, df[value].eqNullSafe(running[value]), "inner").drop(running[value])


def row_number_within(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    out: str,
    partitions: int | None = None,
    ties: bool = False,
    kind: str = "int",
) -> DataFrame:
    """Add ``out``: 1, 2, 3... within each group in ``order``, with no group held by one task.

    Rows are range-partitioned on (group, order), so a large group spreads over
    several partitions. Each row's number is its position inside its own
    partition plus the group's row count in all earlier partitions. ``order``
    must make rows unique within a group (end it with a key), unless ``ties``
    is set: then rows equal in ``order``, which always share a partition, get
    the same rank and the next rank skips them. ``kind`` is the type of
    ``out``; groups of two billion rows or more need ``bigint``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups]
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    number = F.rank() if ties else F.row_number()
    local = ranged.withColumn("_local", number.over(Window.partitionBy("_pid", *groups).orderBy(*order)))
    cond = local["_pid"] == offsets["_pid"]
    for g in groups:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond).drop(offsets["_pid"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast(kind)).drop(
        "_pid", "_local", "_offset", *[f"_o_{g}" for g in groups]
    )
