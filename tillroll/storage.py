"""Locations for job outputs and lineage checkpoints.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh sub-folder so that
concurrent or repeated runs never overwrite each other's scratch data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or the context's checkpoint directory."""
    key = "spark.checkpoint.dir"
    root = spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)
    root = root or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared root and return it."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/tillroll/lineage")
    return root


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh shared folder and read it back.

    Later jobs scan only the columns they need, and the written table cuts
    the lineage, so a lost executor never forces the upstream joins to rerun.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffle files of a query when it ends.

    Otherwise they stay until the driver collects garbage, and a job of many
    queries holds the shuffled data of all of them on disk at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def run_concurrently(tasks: list[Callable[[], T]], workers: int = 4) -> list[T]:
    """Submit independent Spark actions from a few driver threads so their jobs share the cluster."""
    if workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))
