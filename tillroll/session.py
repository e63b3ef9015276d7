"""Spark settings the jobs are designed for, applied where the cluster has not set them."""

from __future__ import annotations

from pyspark.sql import SparkSession

# A shuffle starts with many small partitions, which adaptive execution joins up to the advisory size. More data
# then makes more tasks, not larger ones, however few partitions the session asks for. Beyond 200 partitions Spark
# sorts rows in memory before it writes them.
BOUNDED_TASKS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Adaptive execution re-plans joins on measured sizes, coalesces small shuffle partitions and
# splits skewed ones; RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED = BOUNDED_TASKS | {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def bound_tasks(spark: SparkSession) -> None:
    """Let the number of shuffle partitions follow the data, where the session does not say otherwise."""
    for key, value in BOUNDED_TASKS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set each recommended option that the session does not already define."""
    conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_session(app: str = "tillroll") -> SparkSession:
    """The active session (or a new one) with the recommended settings filled in."""
    return apply_recommended(SparkSession.builder.appName(app).getOrCreate())
