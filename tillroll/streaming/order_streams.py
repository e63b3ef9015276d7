"""Streaming jobs over landed order lines and raw order files.

Sources are folders that receive files over time. Each job runs as a
Structured Streaming query with a checkpoint folder, so it can be stopped
and restarted at any point and continues from the last committed batch.
``trigger_once=True`` processes what has landed and stops; otherwise the
query keeps running on the given processing-time interval. Maintained
tables are snapshotted every ``compact_every`` batches so reads stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillroll.functions import metrics as M
from tillroll.operators.enrich import unique_customers, with_line_metrics
from tillroll.plans.quality import parse_order_feed, read_if_present
from tillroll.sources.schemas import ORDER_FEED, ORDERS
from tillroll.streaming.sinks import read_batches, read_latest, write_batch


def order_stream(spark: SparkSession, landing: str, files_per_batch: int = 10) -> DataFrame:
    """Order lines from Parquet files arriving under ``landing``, read with the declared schema."""
    return (
        spark.readStream.schema(ORDERS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 10) -> DataFrame:
    """Raw order-file lines (all text) arriving under ``landing``."""
    return (
        spark.readStream.schema(ORDER_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _start(stream, checkpoint: str, trigger_once: bool, interval: str, name: str | None) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime=interval)
    return writer.start()


# --- monthly KPI mart ------------------------------------------------------

MONTHLY_STATE = StructType(
    [
        StructField("month", StringType()),
        StructField("orders", LongType()),
        StructField("revenue_inr", DecimalType(24, 2)),
        StructField("gross_profit_inr", DecimalType(24, 2)),
        StructField("late_lines", LongType()),
    ]
)


def _known_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Stream-static star join: drop lines of unknown customers or products, add line metrics."""
    cust = unique_customers(customers, "customer_id", "country")
    prod = products.select("product_id", "unit_cost_inr", "list_price_inr")
    return with_line_metrics(lines.join(prod, "product_id").join(cust, "customer_id"))


def start_monthly_kpis(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    products: DataFrame,
    mart: str,
    checkpoint: str,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Keep per-month running totals in streaming state and restate touched months in ``mart``.

    No line is ever dropped for arriving late: the aggregation has no
    watermark, and its state holds one row per order month.
    """
    lines = _known_lines(order_stream(spark, landing, files_per_batch), customers, products)
    totals = lines.groupBy(M.month_label().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        M.sum_money("revenue_inr").alias("revenue_inr"),
        M.sum_money("gross_profit_inr").alias("gross_profit_inr"),
        F.count_if("is_late").alias("late_lines"),
    )
    sink = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, bid, mart, MONTHLY_STATE, ["month"], compact_every)
    )
    return _start(sink, checkpoint, trigger_once, interval, None)


def _monthly_report(state: DataFrame) -> DataFrame:
    return state.select(
        "month",
        "orders",
        "revenue_inr",
        "gross_profit_inr",
        F.coalesce(M.pct("gross_profit_inr", "revenue_inr"), F.lit(0).cast(M.RATE)).alias("gross_margin_pct"),
        M.pct("late_lines", "orders").alias("sla_breach_rate_pct"),
    ).orderBy("month")


def read_monthly_kpis(spark: SparkSession, mart: str) -> DataFrame:
    """The current monthly KPI mart maintained by :func:`start_monthly_kpis`."""
    return _monthly_report(read_latest(spark, mart, MONTHLY_STATE, ["month"]))


# --- churn state -------------------------------------------------------------

CHURN_STATE = StructType([StructField("customer_id", StringType()), StructField("last_order_date", DateType())])


def start_churn_state(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Maintain every customer's latest order date (unknown customers too, for the anchor)."""
    last = order_stream(spark, landing, files_per_batch).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    sink = last.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, bid, state, CHURN_STATE, ["customer_id"], compact_every)
    )
    return _start(sink, checkpoint, trigger_once, interval, None)


def read_churn_state(spark: SparkSession, state: str, customers: DataFrame, days: int = 90) -> DataFrame:
    """Churn labels from the maintained state: anchor is the latest order date seen over all lines."""
    last = read_latest(spark, state, CHURN_STATE, ["customer_id"])
    anchor = last.select(F.max("last_order_date")).scalar()
    side = unique_customers(customers).select("customer_id", "country", "segment")
    inactive = F.date_diff(anchor, F.col("last_order_date")).cast("int")
    return (
        last.join(side, "customer_id")
        .select(
            "customer_id",
            "country",
            "segment",
            "last_order_date",
            inactive.alias("inactive_days"),
            F.when(inactive >= days, "High").otherwise("Low").alias("churn_risk"),
        )
        .orderBy("customer_id")
    )


# --- daily SLA monitor -------------------------------------------------------

SLA_STATE = StructType(
    [
        StructField("promised_delivery_date", DateType()),
        StructField("country", StringType()),
        StructField("due_lines", LongType()),
        StructField("late_lines", LongType()),
        StructField("undelivered_lines", LongType()),
    ]
)


def start_daily_sla_monitor(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    monitor: str,
    checkpoint: str,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Count due, late and undelivered lines per promised day and customer country as lines land."""
    cust = unique_customers(customers, "customer_id", "country")
    lines = order_stream(spark, landing, files_per_batch).join(cust, "customer_id")
    counts = lines.groupBy("promised_delivery_date", "country").agg(
        F.count(F.lit(1)).alias("due_lines"),
        F.count_if(M.is_late()).alias("late_lines"),
        F.count_if(F.col("actual_delivery_date").isNull()).alias("undelivered_lines"),
    )
    sink = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, bid, monitor, SLA_STATE, ["promised_delivery_date", "country"], compact_every)
    )
    return _start(sink, checkpoint, trigger_once, interval, None)


def read_daily_sla(spark: SparkSession, monitor: str) -> DataFrame:
    """The current daily SLA table with breach percentages."""
    state = read_latest(spark, monitor, SLA_STATE, ["promised_delivery_date", "country"])
    return state.select(
        "promised_delivery_date",
        "country",
        "due_lines",
        "late_lines",
        "undelivered_lines",
        M.pct("late_lines", "due_lines").alias("breach_pct"),
    ).orderBy("promised_delivery_date", "country")


# --- late arrival monitor ----------------------------------------------------

ARRIVAL_STATE = StructType(
    [
        StructField("load_date", DateType()),
        StructField("rows", LongType()),
        StructField("late_rows", LongType()),
        StructField("max_delay_days", IntegerType()),
        StructField("restated_months", LongType()),
    ]
)


def start_late_arrival_monitor(
    spark: SparkSession,
    landing: str,
    monitor: str,
    checkpoint: str,
    late_after_days: int = 7,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Per UTC landing day: lines landed, lines landed more than ``late_after_days`` after their order.

    The set of restated months per day is bounded by the months in the data.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lines = (
        order_stream(spark, landing, files_per_batch)
        .withColumn("load_date", utc_day)
        .withColumn("_delay", F.date_diff("load_date", "order_date"))
    )
    late = F.col("_delay") > late_after_days
    per_day = lines.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
        F.size(F.collect_set(F.when(late, M.month_label()))).cast("long").alias("restated_months"),
    )
    sink = per_day.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, bid, monitor, ARRIVAL_STATE, ["load_date"], compact_every)
    )
    return _start(sink, checkpoint, trigger_once, interval, None)


def read_late_arrivals(spark: SparkSession, monitor: str) -> DataFrame:
    """The current per-landing-day arrival table."""
    return read_latest(spark, monitor, ARRIVAL_STATE, ["load_date"]).orderBy("load_date")


# --- order file ingestion ----------------------------------------------------

INGESTED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_number", IntegerType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("discount_pct", IntegerType()),
        StructField("unit_price_inr", DecimalType(12, 2)),
        StructField("delivery_cost_inr", DecimalType(12, 2)),
        StructField("promised_delivery_date", DateType()),
        StructField("actual_delivery_date", DateType()),
        StructField("payment_method", StringType()),
        StructField("reject_reason", StringType()),
    ]
)


FILE_MONTH = r"(\d{4}-\d{2})-\d{2}"


def _file_month() -> F.Column:
    """The month of the day named in a raw file's path, ``undated`` when the path names none."""
    month = F.regexp_extract("source_file", FILE_MONTH, 1)
    return F.when(month != "", month).otherwise("undated")


def _stored_feed_schema() -> StructType:
    return StructType([*INGESTED.fields, StructField("batch", LongType()), StructField("file_month", StringType())])


def start_order_ingest(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    products: DataFrame,
    out: str,
    checkpoint: str,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
) -> StreamingQuery:
    """Parse arriving order files into ``out/orders`` (accepted) and ``out/quarantine`` (rejected).

    A file line already stored by an earlier batch or run is skipped. Stored
    lines are partitioned by batch and by the month named in the file path, so
    each batch looks up only the months its files name instead of keeping every
    seen line in streaming state. Lines of a month are brought together before
    they are written, so the number of files follows the data, not the tasks.
    """
    lines = feed_stream(spark, landing, files_per_batch)
    keys = ["source_file", "line_number"]

    def stored_keys(months: list[str], batch_id: int) -> DataFrame | None:
        frames = []
        for part in ("orders", "quarantine"):
            rows = read_if_present(spark, f"{out}/{part}", _stored_feed_schema())
            if rows is not None:
                frames.append(rows.filter((F.col("batch") < batch_id) & F.col("file_month").isin(months)).select(*keys))
        if not frames:
            return None
        found = frames[0]
        for f in frames[1:]:
            found = found.unionByName(f)
        return found

    def land(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(_file_month()).distinct().collect()]
        fresh, seen = batch, stored_keys(months, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, keys, "left_anti")
        parsed = parse_order_feed(fresh, customers, products).withColumn("file_month", _file_month())
        parsed = parsed.hint("rebalance", "file_month").persist()
        for part, cond in (("orders", F.col("reject_reason").isNull()), ("quarantine", F.col("reject_reason").isNotNull())):
            parsed.filter(cond).write.mode("overwrite").partitionBy("file_month").parquet(f"{out}/{part}/batch={batch_id}")
        parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(land), checkpoint, trigger_once, interval, None)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Every ingested line, accepted and quarantined, with its reject reason."""
    parts = [spark.read.schema(_stored_feed_schema()).parquet(f"{out}/{p}") for p in ("orders", "quarantine")]
    return parts[0].unionByName(parts[1]).drop("batch", "file_month")


# --- incremental mart refresh ------------------------------------------------

PROGRESS = StructType(
    [StructField("lines", LongType()), StructField("max_loaded_at", ORDERS["loaded_at"].dataType)]
)


def touched_lines(spark: SparkSession, lines_root: str, batch_id: int) -> DataFrame:
    """All lines stored up to ``batch_id`` for the order months that this batch added lines to."""
    stored_schema = StructType([*ORDERS.fields, StructField("batch", LongType()), StructField("month", StringType())])
    stored = spark.read.schema(stored_schema).parquet(lines_root)
    touched = [r[0] for r in stored.filter(F.col("batch") == batch_id).select("month").distinct().collect()]
    return stored.filter((F.col("batch") <= batch_id) & F.col("month").isin(touched)).drop("batch", "month")


def start_incremental_refresh(
    spark: SparkSession,
    landing: str,
    customers: DataFrame,
    products: DataFrame,
    store: str,
    checkpoint: str,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Land each batch of lines by order month, then recompute and merge only the months it touched.

    Lines are stored under ``store/lines`` partitioned by batch and order
    month; a touched month is recomputed from all its stored lines. The list of
    touched months, bounded by the calendar, is collected so that the scan
    prunes to their partitions. Progress (lines and latest
    ``loaded_at`` per batch) is recorded under ``store/progress``.
    """
    stream = order_stream(spark, landing, files_per_batch)
    lines_root = f"{store}/lines"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("month", M.month_label())
        landed.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{lines_root}/batch={batch_id}")
        facts = _known_lines(touched_lines(spark, lines_root, batch_id), customers, products)
        restated = facts.groupBy(M.month_label().alias("month")).agg(
            F.count(F.lit(1)).alias("orders"),
            M.sum_money("revenue_inr").alias("revenue_inr"),
            M.sum_money("gross_profit_inr").alias("gross_profit_inr"),
            F.count_if("is_late").alias("late_lines"),
        )
        write_batch(restated, batch_id, f"{store}/mart", MONTHLY_STATE, ["month"], compact_every)
        progress = batch.agg(F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("max_loaded_at"))
        write_batch(progress, batch_id, f"{store}/progress")

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, trigger_once, interval, None)


def read_incremental_mart(spark: SparkSession, store: str) -> DataFrame:
    """The monthly KPI mart kept by :func:`start_incremental_refresh`."""
    return _monthly_report(read_latest(spark, f"{store}/mart", MONTHLY_STATE, ["month"]))


def read_progress(spark: SparkSession, store: str) -> DataFrame:
    """Lines and latest ``loaded_at`` of every completed refresh batch."""
    return read_batches(spark, f"{store}/progress", PROGRESS).orderBy("batch")




# --- churn alerts --------------------------------------------------------------

GAP_KEYS = ["customer_id", "last_order_date"]
GAPS = StructType(
    [StructField("customer_id", StringType()), StructField("last_order_date", DateType()), StructField("next_order_date", DateType())]
)
ALERTS = StructType([*GAPS.fields, StructField("active", BooleanType())])
CLOCK = StructType([StructField("latest", DateType())])


def start_churn_alerts(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    days: int = 90,
    trigger_once: bool = False,
    interval: str = "1 minute",
    files_per_batch: int = 10,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Raise an alert when a buyer has gone ``days`` without an order, and note when they come back.

    Streaming state holds the days on which each buyer ordered. The latest order
    date seen is the clock. Every batch restates the gaps between orders of the
    buyers it touched, under ``store/gaps``, then looks at two kinds of gaps:
    those that became due as the clock moved on, whether or not their buyer was
    heard of, and older ones of touched buyers, whose alert a late line may
    withdraw. The outcome goes to ``store/alerts``, one row per alert and batch
    that changed it. A batch that is run again after a stop replaces its rows.
    """
    ordered = order_stream(spark, landing, files_per_batch).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("order_date")).alias("days")
    )

    def watch(batch: DataFrame, batch_id: int) -> None:
        gap = F.explode(F.arrays_zip(F.col("days").alias("last_order_date"), F.slice("days", 2, F.size("days")).alias("next_order_date")))
        touched = batch.select("customer_id", gap.alias("gap")).select("customer_id", "gap.last_order_date", "gap.next_order_date")
        write_batch(touched, batch_id, f"{store}/gaps", GAPS, GAP_KEYS, compact_every)
        touched = read_batches(spark, f"{store}/gaps", GAPS).where(F.col("batch") == batch_id).drop("batch")

        clock = read_if_present(spark, f"{store}/clock", StructType([*CLOCK.fields, StructField("batch", LongType())]))
        before = None if clock is None else clock.where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        now = max(filter(None, [before, touched.agg(F.max("last_order_date")).first()[0]]), default=None)
        was_due, is_due = (F.col("last_order_date") <= F.date_sub(F.lit(date).cast("date"), days) for date in (before, now))
        was_due = F.coalesce(was_due, F.lit(False))

        due = read_latest(spark, f"{store}/gaps", GAPS, GAP_KEYS, upto=batch_id).where(is_due & ~was_due)
        away = F.col("next_order_date").isNull() | (F.date_diff("next_order_date", "last_order_date") > days)
        changed = due.where(away).unionByName(touched.where(was_due)).withColumn("active", away)
        write_batch(changed, batch_id, f"{store}/alerts", ALERTS, GAP_KEYS, compact_every)
        write_batch(spark.createDataFrame([(now,)], CLOCK), batch_id, f"{store}/clock")

    return _start(ordered.writeStream.outputMode("update").foreachBatch(watch), checkpoint, trigger_once, interval, None)


def read_churn_alerts(spark: SparkSession, store: str, customers: DataFrame, days: int = 90) -> DataFrame:
    """The alerts that stand, each with the day the buyer came back, if they did."""
    standing = read_latest(spark, f"{store}/alerts", ALERTS, GAP_KEYS).where("active")
    side = unique_customers(customers, "customer_id", "country", "segment")
    return standing.join(side, "customer_id").select(
        "customer_id",
        "country",
        "segment",
        "last_order_date",
        F.date_add("last_order_date", days).alias("alert_date"),
        F.col("next_order_date").alias("returned_on"),
    ).orderBy("customer_id", "last_order_date")
