"""Order log: hourly load by order time, quantiles, per-user hourly totals and JSON publishing."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import json as J
from landfall.functions.time import epoch_micros_of_wall_time, parse_wall_time_millis, wall_time_from_micros
from landfall.operators.delivery import first_deliveries
from landfall.operators.ordering import with_earlier_max
from landfall.session import prepare, scratch_path, unique_name
from landfall.sinks.quarantine import Quarantine
from landfall.sinks.topics import fixed_partition, position_key, read_topic_folder, to_json_keep_nulls, write_topic_folder
from landfall.sinks.warehouse import create_table
from landfall.sources.tables import distinct_records, read_message_stream, read_messages
from landfall.streaming.commit import PARTITION_TIME, CommitPolicy, PartitionCommitter, hour_start_ms

ORDER_COLUMNS = "user_id STRING, order_amount DOUBLE, dt STRING, hr STRING"
WATERMARK_DELAY_MS = 5000
HOUR_US = 3600 * 1_000_000
ARRIVAL_ORDER = ["record_ts", "partition_id", "record_offset"]
TOPIC_PARTITIONS = 4


def parse_orders(msgs: DataFrame) -> DataFrame:
    """Order rows with a valid ``yyyy-MM-dd HH:mm:ss.SSS`` log time, plus a reject reason for the rest."""
    keep = [c for c in msgs.columns if c != "record_value"]
    parsed = J.with_parsed_object(msgs, "record_value")
    log_text = J.field_text(F.col("obj"), "log_ts")
    log_ts = F.when(J.is_json_string(F.col("obj"), "log_ts"), parse_wall_time_millis(log_text))
    return parsed.select(
        *keep,
        J.field_text(F.col("obj"), "user_id").alias("user_id"),
        J.field_number(F.col("obj"), "order_amount").alias("order_amount"),
        J.field_number(F.col("obj"), "order_total_amount").alias("order_total_amount"),
        log_ts.alias("log_ts"),
        F.substring(log_text, 1, 10).alias("dt"),
        F.substring(log_text, 12, 2).alias("hr"),
        F.when(F.col("obj").isNull(), F.lit("not_json_object")).when(log_ts.isNull(), F.lit("bad_log_ts")).alias("reject_reason"),
    )


def accepted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order records that parse, with their source position and arrival time."""
    prepare(spark)
    msgs = read_messages(spark, root, "order_msgs", ("partition_id", "record_offset", "record_value", "record_ts"))
    return parse_orders(distinct_records(msgs)).where(F.col("reject_reason").isNull()).drop("reject_reason")


def start_order_load(messages: DataFrame, table: str, location: str, checkpoint: str, quarantine: Quarantine,
                     trigger: dict | None = None) -> tuple[StreamingQuery, PartitionCommitter]:
    """Load a stream of order messages, stored or live, into an hourly table by order time. An hour is
    published one minute after the watermark (greatest log time minus 5 s) passes its start. Rejected
    records go to the quarantine; the landed and rejected ones of each batch appear in the query's
    progress as the metrics ``orders``."""
    spark = prepare(messages.sparkSession)
    create_table(spark, table, ORDER_COLUMNS, partitions=("dt", "hr"), location=location)
    committer = PartitionCommitter(
        spark, table, ["dt", "hr"],
        CommitPolicy(PARTITION_TIME, delay_ms=60_000, watermark_delay_ms=WATERMARK_DELAY_MS,
                     partition_start=functools.partial(hour_start_ms, zone_offset_hours=0)),
        event_time_col="log_ts", columns=["user_id", "order_amount"],
    )
    unique = first_deliveries(messages.select("partition_id", "record_offset", "record_value"))
    parsed = parse_orders(unique.withColumn("content", F.col("record_value"))).observe(
        "orders", F.count_if(F.isnull("reject_reason")).alias("landed"), F.count("reject_reason").alias("rejected"))

    def load(batch: DataFrame, batch_id: int) -> None:
        source = position_key(F.col("partition_id"), F.col("record_offset"))
        with quarantine.landed(batch, "load_order_log_hourly", source, F.col("content"), batch_id=batch_id) as rows:
            committer.write_batch(rows, batch_id)

    return (parsed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start()), committer


def load_order_log(spark: SparkSession, root: str, table: str, location: str, checkpoint: str,
                   quarantine: Quarantine) -> PartitionCommitter:
    """Load the whole stored order topic into an hourly table and publish every hour."""
    query, committer = start_order_load(read_message_stream(spark, root, "order_msgs"), table, location, checkpoint, quarantine)
    query.awaitTermination()
    committer.flush()
    return committer


def load_order_log_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The hourly order table after loading the whole topic, read back."""
    table = unique_name("order_log")
    load_order_log(spark, root, table, scratch_path(spark, table), scratch_path(spark, f"{table}_checkpoint"),
                   Quarantine(spark, scratch_path(spark, "order_rejects")))
    return spark.table(table)


def order_hour(log_ts: Column) -> Column:
    """Start of the hour of a zone-less order time, whatever the session's zone."""
    return wall_time_from_micros(F.floor(epoch_micros_of_wall_time(log_ts) / HOUR_US) * HOUR_US)


def order_amount_quantiles_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Orders and approximate median and 90th percentile of the amount per order hour."""
    rows = accepted_orders(spark, root).where(F.col("order_amount").isNotNull())
    q = F.percentile_approx("order_amount", [0.5, 0.9], 10000)
    out = rows.groupBy(order_hour(F.col("log_ts")).alias("hour")).agg(F.count("*").alias("orders"), q.alias("q"))
    return out.select("hour", "orders",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def order_rows_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish accepted order rows as JSON objects keeping nulls, each writer task to one partition."""
    rows = accepted_orders(spark, root)
    frame = rows.select(
        position_key(F.col("partition_id"), F.col("record_offset")).alias("key"),
        to_json_keep_nulls(F.col("user_id"), F.col("order_amount"), F.col("dt"), F.col("hr")).alias("value"),
        fixed_partition(TOPIC_PARTITIONS).alias("partition"),
        "partition_id", "record_offset",
    )
    target = scratch_path(spark, "order_rows_as_json")
    write_topic_folder(frame, target)
    return read_topic_folder(spark, target).select("partition_id", "record_offset", F.col("value").alias("payload"))


def order_totals_per_user_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per user and one-hour event-time window: orders, amount and total amount, dropping
    rows that arrive after the watermark (greatest earlier log time minus 5 s) closed their window."""
    rows = accepted_orders(spark, root).withColumn("_us", epoch_micros_of_wall_time(F.col("log_ts")))
    marked = with_earlier_max(rows, "_us", ARRIVAL_ORDER, "_max_earlier")
    start = F.floor(F.col("_us") / HOUR_US) * HOUR_US
    kept = marked.where(F.col("_max_earlier").isNull() | (start + HOUR_US > F.col("_max_earlier") - WATERMARK_DELAY_MS * 1000))
    return kept.groupBy(wall_time_from_micros(start).alias("window_start"), "user_id").agg(
        F.count("*").alias("orders"), F.sum("order_amount").alias("amount"), F.sum("order_total_amount").alias("total_amount")
    )
