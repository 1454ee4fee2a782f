"""Keyed event windows: sliding and tumbling counts with allowed lateness, late side output,
and the streaming form that emits window updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import json as J
from landfall.operators.lateness import still_open, too_late_for_all, window_starts
from landfall.operators.ordering import with_earlier_max
from landfall.operators.panes import Mergeable, distinct, greatest, least, number, sliding_aggregates, total
from landfall.session import prepare, scratch_path
from landfall.sinks import fs
from landfall.sources.tables import distinct_records, read_message_stream, read_messages

SIZE_MS, SLIDE_MS, LATENESS_MS = 30_000, 10_000, 2_000
ARRIVAL_ORDER = ["record_ts", "partition_id", "record_offset"]
RECORD_OUTCOME = "partition_id int, record_offset bigint, id string, ts bigint, windows array<bigint>, late boolean"
NO_EARLIER_TS = -(1 << 63)


def parse_keyed(msgs: DataFrame) -> DataFrame:
    """Keyed events with a string ``id`` and an integer epoch-ms ``ts``; others are dropped."""
    keep = [c for c in msgs.columns if c != "record_value"]
    parsed = J.with_parsed_object(msgs, "record_value").where(F.col("obj").isNotNull())
    ok = J.is_json_string(F.col("obj"), "id") & J.is_json_integer(F.col("obj"), "ts")
    return parsed.where(ok).select(*keep, J.field_text(F.col("obj"), "id").alias("id"),
                                   J.field_integer(F.col("obj"), "ts").alias("ts")).where(F.col("ts").isNotNull())


def keyed_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keyed events with the greatest ts of all earlier arrivals."""
    prepare(spark)
    msgs = read_messages(spark, root, "keyed_msgs", ("partition_id", "record_offset", "record_value", "record_ts"))
    events = parse_keyed(distinct_records(msgs))
    return with_earlier_max(events, "ts", ARRIVAL_ORDER, "max_earlier_ts")


def counted_windows(events: DataFrame, size_ms: int, slide_ms: int, lateness_ms: int) -> DataFrame:
    """Counts per window and id of the records each window still accepted."""
    return aggregated_windows(events, size_ms, slide_ms, lateness_ms, {"count": number()})


def aggregated_windows(events: DataFrame, size_ms: int, slide_ms: int, lateness_ms: int, aggs: Mapping[str, Mergeable]) -> DataFrame:
    """Aggregates per window and id over the records each window still accepted."""
    out = sliding_aggregates(events, "ts", ["id"], size_ms, slide_ms, aggs,
                             lambda start: still_open(start, size_ms, lateness_ms, F.col("max_earlier_ts")))
    return out.select(
        F.timestamp_millis(F.col("window_start_ms")).alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"), "id", *aggs,
    )


def sliding_keyed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts in 30 s windows sliding by 10 s, zero-delay watermark, 2 s allowed lateness."""
    return counted_windows(keyed_events(spark, root), SIZE_MS, SLIDE_MS, LATENESS_MS)


def sliding_keyed_stats(spark: SparkSession, root: str) -> DataFrame:
    """How late the records of each id arrive, in milliseconds, over the windows of the sliding counts."""
    delay = F.unix_millis("record_ts") - F.col("ts")
    return aggregated_windows(keyed_events(spark, root), SIZE_MS, SLIDE_MS, LATENESS_MS, {
        "count": number(), "total_delay": total(delay), "min_delay": least(delay), "max_delay": greatest(delay),
        "distinct_times": distinct(F.col("ts")),
    })


def keyed_tumbling_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts in 30 s tumbling windows, zero-delay watermark, 2 s allowed lateness."""
    return counted_windows(keyed_events(spark, root), SIZE_MS, SIZE_MS, LATENESS_MS).drop("window_end")


def late_keyed_records(spark: SparkSession, root: str) -> DataFrame:
    """Side output: records too late for every one of their sliding windows."""
    events = keyed_events(spark, root)
    late = events.where(too_late_for_all(F.col("ts"), SIZE_MS, SLIDE_MS, LATENESS_MS, F.col("max_earlier_ts")))
    return late.select("partition_id", "record_offset", "id", "ts", "max_earlier_ts")


def start_unique_keyed_events(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """First stage: drop redelivered copies (by source position) and keep the parsed events in a Parquet folder, written exactly once."""
    events = parse_keyed(distinct_records(stream)).select("partition_id", "record_offset", "record_ts", "id", "ts")
    return (events.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def start_keyed_window_updates(events: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None):
    """Second stage: sliding counts in update mode; each micro-batch emits the windows it changed.

    The watermark delay equals the allowed lateness, so a window keeps
    accepting records until the greatest event time passes its end plus 2 s.
    Each batch writes its updates to its own ``batch_id`` folder, which a replay replaces.
    """
    timed = events.withColumn("event_time", F.timestamp_millis(F.col("ts")))
    counts = (timed.withWatermark("event_time", f"{LATENESS_MS // 1000} seconds")
              .groupBy(F.window("event_time", f"{SIZE_MS // 1000} seconds", f"{SLIDE_MS // 1000} seconds"), "id")
              .count())

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "id", "count")
        out.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def keyed_window_update_stream(spark: SparkSession, root: str) -> DataFrame:
    """Window count updates emitted while replaying the keyed topic as a stream."""
    prepare(spark)
    events_path = scratch_path(spark, "keyed_events")
    sink = scratch_path(spark, "keyed_window_updates")
    stream = read_message_stream(spark, root, "keyed_msgs").select("partition_id", "record_offset", "record_value", "record_ts")
    start_unique_keyed_events(stream, events_path, scratch_path(spark, "keyed_events_checkpoint")).awaitTermination()
    events = spark.readStream.schema(spark.read.parquet(events_path).schema).parquet(events_path)
    start_keyed_window_updates(events, sink, scratch_path(spark, "keyed_window_updates_checkpoint")).awaitTermination()
    return spark.read.parquet(sink)


def start_counted_or_late(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Sliding counts of a stream of keyed messages, with the records too late for every window as a side output.

    Each micro-batch writes ``records`` below ``output`` (partitioned by ``late``, so
    ``late=true`` is the side output) and its share of the ``window_counts``; a
    window's count is the sum over batches. The greatest event time is carried from
    batch to batch, so the source must deliver in arrival order. A replayed batch
    replaces its own files.
    """
    spark = prepare(messages.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        carried = int(fs.read_replaced(spark, f"{output}/greatest_ts/batch-{batch_id - 1}")) if batch_id else NO_EARLIER_TS
        typed = f"{output}/events/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(typed)
        events = spark.read.schema(batch.schema).parquet(typed)
        marked = with_earlier_max(events, "ts", ARRIVAL_ORDER, "_max", stored=True).withColumn("_max", F.greatest("_max", F.lit(carried)))
        earlier = F.when(F.col("_max") > NO_EARLIER_TS, F.col("_max"))
        counted = F.filter(window_starts(F.col("ts"), SIZE_MS, SLIDE_MS), lambda s: still_open(s, SIZE_MS, LATENESS_MS, earlier))
        records = f"{output}/records/batch_id={batch_id}"
        (marked.withColumn("windows", counted).withColumn("late", F.size("windows") == 0)
         .select("partition_id", "record_offset", "id", "ts", "windows", "late")
         .write.mode("overwrite").partitionBy("late").parquet(records))
        written = spark.read.schema(RECORD_OUTCOME).parquet(records)
        (written.select("id", F.explode("windows").alias("window_start_ms")).groupBy("window_start_ms", "id").count()
         .write.mode("overwrite").parquet(f"{output}/window_counts/batch_id={batch_id}"))
        greatest = events.agg(F.max("ts")).first()[0]
        fs.replace_text(spark, f"{output}/greatest_ts/batch-{batch_id}", str(max(carried, NO_EARLIER_TS if greatest is None else greatest)))

    unique = distinct_records(messages.select("partition_id", "record_offset", "record_value", "record_ts"))
    return (parse_keyed(unique).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def keyed_stream_counted_or_late(spark: SparkSession, root: str) -> DataFrame:
    """For each keyed event of the replayed topic, in how many sliding windows it was counted, or that it was late."""
    output = scratch_path(spark, "counted_or_late")
    start_counted_or_late(read_message_stream(spark, root, "keyed_msgs"), output,
                          scratch_path(spark, "counted_or_late_checkpoint")).awaitTermination()
    records = spark.read.schema(RECORD_OUTCOME).parquet(f"{output}/records")
    return records.select("partition_id", "record_offset", "id", "ts", F.size("windows").alias("counted_windows"), "late")
