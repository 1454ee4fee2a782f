"""Delimited reading topics: sensor, vehicle, scenario, named-id and city-product lines."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.text import plain_decimal
from landfall.functions.time import CHINA_ZONE, local_day, local_text_of, processing_time
from landfall.operators.delivery import first_deliveries
from landfall.operators.delimited import (
    SCENARIO_FIELDS, named_id, scenario_event, sensor_reading, vehicle_reading,
)
from landfall.operators.ordering import with_earlier_max
from landfall.session import scratch_path, unique_name
from landfall.sinks.files import overwrite_single_text_file, read_lines_exact, write_named_parts
from landfall.sinks.quarantine import Quarantine
from landfall.sinks.topics import position_key
from landfall.sinks.warehouse import as_view, create_table, insert_by_position, insert_into_partition
from landfall.sources.tables import distinct_records, read_message_stream, read_table
from landfall.streaming.commit import PROCESS_TIME, CommitPolicy, PartitionCommitter
from landfall.streaming.tables import read_current_result, start_current_result

LINE_KEY = ("topic", "partition_id", "record_offset")
SENSOR_COLUMNS = "id STRING, ts BIGINT, vc INT"
VEHICLE_FILE_PREFIX, VEHICLE_FILE_SUFFIX = "data", ".txt"
VEHICLE_RECORDS_PER_FILE = 100_000
CITY_FILE_PREFIX, CITY_FILE_SUFFIX = "city-product", ".csv"


def topic_lines(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Distinct lines of one reading topic (a redelivered copy counts once)."""
    lines = read_table(spark, root, "reading_lines").where(F.col("topic") == topic)
    return distinct_records(lines, LINE_KEY)


def parsed_sensor_txt(spark: SparkSession, root: str) -> DataFrame:
    lines = topic_lines(spark, root, "water_sensor_txt")
    return lines.select("partition_id", "record_offset", "record_ts", *sensor_reading(F.col("line"), " "))


def load_sensor_rows(spark: SparkSession, root: str, table: str, location: str) -> dict[str, int]:
    """Append accepted space-separated sensor rows by position into ``table``; returns counts."""
    create_table(spark, table, SENSOR_COLUMNS, location=location)
    observed = Observation("sensor_load")
    parsed = parsed_sensor_txt(spark, root).observe(
        observed, F.count(F.col("reject_reason")).alias("rejected"), F.count(F.lit(1)).alias("lines")
    )
    insert_by_position(parsed.where(F.col("reject_reason").isNull()).select("id", "ts", "vc"), table)
    return dict(observed.get)


def load_sensor_table(spark: SparkSession, root: str) -> DataFrame:
    """Load space-separated sensor readings into an unpartitioned table, read back."""
    table = unique_name("sensor_readings")
    load_sensor_rows(spark, root, table, scratch_path(spark, table))
    return spark.table(table)


def export_sensor_readings_single_file(spark: SparkSession, root: str) -> DataFrame:
    """Export the sensor table as ``id:::ts:::vc`` lines into exactly one file, replacing the target."""
    table = unique_name("sensor_readings")
    load_sensor_rows(spark, root, table, scratch_path(spark, table))
    target = scratch_path(spark, "sensor_export")
    rows = spark.table(table)
    lines = rows.select(F.concat_ws(":::", F.col("id"), F.col("ts").cast("string"), F.col("vc").cast("string")).alias("line"))
    overwrite_single_text_file(lines, target)
    return spark.read.option("lineSep", "\n").text(target).select(F.col("value").alias("line"))


def accepted_sensor_csv(spark: SparkSession, root: str, zone: str = CHINA_ZONE, lines: DataFrame | None = None) -> DataFrame:
    """Accepted comma-separated sensor rows with their processing day."""
    lines = topic_lines(spark, root, "water_sensor_csv") if lines is None else lines
    parsed = lines.select("record_ts", *sensor_reading(F.col("line"), ","))
    return parsed.where(F.col("reject_reason").isNull()).select(
        "id", "ts", "vc", local_text_of(F.col("record_ts"), zone, "yyyy-MM-dd").alias("dt"), "record_ts"
    )


def load_sensor_daily_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Stream comma-separated sensor rows into a daily table published 5 s after first write."""
    table = unique_name("sensor_daily")
    create_table(spark, table, f"{SENSOR_COLUMNS}, dt STRING", partitions=("dt",), location=scratch_path(spark, table))
    committer = PartitionCommitter(spark, table, ["dt"], CommitPolicy(PROCESS_TIME, delay_ms=5000))
    stream = read_message_stream(spark, root, "reading_lines")
    lines = first_deliveries(stream.where(F.col("topic") == "water_sensor_csv"), LINE_KEY)
    rows = accepted_sensor_csv(spark, root, lines=lines).select("id", "ts", "vc", "dt")
    query = (rows.writeStream.foreachBatch(committer.write_batch)
             .option("checkpointLocation", scratch_path(spark, f"{table}_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    committer.flush()
    return spark.table(table)


def sensor_partition_commit_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """For each daily sensor partition: first write, due time under 5 s process-time commit, rows."""
    rows = accepted_sensor_csv(spark, root)
    per_day = rows.groupBy("dt").agg(F.min("record_ts").alias("first_written"), F.count("*").alias("row_count"))
    return per_day.select("dt", "first_written", (F.col("first_written") + F.expr("INTERVAL 5 SECONDS")).alias("due_at"), "row_count")


def accepted_lines(quarantine: Quarantine, job: str, parsed: DataFrame, batch_id: int = 0) -> AbstractContextManager[DataFrame]:
    """Rows of parsed lines for a ``with`` block; rejected lines go to the quarantine.

    ``parsed`` has the position and the ``line`` of each row beside its fields.
    """
    source = position_key(F.col("partition_id"), F.col("record_offset"))
    return quarantine.landed(parsed, job, source, F.col("line"), batch_id=batch_id)


def load_scenario_events(spark: SparkSession, root: str, table: str, location: str, quarantine: Quarantine) -> None:
    """Load 17-field scenario events into an external table at ``location``."""
    columns = ", ".join(f"`{n}` STRING" for n in SCENARIO_FIELDS)
    create_table(spark, table, columns, location=location, comment="Scenario events, 17 text fields")
    parsed = topic_lines(spark, root, "scenario_txt").select("partition_id", "record_offset", "line", *scenario_event(F.col("line")))
    with accepted_lines(quarantine, "load_scenario_events_table", parsed) as rows:
        insert_by_position(rows.select(*SCENARIO_FIELDS), table)


def load_scenario_events_table(spark: SparkSession, root: str) -> DataFrame:
    """Load 17-field scenario events into an external table with a comment, read back."""
    table = unique_name("scenario_events")
    load_scenario_events(spark, root, table, scratch_path(spark, table), Quarantine(spark, scratch_path(spark, "scenario_rejects")))
    return spark.table(table)


def load_named_ids(spark: SparkSession, root: str, path: str, quarantine: Quarantine) -> None:
    """Write comma-separated id and name lines as typed rows to ``path``, honouring CSV quoting."""
    parsed = topic_lines(spark, root, "named_ids_csv").select("partition_id", "record_offset", "line", *named_id(F.col("line")))
    with accepted_lines(quarantine, "named_ids_csv_table", parsed) as rows:
        rows.drop("line", "reject_reason").write.parquet(path)


def named_ids_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated id and name lines as typed rows, honouring CSV quoting."""
    path = scratch_path(spark, "named_ids")
    load_named_ids(spark, root, path, Quarantine(spark, scratch_path(spark, "named_id_rejects")))
    return spark.read.parquet(path)


def named_ids_fixed_partition(spark: SparkSession, root: str, dt: str = "2025-03-10", hr: str = "00") -> DataFrame:
    """Insert parsed id and name rows into one constant partition of an hourly table, read back."""
    table = unique_name("named_ids")
    create_table(spark, table, "id BIGINT, name STRING, dt STRING, hr STRING", partitions=("dt", "hr"),
                 location=scratch_path(spark, table))
    insert_into_partition(spark, named_ids_csv_table(spark, root).select("id", "name"), table, {"dt": dt, "hr": hr})
    return spark.table(table)


def parsed_vehicles(spark: SparkSession, root: str) -> DataFrame:
    lines = topic_lines(spark, root, "vehicle_txt")
    return lines.select("partition_id", "record_offset", "record_ts", "line", *vehicle_reading(F.col("line")))


def vehicle_lines(readings: DataFrame, zone: str = CHINA_ZONE) -> DataFrame:
    """Accepted readings as ``car,speed,ts`` lines by processing day (yyyyMMdd)."""
    ok = readings.where(F.col("reject_reason").isNull())
    return ok.select(
        local_text_of(F.col("record_ts"), zone, "yyyyMMdd").alias("dt"),
        F.concat_ws(",", F.col("car_no"), plain_decimal(F.col("speed")), F.col("ts").cast("string")).alias("line"),
    )


def start_vehicle_files(lines: DataFrame, output: str, checkpoint: str, quarantine: Quarantine, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of vehicle lines to daily folders, in named, size-capped files; rejected lines go to the quarantine."""
    unique = first_deliveries(lines.where(F.col("topic") == "vehicle_txt"), LINE_KEY)
    parsed = unique.select("partition_id", "record_offset", "record_ts", "line", *vehicle_reading(F.col("line")))

    def write(batch: DataFrame, batch_id: int) -> None:
        with accepted_lines(quarantine, "reformat_vehicle_daily_files", batch, batch_id) as rows:
            write_named_parts(batch.sparkSession, vehicle_lines(rows), output, batch_id, prefix=VEHICLE_FILE_PREFIX,
                              suffix=VEHICLE_FILE_SUFFIX, max_records_per_file=VEHICLE_RECORDS_PER_FILE, rebalance=False)

    return (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def reformat_vehicle_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle readings as comma-separated lines in daily folders, in named, size-capped files."""
    target = scratch_path(spark, "vehicle_daily")
    start_vehicle_files(read_message_stream(spark, root, "reading_lines"), target, scratch_path(spark, "vehicle_daily_checkpoint"),
                        Quarantine(spark, scratch_path(spark, "vehicle_rejects"))).awaitTermination()
    return read_lines_exact(spark, target)


def vehicle_speed_daily_stats(spark: SparkSession, root: str, zone: str = CHINA_ZONE) -> DataFrame:
    """Readings and average, greatest and least speed per vehicle and day of the reading time."""
    ok = parsed_vehicles(spark, root).where(F.col("reject_reason").isNull())
    day = local_day(F.timestamp_millis(F.col("ts")), zone)
    return ok.groupBy("car_no", day.alias("day")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"), F.min("speed").alias("min_speed"),
    )


def vehicle_readings_behind_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Readings older than the greatest earlier reading time (a zero-delay ascending watermark)."""
    ok = parsed_vehicles(spark, root).where(F.col("reject_reason").isNull())
    marked = with_earlier_max(ok, "ts", ["record_ts", "partition_id", "record_offset"], "watermark_ms")
    return marked.where(F.col("ts") < F.col("watermark_ms")).select("partition_id", "record_offset", "car_no", "ts", "watermark_ms")


def reading_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per topic and reason for the sensor, vehicle and scenario topics, in one scan."""
    line = F.col("line")
    reasons = {
        "water_sensor_csv": sensor_reading(line, ",")[-1],
        "water_sensor_txt": sensor_reading(line, " ")[-1],
        "vehicle_txt": vehicle_reading(line)[-1],
        "scenario_txt": scenario_event(line)[-1],
    }
    lines = distinct_records(read_table(spark, root, "reading_lines").where(F.col("topic").isin(*reasons)), LINE_KEY)
    reason = F.coalesce(*(F.when(F.col("topic") == topic, why) for topic, why in reasons.items()))
    return lines.select("topic", reason.alias("reason")).where("reason IS NOT NULL").groupBy("topic", "reason").agg(F.count("*").alias("lines"))


ARRIVALS_BY_HOUR = """
SELECT timestamp_seconds(unix_seconds(event_time) DIV 3600 * 3600) AS event_hour,
       timestamp_seconds(unix_seconds(processing_time) DIV 3600 * 3600) AS arrival_hour,
       count(*) AS readings, CAST(size(collect_set(id)) AS BIGINT) AS sensors, max(vc) AS max_vc
FROM {view} GROUP BY 1, 2
"""
YEAR_10000_MS = 253_402_300_800_000


def live_sensor_view(lines: DataFrame, name: str, clock: Column | None = None, lateness: str | None = None) -> DataFrame:
    """Offer a stream of comma-separated sensor lines to SQL as the view ``name``.

    It has one row per accepted reading: ``id``, ``ts``, ``vc``, ``event_time`` (``ts`` as a time) and
    ``processing_time`` (the wall clock, or ``clock`` in a replay). Readings timed before 1970 or after the
    year 9999 are left out. With ``lateness`` windows over the event time close, and later readings are dropped.
    """
    unique = distinct_records(lines.where(F.col("topic") == "water_sensor_csv"), LINE_KEY)
    parsed = unique.select("record_ts", *sensor_reading(F.col("line"), ","))
    timed = parsed.where(F.col("reject_reason").isNull() & (F.col("ts") >= 0) & (F.col("ts") < YEAR_10000_MS))
    view = timed.select("id", "ts", "vc", F.timestamp_millis("ts").alias("event_time"), processing_time(clock).alias("processing_time"))
    return as_view(view, name) if lateness is None else as_view(view, name, "event_time", lateness)


def query_live_sensor_view(spark: SparkSession, root: str) -> DataFrame:
    """When the readings of each hour arrived, asked in SQL over the live view, after the whole stored topic."""
    view = unique_name("live_sensors")
    live_sensor_view(read_message_stream(spark, root, "reading_lines"), view, clock=F.col("record_ts"))
    output = scratch_path(spark, view)
    start_current_result(spark.sql(ARRIVALS_BY_HOUR.format(view=view)), output, scratch_path(spark, f"{view}_checkpoint")).awaitTermination()
    return read_current_result(spark, output)


def city_product_daily_files(spark: SparkSession, root: str, zone: str = CHINA_ZONE) -> DataFrame:
    """City-product lines appended unchanged to daily files with a chosen prefix and suffix."""
    lines = topic_lines(spark, root, "city_product_csv").where(F.col("line").isNotNull())
    daily = lines.select(local_text_of(F.col("record_ts"), zone, "yyyy-MM-dd").alias("dt"), "line")
    target = scratch_path(spark, "city_product")
    write_named_parts(spark, daily, target, batch_id=0, prefix=CITY_FILE_PREFIX, suffix=CITY_FILE_SUFFIX)
    return read_lines_exact(spark, target)


# Reference SQL of the daily speed summary per vehicle.
VEHICLE_SPEED_DAILY_STATS_SQL = r"""
WITH lines AS (SELECT DISTINCT topic, partition_id, record_offset, line FROM reading_lines WHERE topic = 'vehicle_txt'),
     fields AS (SELECT string_split(line, ' ') AS f FROM lines WHERE line IS NOT NULL AND line <> ''),
     readings AS (
         SELECT f[1] AS car_no, TRY_CAST(f[2] AS DOUBLE) AS speed, TRY_CAST(f[3] AS BIGINT) AS ts
         FROM fields
         WHERE len(f) >= 3
           AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           AND regexp_full_match(f[3], '[+-]?[0-9]+'))
SELECT car_no, CAST(make_timestamp((ts + 28800000) * 1000) AS DATE) AS day, count(*) AS readings,
       avg(speed) AS avg_speed, max(speed) AS max_speed, min(speed) AS min_speed
FROM readings
WHERE ts IS NOT NULL
GROUP BY ALL
"""
