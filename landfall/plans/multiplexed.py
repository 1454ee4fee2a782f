"""Multiplexed topic: registry-driven landing of many streams, and its audits."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import plain_decimal, utf8_length
from landfall.functions.time import CHINA_ZONE, local_text_of, utc_day, utc_hour
from landfall.operators.multiplexed import CONTROL_KEYS, STREAM_KEY, TARGET_KEY, reject_reason, residual_keys, residual_line
from landfall.operators.registry import attach_version, registry_columns as flatten_registry, registry_diff, registry_streams
from landfall.session import prepare, scratch_path, unique_name
from landfall.sinks.files import read_routed_text, write_routed_text
from landfall.sinks.warehouse import create_table
from landfall.sources.tables import distinct_records, read_messages, read_table


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """All registry versions (a small configuration table)."""
    return read_table(spark, root, "stream_registry").select("version", "loaded_at", "config")


def registry_columns(spark: SparkSession, root: str) -> DataFrame:
    """Ordered column list per registry version and stream, one row per column."""
    return flatten_registry(read_registry(spark, root))


def stream_registry_diff(spark: SparkSession, root: str) -> DataFrame:
    """Streams and columns each registry version adds or removes."""
    return registry_diff(read_registry(spark, root))


def mux_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct multiplexed records that are JSON objects, with the payload as a map."""
    prepare(spark)
    msgs = read_messages(spark, root, "mux_msgs", ("partition_id", "record_offset", "record_value", "record_ts"))
    parsed = J.with_parsed_object(distinct_records(msgs), "record_value")
    return parsed.where(F.col("obj").isNotNull()).select(
        "partition_id", "record_offset", "record_ts",
        J.field_text(F.col("obj"), STREAM_KEY).alias("stream_id"),
        J.object_map(F.col("obj")).alias("payload"),
    )


def with_registry(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Attach the registry version in force at each record's time, and the stream's columns in it."""
    registry = read_registry(spark, root)
    last_loaded = registry.agg(F.max("loaded_at")).first()[0]
    versioned = attach_version(records, "record_ts", registry, last_loaded)
    streams = registry_streams(registry).select(
        F.col("version").alias("registry_version"), "stream_id", "columns", F.lit(True).alias("registered")
    )
    joined = versioned.join(streams, ["registry_version", "stream_id"], "left")
    return joined.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def mux_registry_version_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each record with a stream id, the registry version in force and the stream's column list."""
    records = mux_records(spark, root).where(F.col("stream_id").isNotNull())
    return with_registry(spark, root, records).select(
        "partition_id", "record_offset", "stream_id", "registry_version", "registered", "columns"
    )


OTHER, POSITION = "_other", ("_partition_id", "_record_offset")


def shortest_text(value: Column) -> Column:
    """Text of a variant value, numbers in shortest decimal form; JSON null gives null."""
    number = F.regexp_replace(plain_decimal(value.try_cast("double")), r"\.0\z", "")
    return F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"), number).otherwise(value.cast("string"))


def load_streams(records: DataFrame, registry: DataFrame, prefix: str, location: str) -> tuple[dict[str, str], int]:
    """Append multiplexed records to one warehouse table for each registered stream.

    ``records`` come from :func:`with_registry`. A table has a text column for every column that any version of
    ``registry`` lists for its stream, the record's position and, in ``_other``, what is not listed. Missing tables are created and
    missing columns added; earlier rows have null there. All tables are written in one pass: each one
    is a folder of ``location``. Returns the table of each stream and the number of rejected records.
    """
    spark = records.sparkSession
    listed = registry_streams(registry).groupBy("stream_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("columns")))).alias("columns"))
    streams = {r["stream_id"]: r["columns"] for r in listed.collect()}
    names = sorted({name for columns in streams.values() for name in columns})
    payload, observed = F.col("payload"), Observation("streams")
    rest = F.map_filter(residual_keys(payload, F.col("columns")), lambda key, value: ~F.is_variant_null(value))
    rows = records.observe(observed, F.count_if(~F.col("registered")).alias("rejected")).where("registered").select(
        "stream_id", F.col("partition_id").alias(POSITION[0]), F.col("record_offset").alias(POSITION[1]), F.to_json(rest).alias(OTHER),
        *(F.when(F.array_contains("columns", name), shortest_text(payload[name])).alias(name) for name in names),
    )
    rows.write.mode("append").partitionBy("stream_id").parquet(location)
    tables = {stream: f"{prefix}_{stream}" for stream in streams}
    for stream, table in tables.items():
        create_table(spark, table, f"{POSITION[0]} INT, {POSITION[1]} BIGINT, {OTHER} STRING", location=f"{location}/stream_id={stream}")
        new = [name for name in streams[stream] if name not in spark.table(table).columns]
        if new:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{quoted(name)} STRING' for name in new)})")
        spark.catalog.refreshTable(table)
    return tables, observed.get["rejected"]


def quoted(name: str) -> str:
    """A column name in SQL."""
    return "`" + name.replace("`", "``") + "`"


def load_streams_as_tables(spark: SparkSession, root: str) -> DataFrame:
    """All records of the multiplexed topic from the tables of their streams, with the listed columns as name and value."""
    registry = read_registry(spark, root)
    table = unique_name("stream")
    tables, rejected = load_streams(with_registry(spark, root, mux_records(spark, root)), registry, table, scratch_path(spark, table))
    logging.getLogger(__name__).info("%d records belong to no registered stream", rejected)
    parts = []
    for stream, name in tables.items():
        rows = spark.table(name)
        fields = [F.struct(F.lit(c).alias("name"), F.col(quoted(c)).alias("value")) for c in sorted(rows.columns, key=str.encode) if c not in (*POSITION, OTHER)]
        parts.append(rows.select(
            F.lit(stream).alias("stream_id"), F.col(POSITION[0]).alias("partition_id"), F.col(POSITION[1]).alias("record_offset"),
            F.array(*fields).cast("array<struct<name: string, value: string>>").alias("fields"), F.col(OTHER).alias("other"),
        ))
    return functools.reduce(DataFrame.unionByName, parts)


def landed_mux(spark: SparkSession, root: str, zone: str = CHINA_ZONE) -> DataFrame:
    """Every multiplexed record as ``target, dt, line`` or a reject reason."""
    records = with_registry(spark, root, mux_records(spark, root))
    payload = F.col("payload")
    target = J.variant_text(payload[TARGET_KEY])
    return records.select(
        target.alias("target"),
        local_text_of(F.col("record_ts"), zone, "yyyyMMdd").alias("dt"),
        residual_line(payload, F.col("columns")).alias("line"),
        reject_reason(F.col("stream_id"), F.col("registered"), target).alias("reject_reason"),
    )


def land_multiplexed_to(spark: SparkSession, root: str, output: str, zone: str = CHINA_ZONE) -> dict[str, int]:
    """Batch multiplexed landing into ``output/target=<dir>/dt=<day>``; returns counts."""
    observed = Observation("mux_landing")
    landed = landed_mux(spark, root, zone).observe(
        observed,
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("landed"),
        F.count("reject_reason").alias("rejected"),
    )
    write_routed_text(landed.where(F.col("reject_reason").isNull()), output, ("target", "dt"))
    return dict(observed.get)


def land_multiplexed_streams(spark: SparkSession, root: str) -> DataFrame:
    """Route the multiplexed topic into per-stream folders by processing day, read back."""
    output = scratch_path(spark, "land_multiplexed_streams")
    land_multiplexed_to(spark, root, output)
    return read_routed_text(spark, output, ("target", "dt"))


def multiplexed_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes per target folder and processing day of the multiplexed landing."""
    lines = landed_mux(spark, root).where(F.col("reject_reason").isNull())
    return lines.groupBy("target", "dt").agg(
        F.count("*").alias("lines"), F.sum(utf8_length(F.col("line")) + 1).cast("bigint").alias("bytes")
    )


def mux_unregistered_streams(spark: SparkSession, root: str) -> DataFrame:
    """Daily count of records dropped for a missing or unregistered stream id."""
    records = with_registry(spark, root, mux_records(spark, root))
    dropped = records.where(F.col("stream_id").isNull() | ~F.col("registered"))
    return dropped.groupBy("stream_id", utc_day(F.col("record_ts")).alias("day")).agg(F.count("*").alias("records"))


def mux_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys registered streams send that the registry does not configure."""
    records = with_registry(spark, root, mux_records(spark, root)).where(F.col("registered"))
    keys = records.select(
        "stream_id", "record_ts",
        F.explode(F.map_keys(residual_keys(F.col("payload"), F.col("columns"), CONTROL_KEYS))).alias("key_name"),
    )
    return keys.groupBy("stream_id", "key_name").agg(
        F.count("*").alias("records"), F.min("record_ts").alias("first_seen"), F.max("record_ts").alias("last_seen")
    )


def mux_stream_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages and bytes per stream and UTC hour on the multiplexed topic."""
    prepare(spark)
    msgs = read_messages(spark, root, "mux_msgs", ("partition_id", "record_offset", "record_value", "record_ts"))
    # Each message is reduced to its stream, hour and size before the copies
    # are dropped, so the deduplicating shuffle carries no message text.
    sized = msgs.select(
        "partition_id", "record_offset",
        J.field_text(J.parse_object(F.col("record_value")), STREAM_KEY).alias("stream_id"),
        utc_hour(F.col("record_ts")).alias("hour"),
        F.coalesce(utf8_length(F.col("record_value")), F.lit(0)).alias("_bytes"),
    )
    return distinct_records(sized).groupBy("stream_id", "hour").agg(
        F.count("*").alias("records"), F.sum("_bytes").cast("bigint").alias("bytes")
    )


# Reference SQL of the flattened registry column lists.
REGISTRY_COLUMNS_SQL = """
WITH streams AS (
         SELECT version, config, unnest(json_keys(config, '$.tableMap')) AS stream_id FROM stream_registry),
     lists AS (
         SELECT version, stream_id, json_extract(config, '$.tableMap."' || stream_id || '".colums') AS cols FROM streams),
     items AS (
         SELECT version, stream_id, cols, unnest(range(CAST(json_array_length(cols) AS BIGINT))) AS i
         FROM lists WHERE cols IS NOT NULL)
SELECT version, stream_id, CAST(i + 1 AS INTEGER) AS position,
       json_extract_string(cols, '$[' || i || '].colName') AS col_name
FROM items
WHERE json_extract_string(cols, '$[' || i || '].colName') IS NOT NULL
"""


REFRESH_SECONDS = 60


def mux_registry_refresh_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per registry version: records arriving within the refresh interval after it was loaded
    (a cache refreshed every 60 s may still land them with the previous version), and how many
    of those belong to a stream whose column list differs from the previous version."""
    registry = read_registry(spark, root)
    records = mux_records(spark, root).where(F.col("stream_id").isNotNull()).select("record_ts", "stream_id")
    last_loaded = registry.agg(F.max("loaded_at")).first()[0]
    versioned = attach_version(records, "record_ts", registry, last_loaded)
    loaded = registry.select(F.col("version").alias("registry_version"), "loaded_at")
    streams = registry_streams(registry).select("version", "stream_id", "columns")
    previous = registry.select(F.col("version").alias("registry_version"),
                               F.lag("version").over(Window.orderBy("loaded_at", "version")).alias("prev_version"))
    recent = (versioned.join(loaded, "registry_version")
              .where(F.col("record_ts") < F.col("loaded_at") + F.expr(f"INTERVAL {REFRESH_SECONDS} SECONDS"))
              .join(previous, "registry_version"))
    now_cols = streams.select(F.col("version").alias("registry_version"), "stream_id", F.col("columns").alias("_now"))
    before_cols = streams.select(F.col("version").alias("prev_version"), "stream_id", F.col("columns").alias("_before"))
    compared = (recent.join(now_cols, ["registry_version", "stream_id"], "left")
                .join(before_cols, ["prev_version", "stream_id"], "left"))
    changed = ~F.coalesce(F.col("_now") == F.col("_before"), F.col("_now").isNull() & F.col("_before").isNull())
    counts = compared.groupBy("registry_version").agg(
        F.count("*").alias("records_in_window"),
        F.count(F.when(changed, 1)).alias("records_landing_differently"),
    )
    versions = previous.join(loaded, "registry_version")
    return versions.join(counts, "registry_version", "left").select(
        "registry_version", "prev_version", "loaded_at",
        F.coalesce("records_in_window", F.lit(0)).alias("records_in_window"),
        F.coalesce("records_landing_differently", F.lit(0)).alias("records_landing_differently"),
    )
