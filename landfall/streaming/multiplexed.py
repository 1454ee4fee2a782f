"""Streaming multiplexed landing with a registry that refreshes without a restart.

The registry is cached on the driver and reloaded once the cached copy is
older than its time-to-live (60 s by default). Each micro-batch lands its
records with the registry in force when the batch runs, writes named files
for the batch, and records which registry version it used with its landed
and rejected counts.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions import json as J
from landfall.functions.time import CHINA_ZONE, local_text_of
from landfall.operators.delivery import first_deliveries
from landfall.operators.multiplexed import STREAM_KEY, TARGET_KEY, reject_reason, residual_line
from landfall.operators.registry import registry_streams
from landfall.sinks import fs
from landfall.sinks.files import batch_is_written, write_named_parts


class RegistryCache:
    """The newest registry version, reloaded once the cached copy is ``ttl_seconds`` old."""

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float = 60.0,
                 clock: Callable[[], float] = time.monotonic) -> None:
        self.load = load
        self.ttl = ttl_seconds
        self.clock = clock
        self.loaded_at: float | None = None
        self.version: int | None = None
        self.streams: DataFrame | None = None

    def current(self) -> tuple[int | None, DataFrame]:
        """Version number and ``stream_id, columns`` rows of the cached registry."""
        now = self.clock()
        if self.loaded_at is None or now - self.loaded_at >= self.ttl:
            registry = self.load()
            newest = registry.orderBy(F.col("loaded_at").desc(), F.col("version").desc()).limit(1)
            streams = registry_streams(newest).select("version", "stream_id", "columns").collect()
            spark = registry.sparkSession
            self.version = streams[0]["version"] if streams else None
            self.streams = spark.createDataFrame(
                [(r["stream_id"], r["columns"]) for r in streams], "stream_id string, columns array<string>"
            )
            self.loaded_at = now
        return self.version, self.streams


def land_with_registry(records: DataFrame, streams: DataFrame, zone: str = CHINA_ZONE) -> DataFrame:
    """Multiplexed records as ``target, dt, line, reject_reason`` under one registry version."""
    parsed = J.with_parsed_object(records.select("record_ts", "record_value"), "record_value")
    parsed = parsed.where(F.col("obj").isNotNull()).select(
        "record_ts", J.field_text(F.col("obj"), STREAM_KEY).alias("stream_id"), J.object_map(F.col("obj")).alias("payload")
    )
    # ``streams`` was built on the driver from one collected registry version, so its size is known.
    joined = parsed.join(F.broadcast(streams.withColumn("registered", F.lit(True))), "stream_id", "left")
    payload = F.col("payload")
    target = J.variant_text(payload[TARGET_KEY])
    return joined.select(
        target.alias("target"),
        local_text_of(F.col("record_ts"), zone, "yyyyMMdd").alias("dt"),
        residual_line(payload, F.col("columns")).alias("line"),
        reject_reason(F.col("stream_id"), F.col("registered"), target).alias("reject_reason"),
    )


def registry_of_batch(spark: SparkSession, registry: RegistryCache, output: str, batch_id: int) -> tuple[int | None, DataFrame]:
    """The registry that a batch lands with. It is noted before the batch is written, so a replay lands with the same one."""
    path = f"{output}/_registry_plans/batch-{batch_id}"
    noted = fs.read_replaced(spark, path)
    if noted is None:
        version, streams = registry.current()
        noted = json.dumps([version, [[r["stream_id"], r["columns"]] for r in streams.collect()]])
        fs.replace_text(spark, path, noted)
    version, streams = json.loads(noted)
    return version, spark.createDataFrame(streams, "stream_id string, columns array<string>")


def start_multiplexed_landing(
    spark: SparkSession,
    messages: DataFrame,
    registry: RegistryCache,
    output: str,
    checkpoint: str,
    zone: str = CHINA_ZONE,
    trigger: dict | None = None,
    prefix: str = "part",
    suffix: str = ".txt",
) -> StreamingQuery:
    """Start the multiplexed landing into ``output/target=<dir>/dt=<day>``."""
    unique = first_deliveries(messages.select("partition_id", "record_offset", "record_value", "record_ts"))

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        version, streams = registry_of_batch(spark, registry, output, batch_id)
        observed = Observation(f"mux_batch_{batch_id}")
        counted = [F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("landed"), F.count("reject_reason").alias("rejected")]
        every = land_with_registry(batch, streams, zone)
        landed = every.observe(observed, *counted)
        replayed = batch_is_written(spark, output, batch_id)
        lines = landed.where(F.col("reject_reason").isNull())
        write_named_parts(spark, lines, output, batch_id, partition_cols=("target", "dt"), prefix=prefix, suffix=suffix,
                          rebalance=False)
        # A replayed batch is not written again, so nothing is observed and its records are counted on their own.
        counts = every.agg(*counted).first().asDict() if replayed else observed.get
        fs.touch(spark, f"{output}/_registry_versions/batch={batch_id}",
                 json.dumps({"registry_version": version, **{k: int(v) for k, v in counts.items()}}))

    return (unique.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
