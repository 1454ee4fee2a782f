"""Streaming jobs: equal to their batch forms, and correct across stops and failures."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from landfall.plans import multiplexed, words
from landfall.streaming.multiplexed import RegistryCache
from landfall.streaming.words import start_word_count_publisher


def chunked(spark, table_path, folder, column, chunks=4):
    """Lay a stored table out as files in time order so a file stream replays it in batches."""
    df = spark.read.parquet(table_path).withColumn("_us", F.unix_micros(column))
    cuts = [None, *df.approxQuantile("_us", [i / chunks for i in range(1, chunks)], 0.0), None]
    for i in range(chunks):
        part = df
        if cuts[i] is not None:
            part = part.where(F.col("_us") > cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col("_us") <= cuts[i + 1])
        part.drop("_us").coalesce(1).write.parquet(os.path.join(folder, f"chunk={i:03d}"))
        time.sleep(0.02)
    return spark.read.parquet(table_path).schema


def test_word_counts_survive_failure(spark, smallest, tmp):
    source = os.path.join(tmp, "lines")
    schema = chunked(spark, f"{smallest}/text_lines.parquet", source, F.col("arrival_ts"), chunks=3)
    topic = os.path.join(tmp, "topic")
    failed = []

    def publish(frame, batch_id):
        frame.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(topic)
        if batch_id == 1 and not failed:
            # Fail after publishing, before the batch commits, as a crash would.
            failed.append(batch_id)
            raise RuntimeError("injected failure")

    ckpt = os.path.join(tmp, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk=*")
        start_word_count_publisher(stream, publish, ckpt).awaitTermination()

    with pytest.raises(Exception):
        run()
    run()
    messages = spark.read.parquet(topic)
    last = messages.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    got = {r["key"]: r["value"] for r in last.collect()}
    expected = {r["word"]: r["message"] for r in words.publish_word_counts(spark, smallest).collect()}
    assert got == expected


def test_registry_cache_refreshes_after_ttl(spark, smallest):
    registry = multiplexed.read_registry(spark, smallest)
    versions = sorted(r["version"] for r in registry.select("version").collect())
    visible = [versions[0]]
    now = [0.0]
    cache = RegistryCache(lambda: registry.where(F.col("version") <= visible[0]), ttl_seconds=60, clock=lambda: now[0])
    assert cache.current()[0] == versions[0]
    visible[0] = versions[-1]
    now[0] = 59.0
    assert cache.current()[0] == versions[0]
    now[0] = 60.0
    assert cache.current()[0] == versions[-1]


def test_window_count_stream_equals_batch(spark, smallest, tmp):
    from landfall.streaming.words import start_window_count_publisher

    source = os.path.join(tmp, "lines")
    schema = chunked(spark, f"{smallest}/text_lines.parquet", source, F.col("arrival_ts"), chunks=3)
    topic = os.path.join(tmp, "topic")

    def publish(frame, batch_id):
        frame.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(topic)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/chunk=*")
    start_window_count_publisher(stream, publish, os.path.join(tmp, "ckpt")).awaitTermination()
    last = spark.read.parquet(topic).groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    got = {r["key"]: json.loads(r["value"])["count"] for r in last.collect()}
    batch = words.window_count_payloads(words.sliding_word_counts(spark, smallest)).collect()
    expected = {r["key"]: json.loads(r["value"])["count"] for r in batch}
    assert got == expected
