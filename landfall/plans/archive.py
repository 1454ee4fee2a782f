"""Raw archive of broker topics: every record as it arrived, by topic and arrival hour, for later replays."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.time import CHINA_ZONE, local_text_of
from landfall.operators.delivery import first_deliveries
from landfall.session import scratch_path, unique_name
from landfall.sinks.warehouse import create_table
from landfall.sources.tables import read_message_stream
from landfall.streaming.commit import PROCESS_TIME, CommitPolicy, PartitionCommitter

TOPICS = ("contact_msgs", "mux_msgs", "access_msgs", "order_msgs", "keyed_msgs", "change_msgs")
RECORD = ("partition_id", "record_offset", "record_key", "record_value", "arrived_at")
COLUMNS = ("partition_id INT, record_offset BIGINT, record_key STRING, record_value STRING, arrived_at TIMESTAMP, "
           "topic STRING, dt STRING, hr STRING")


def start_archive(messages: DataFrame, table: str, location: str, checkpoint: str, trigger: dict | None = None,
                  zone: str = CHINA_ZONE) -> tuple[StreamingQuery, PartitionCommitter]:
    """Archive a stream of messages with their ``topic``, stored or live, creating the table if absent.

    Keys and values are copied unchanged; a redelivered copy counts once. An
    hour of a topic is published 5 s after its first row was written.
    """
    spark = messages.sparkSession
    create_table(spark, table, COLUMNS, partitions=("topic", "dt", "hr"), location=location)
    committer = PartitionCommitter(spark, table, ["topic", "dt", "hr"], CommitPolicy(PROCESS_TIME, delay_ms=5000), columns=RECORD)
    rows = first_deliveries(messages, ("topic", "partition_id", "record_offset")).withColumnRenamed("record_ts", "arrived_at")
    arrived = F.col("arrived_at")
    hours = rows.withColumns({"dt": local_text_of(arrived, zone, "yyyy-MM-dd"), "hr": local_text_of(arrived, zone, "HH")})
    return committer.start(hours, checkpoint, trigger), committer


def archive_broker_topics(spark: SparkSession, root: str) -> DataFrame:
    """All stored broker topics in one archive table, read back."""
    table = unique_name("topic_archive")
    topics = [read_message_stream(spark, root, name).withColumn("topic", F.lit(name)) for name in TOPICS]
    query, committer = start_archive(functools.reduce(DataFrame.unionByName, topics), table, scratch_path(spark, table),
                                     scratch_path(spark, f"{table}_checkpoint"))
    query.awaitTermination()
    committer.flush()
    return spark.table(table).select("topic", *RECORD, "dt", "hr")
