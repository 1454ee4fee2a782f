"""Change feed of the application database: capture, positions, state and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.time import utc_day
from landfall.operators.changes import (
    DELETE, event_order, from_position, parse_changes, row_id, row_versions, select_tables,
)
from landfall.session import prepare, scratch_path
from landfall.sinks.merge import DELETED, KeyedTable, latest_by
from landfall.sources.tables import distinct_records, read_messages

USER_DATABASES = ("app_config",)
USER_TABLES = ("t_user",)
CAPTURE_COLUMNS = (
    "partition_id", "record_offset", "op", "before_id", "before_name", "after_id", "after_name",
    "db", "table_name", "binlog_file", "binlog_pos", "source_ts_ms", "ts_ms",
)


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change events of every database and table."""
    prepare(spark)
    msgs = read_messages(spark, root, "change_msgs", ("partition_id", "record_offset", "record_value"))
    return parse_changes(distinct_records(msgs))


def capture_changes(spark: SparkSession, root: str, databases=USER_DATABASES, tables=USER_TABLES) -> DataFrame:
    """Change events of the selected databases and tables, snapshot reads included."""
    return select_tables(change_events(spark, root), databases, tables).select(*CAPTURE_COLUMNS)


def capture_config_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change events of app_config.t_user, starting with the snapshot."""
    return capture_changes(spark, root)


def changes_from_position(spark: SparkSession, root: str, binlog_file: str = "binlog.000001",
                          position: int = 20000) -> DataFrame:
    """Log events of app_config.t_user from a binlog file and position on, without the snapshot."""
    return from_position(capture_changes(spark, root), binlog_file, position).select(
        "partition_id", "record_offset", "op", "before_id", "before_name", "after_id", "after_name",
        "binlog_file", "binlog_pos",
    )


def change_op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily (UTC, by source time) count of events per database, table and operation."""
    events = change_events(spark, root)
    day = utc_day(F.timestamp_millis(F.col("source_ts_ms")))
    return events.groupBy("db", "table_name", "op", day.alias("day")).agg(F.count("*").alias("events"))


USER_STATE = ("id", "name", "last_op", "changed_at", DELETED, "_order")


def user_state_rows(events: DataFrame) -> DataFrame:
    """Change events as rows of the user-table state, deletes as tombstones."""
    return events.select(
        row_id(events).alias("id"),
        F.col("after_name").alias("name"),
        F.col("op").alias("last_op"),
        F.timestamp_millis(F.col("source_ts_ms")).alias("changed_at"),
        (F.col("op") == DELETE).alias(DELETED),
        event_order().alias("_order"),
    ).where(F.col("id").isNotNull())


def merge_user_changes(table: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Apply one batch of change events to the user table: upserts and deletes by id."""
    table.merge(user_state_rows(events), latest_by(["id"], "_order", USER_STATE), batch_id)


def apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the user table after merging the whole change feed."""
    table = KeyedTable(spark, scratch_path(spark, "apply_user_changes"), ["id"], buckets=8)
    merge_user_changes(table, capture_changes(spark, root), batch_id=0)
    return table.read().select("id", "name", "last_op", "changed_at")


def user_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Version history of each user row with validity intervals."""
    # The events are read twice, so they are stored once they are typed.
    return row_versions(capture_changes(spark, root).checkpoint())


def users_as_of_time(spark: SparkSession, root: str,
                     instant: dt.datetime = dt.datetime(2025, 3, 9, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The user table as it stood at ``instant``, rebuilt from the version history."""
    at = F.lit(instant)
    versions = user_change_history(spark, root)
    live = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    best = live.groupBy("id").agg(F.max_by(F.struct("name", "version"), F.col("version")).alias("v"))
    return best.select("id", "v.name", "v.version")


# Reference SQL of distinct typed change events (a common prefix of the queries below).
CHANGE_EVENTS_SQL = """
WITH events AS (
    SELECT DISTINCT partition_id, record_offset, record_value FROM change_msgs
    WHERE record_value IS NOT NULL AND json_valid(record_value) AND json_type(record_value) = 'OBJECT'),
typed AS (
    SELECT partition_id, record_offset,
           json_extract_string(record_value, '$.op') AS op,
           TRY_CAST(json_extract_string(record_value, '$.before.id') AS BIGINT) AS before_id,
           json_extract_string(record_value, '$.before.name') AS before_name,
           TRY_CAST(json_extract_string(record_value, '$.after.id') AS BIGINT) AS after_id,
           json_extract_string(record_value, '$.after.name') AS after_name,
           json_extract_string(record_value, '$.source.db') AS db,
           json_extract_string(record_value, '$.source.table') AS table_name,
           json_extract_string(record_value, '$.source.file') AS binlog_file,
           TRY_CAST(json_extract_string(record_value, '$.source.pos') AS BIGINT) AS binlog_pos,
           TRY_CAST(json_extract_string(record_value, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
           TRY_CAST(json_extract_string(record_value, '$.ts_ms') AS BIGINT) AS ts_ms
    FROM events)
"""


# Reference SQL of captured app_config.t_user events.
CAPTURE_CONFIG_CHANGES_SQL = CHANGE_EVENTS_SQL + """
SELECT * FROM typed WHERE db = 'app_config' AND table_name = 't_user'
"""


# Reference SQL of log events from binlog.000001 position 20000 on.
CHANGES_FROM_POSITION_SQL = CHANGE_EVENTS_SQL + """
SELECT partition_id, record_offset, op, before_id, before_name, after_id, after_name, binlog_file, binlog_pos
FROM typed
WHERE db = 'app_config' AND table_name = 't_user' AND op <> 'r'
  AND (CAST(split_part(binlog_file, '.', -1) AS BIGINT), binlog_pos) >= (1, 20000)
"""


# Reference SQL of daily event counts per database, table and operation.
CHANGE_OP_COUNTS_SQL = CHANGE_EVENTS_SQL + """
SELECT db, table_name, op, CAST(make_timestamp(source_ts_ms * 1000) AS DATE) AS day, count(*) AS events
FROM typed
GROUP BY ALL
"""


def change_feed_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC hour of the source commit, how far capture (ts_ms) ran behind it:
    event count and approximate median, 95th percentile and greatest lag in ms."""
    events = change_events(spark, root).where(F.col("source_ts_ms").isNotNull() & F.col("ts_ms").isNotNull())
    lag = F.col("ts_ms") - F.col("source_ts_ms")
    hour = F.timestamp_millis(F.floor(F.col("source_ts_ms") / 3_600_000) * 3_600_000)
    q = F.percentile_approx(lag, [0.5, 0.95], 10000)
    out = events.groupBy("db", "table_name", hour.alias("hour")).agg(
        F.count("*").alias("events"), q.alias("q"), F.max(lag).alias("max_lag_ms"))
    return out.select("db", "table_name", "hour", "events", F.col("q")[0].alias("p50_lag_ms"),
                      F.col("q")[1].alias("p95_lag_ms"), "max_lag_ms")
