"""Row-change events (Debezium envelopes) read from a change topic.

An envelope carries the row before and after the change, the source
position (binlog file and offset) and the operation: ``r`` snapshot read,
``c`` create, ``u`` update, ``d`` delete. Events are ordered by binlog file
sequence number and position; snapshot reads sit at position 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.json import field, field_text, integer_from_text, parse_object, with_parsed_object

# Tables differ in the type of their ids, so an id is read as text first.
ROW_IMAGE = "struct<id: string, name: string>"
ENVELOPE_SCHEMA = (
    f"before {ROW_IMAGE}, after {ROW_IMAGE}, "
    "source struct<version: string, connector: string, name: string, ts_ms: bigint, snapshot: string, "
    "db: string, sequence: string, table: string, server_id: bigint, gtid: string, file: string, pos: bigint, "
    "row: int, thread: bigint, query: string>, "
    "op string, ts_ms bigint, transaction string, _corrupt string"
)
SNAPSHOT, CREATE, UPDATE, DELETE = "r", "c", "u", "d"


def parse_changes(msgs: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Typed change events of the JSON envelopes; tombstones and non-JSON values are dropped."""
    env = F.from_json(F.col(value_col), ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    is_object = parse_object(F.col(value_col)).isNotNull()
    # The envelope is parsed inside a generator so later filters cannot copy the parse.
    parsed = msgs.where(F.col(value_col).isNotNull() & is_object).select("*", F.inline(F.array(F.struct(env.alias("_env")))))
    parsed = parsed.where(F.col("_env._corrupt").isNull())
    e = F.col("_env")

    def part(*names: str) -> Column:
        col = e
        for n in names:
            col = col.getField(n)
        return col

    keep = [c for c in msgs.columns if c != value_col]
    return parsed.select(
        *keep,
        part("op").alias("op"),
        integer_from_text(part("before", "id")).alias("before_id"), part("before", "name").alias("before_name"),
        integer_from_text(part("after", "id")).alias("after_id"), part("after", "name").alias("after_name"),
        part("source", "db").alias("db"), part("source", "table").alias("table_name"),
        part("source", "file").alias("binlog_file"), part("source", "pos").alias("binlog_pos"),
        part("source", "ts_ms").alias("source_ts_ms"), part("ts_ms").alias("ts_ms"),
    )


def read_changes(msgs: DataFrame, value_col: str = "record_value") -> DataFrame:
    """Change events of tables with any columns, one row per envelope.

    Returns ``db``, ``table_name``, ``op``, the row images ``before`` and ``after``
    as variants, and ``order``, which rises with the source's log. Tombstones
    and messages that are not envelopes are left out.
    """
    parsed = with_parsed_object(msgs.select("partition_id", "record_offset", value_col), value_col, "envelope")
    envelope = F.col("envelope")
    images = [F.when(~F.is_variant_null(i), i) for i in (field(envelope, "before"), field(envelope, "after"))]

    def source(name: str, kind: str = "string") -> Column:
        return F.try_variant_get(envelope, f"$.source.{name}", kind)

    order = F.struct(
        file_sequence(source("file")).alias("file_seq"), source("pos", "bigint").alias("pos"), "partition_id", "record_offset",
    )
    events = parsed.select(
        source("db").alias("db"), source("table").alias("table_name"), field_text(envelope, "op").alias("op"),
        images[0].alias("before"), images[1].alias("after"), order.alias("order"),
    )
    return events.where(F.col("table_name").isNotNull() & F.col("op").isNotNull())


def file_sequence(binlog_file: Column) -> Column:
    """Sequence number of a binlog file: the integer after its last '.'."""
    return F.substring_index(binlog_file, ".", -1).try_cast("bigint")


def select_tables(events: DataFrame, databases: Sequence[str], tables: Sequence[str]) -> DataFrame:
    """Events of the configured databases and tables, names compared exactly."""
    return events.where(F.col("db").isin(*databases) & F.col("table_name").isin(*tables))


def from_position(events: DataFrame, binlog_file: str, position: int) -> DataFrame:
    """Log events (no snapshot reads) at or after a binlog file and position."""
    seq = file_sequence(F.lit(binlog_file))
    at_or_after = (file_sequence(F.col("binlog_file")) > seq) | (
        (file_sequence(F.col("binlog_file")) == seq) & (F.col("binlog_pos") >= position)
    )
    return events.where((F.col("op") != SNAPSHOT) & at_or_after)


def row_id(events: DataFrame) -> Column:
    """The changed row's id: from the after image, or the before image for deletes."""
    return F.coalesce(F.col("after_id"), F.col("before_id"))


def event_order() -> Column:
    """Sort key of change events: file sequence, position, then source position for ties."""
    return F.struct(
        file_sequence(F.col("binlog_file")).alias("file_seq"), F.col("binlog_pos").alias("pos"),
        F.col("partition_id"), F.col("record_offset"),
    )


def row_versions(events: DataFrame) -> DataFrame:
    """Version history per row id with validity intervals.

    Every snapshot, create or update starts a version, valid until the next
    event of the same id. Work is cut by binlog file: windows run per id and
    file, so a constantly updated row is spread over many tasks, and a small
    per-id, per-file summary carries counts and the next file's first event.
    """
    ev = events.select(
        row_id(events).alias("id"), "op", "after_name", "source_ts_ms",
        file_sequence(F.col("binlog_file")).alias("file_seq"), "binlog_pos", "partition_id", "record_offset",
    ).where(F.col("id").isNotNull())
    order = ["binlog_pos", "partition_id", "record_offset"]
    starts = F.when(F.col("op") != DELETE, 1).otherwise(0)
    in_file = Window.partitionBy("id", "file_seq").orderBy(*order)
    ev = ev.select(
        "*",
        F.lead(F.struct("source_ts_ms", "op")).over(in_file).alias("_next"),
        F.coalesce(F.sum(starts).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    per_file = ev.groupBy("id", "file_seq").agg(
        F.min_by(F.struct("source_ts_ms", "op"), F.struct(*order)).alias("_first"),
        F.sum(starts).alias("_starts"),
    )
    across = Window.partitionBy("id").orderBy("file_seq")
    per_file = per_file.select(
        "id", "file_seq",
        F.lead("_first").over(across).alias("_next_file_first"),
        F.coalesce(F.sum("_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_prior"),
    )
    joined = ev.where(F.col("op") != DELETE).join(per_file, ["id", "file_seq"])
    nxt = F.coalesce(F.col("_next"), F.col("_next_file_first"))
    return joined.select(
        "id",
        (F.col("_prior") + F.col("_before") + 1).cast("int").alias("version"),
        F.col("after_name").alias("name"),
        F.timestamp_millis(F.col("source_ts_ms")).alias("valid_from"),
        F.timestamp_millis(nxt.getField("source_ts_ms")).alias("valid_to"),
        F.coalesce(nxt.getField("op") == DELETE, F.lit(False)).alias("deleted"),
    )


INITIAL, LATEST, POSITION = "initial", "latest", "position"


def changes_from(events: DataFrame, mode: str = INITIAL, binlog_file: str | None = None,
                 position: int | None = None, after: Column | None = None) -> DataFrame:
    """Choose where a change feed starts.

    ``initial``: snapshot reads, then the log. ``latest``: log events only,
    newer than ``after`` (a condition marking what arrived after the start;
    a stream started with ``startingOffsets='latest'`` needs none).
    ``position``: log events at or after a binlog file and position.
    """
    if mode == INITIAL:
        return events
    if mode == LATEST:
        log = events.where(F.col("op") != SNAPSHOT)
        return log if after is None else log.where(after)
    if mode == POSITION:
        if binlog_file is None or position is None:
            raise ValueError("a position start needs a binlog file and position")
        return from_position(events, binlog_file, position)
    raise ValueError(f"unknown start mode {mode!r}")
