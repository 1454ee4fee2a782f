"""Stream registry: per-stream column lists, versioned over time.

Each registry version is one JSON document mapping stream ids to an ordered
list of column names (``tableMap.<id>.colums[].colName``). A version applies
from its ``loaded_at`` time until the next version is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


REGISTRY_SCHEMA = "struct<tableMap: map<string, struct<colums: array<struct<colName: string>>>>>"
# Version lookups are joined on the day of the record time, so each record
# meets only the versions in force on its day.
LOOKUP_GRAIN_SECONDS = 86400


def registry_streams(registry: DataFrame) -> DataFrame:
    """One row per version and stream: ``version, loaded_at, stream_id, columns`` (ordered names)."""
    doc = F.from_json(F.col("config"), REGISTRY_SCHEMA)
    per_stream = registry.select("version", "loaded_at", F.explode(doc.getField("tableMap")).alias("stream_id", "spec"))
    names = F.filter(F.transform(F.col("spec.colums"), lambda c: c.getField("colName")), lambda n: n.isNotNull())
    return per_stream.select("version", "loaded_at", "stream_id", names.alias("columns"))


def registry_columns(registry: DataFrame) -> DataFrame:
    """One row per version, stream and column: 1-based position in the list and the name."""
    doc = F.from_json(F.col("config"), REGISTRY_SCHEMA)
    per_stream = registry.select("version", F.explode(doc.getField("tableMap")).alias("stream_id", "spec"))
    cols = per_stream.select("version", "stream_id", F.posexplode(F.col("spec.colums")).alias("pos", "c"))
    return cols.where(F.col("c.colName").isNotNull()).select(
        "version", "stream_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("c.colName").alias("col_name")
    )


def registry_diff(registry: DataFrame) -> DataFrame:
    """Streams and columns each version adds or removes against the next lower version.

    The lowest version is compared with an empty registry. Column changes are
    reported only for streams present in both versions; order is ignored.
    """
    pairs = registry.select("version", F.lag("version").over(Window.orderBy("version")).alias("prev_version"))
    streams = registry_streams(registry).select("version", "stream_id", "columns")
    current = streams
    earlier = pairs.join(
        streams.select(F.col("version").alias("prev_version"), "stream_id", F.col("columns").alias("prev_columns")),
        "prev_version",
    ).select("version", "stream_id", "prev_columns")
    both = current.join(earlier, ["version", "stream_id"], "full_outer")

    def change(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), name.cast("string").alias("col_name"))

    cols, prev_cols = F.col("columns"), F.col("prev_columns")
    changes = (
        F.when(cols.isNull(), F.array(change("stream_removed", F.lit(None))))
        .when(prev_cols.isNull(), F.array(change("stream_added", F.lit(None))))
        .otherwise(F.concat(
            F.transform(F.array_except(cols, prev_cols), lambda c: change("column_added", c)),
            F.transform(F.array_except(prev_cols, cols), lambda c: change("column_removed", c)),
        ))
    )
    return both.select("version", "stream_id", F.inline(changes))


def version_intervals(registry: DataFrame) -> DataFrame:
    """``version, valid_from, valid_to`` with ``valid_to`` null for the latest version."""
    order = Window.orderBy("loaded_at", "version")
    return registry.select(
        "version", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(order).alias("valid_to")
    )


def _lookup_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / LOOKUP_GRAIN_SECONDS)


def attach_version(records: DataFrame, ts_col: str, registry: DataFrame, last_loaded_at) -> DataFrame:
    """Add ``registry_version``: the version with the greatest ``loaded_at <= ts``.

    The join is an equi-join on the day of the time (days after the newest
    version are folded onto that version's day), then a range filter, so
    each record meets only the few versions of its day. Records older than
    every version get null.
    """
    intervals = version_intervals(registry)
    last_day = F.floor(F.lit(int(last_loaded_at.timestamp())) / LOOKUP_GRAIN_SECONDS)
    spans = intervals.select(
        "version", "valid_from", "valid_to",
        F.explode(F.sequence(_lookup_day(F.col("valid_from")),
                             F.coalesce(_lookup_day(F.col("valid_to")), _lookup_day(F.col("valid_from"))))).alias("_day"),
    )
    keyed = records.withColumn("_day", F.least(_lookup_day(F.col(ts_col)), last_day))
    ts = F.col(ts_col)
    cond = (
        (keyed["_day"] == spans["_day"])
        & (ts >= spans["valid_from"])
        & (spans["valid_to"].isNull() | (ts < spans["valid_to"]))
    )
    # Spans hold one row per version and day of the registry's history, a size
    # bounded by that history, so they are broadcast and records never shuffle by day.
    joined = keyed.join(spans, cond, "left")
    return joined.select(*[keyed[c] for c in records.columns], spans["version"].alias("registry_version"))


def read_registry_documents(spark, path: str) -> DataFrame:
    """Registry versions published as JSON files, one document per file named ``<version>.json``.

    A file's modification time is taken as the version's ``loaded_at``; the
    rows have the shape of a registry table (``version, loaded_at, config``).
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("config"), F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )
    version = F.regexp_extract(F.col("_name"), r"^([0-9]+)\.json\z", 1)
    return docs.where(version != "").select(version.cast("bigint").alias("version"), "loaded_at", "config")
