"""Typed, current copies of the tables whose changes a feed carries.

Every source table has a copy of its own. Declared columns have declared types;
a column that the feed carries for the first time is added to the copy as text,
since nothing says which values will follow. Each batch is merged by the
source's own order of changes, so replays, copies and late events change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from landfall.functions.json import field_text, key_path, object_map
from landfall.operators.changes import DELETE, read_changes
from landfall.sinks import fs
from landfall.sinks.merge import BUCKET, DELETED, KeyedTable, latest_by

ORDER = "_order"


@dataclass(frozen=True)
class SourceTable:
    """A source table: its name, its key column and its columns with their types, key included."""

    name: str
    key: str
    columns: str
    db: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Replica:
    """Copies of source tables below ``path``, a folder each."""

    def __init__(self, spark: SparkSession, path: str, tables: Sequence[SourceTable], buckets: int = 64) -> None:
        self.spark = spark
        self.tables = {t.name: t for t in tables}
        self.stores = {t.name: KeyedTable(spark, f"{path.rstrip('/')}/{t.name}", [t.key], buckets) for t in tables}

    def _is_source(self) -> Column:
        found = F.lit(False)
        for table in self.tables.values():
            found = found | ((F.col("table_name") == table.name) & (F.lit(table.db is None) | (F.col("db") == table.db)))
        return found

    def _rows(self, events: DataFrame, table: SourceTable, sent: set[str]) -> DataFrame:
        image = F.coalesce("after", "before")
        declared = {f.name: f.dataType for f in table.schema}
        columns = [
            (field_text(image, name) if kind == StringType() else F.try_variant_get(image, key_path(name), kind.simpleString())).alias(name)
            for name, kind in (declared | {name: StringType() for name in sorted(sent - declared.keys())}).items()
        ]
        rows = events.where(F.col("table_name") == table.name).select(
            *columns, F.col("order").alias(ORDER), (F.col("op") == DELETE).alias(DELETED)
        )
        return rows.where(F.col(table.key).isNotNull())

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Merge one batch of change messages into the copies. A batch that was merged before changes nothing."""
        events = read_changes(messages).where(self._is_source()).persist()
        try:
            # One row per table and column name: their number does not grow with the changes.
            sent = events.select("table_name", F.explode(F.map_keys(object_map(F.coalesce("after", "before")))).alias("name"))
            names: dict[str, set[str]] = {}
            for table, name in sent.distinct().collect():
                names.setdefault(table, set()).add(name)
            for table, columns in names.items():
                self.stores[table].merge(self._rows(events, self.tables[table], columns), self._latest(table), batch_id)
        finally:
            events.unpersist()

    def _latest(self, table: str):
        key = self.tables[table].key

        def combine(rows: DataFrame) -> DataFrame:
            return latest_by([key], ORDER, [c for c in rows.columns if c not in (key, BUCKET)])(rows)

        return combine

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow a stream of change messages, going on from ``checkpoint`` after a stop."""
        return (messages.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self, table: str) -> DataFrame:
        """The current rows of one copy; no rows if the feed has not carried the table yet."""
        store = self.stores[table]
        if not fs.exists(self.spark, f"{store.path}/_commits"):
            return self.spark.createDataFrame([], self.tables[table].schema)
        return store.read().drop(ORDER)
