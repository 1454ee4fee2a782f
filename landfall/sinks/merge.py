"""Keyed tables that absorb micro-batches by merging on a key.

Plain Parquet has no MERGE statement, so a keyed table is stored in hash
buckets (``bucket=<n>`` folders). A merge reads only the buckets the batch
touches, combines stored rows with the batch per key, writes the result to a
staging folder and then replaces exactly those buckets with Spark's dynamic
partition overwrite. Deletes are kept as tombstone rows, so an older event
can never bring a deleted key back.

Replays are safe: a commit marker per batch id skips a batch that already
committed, and a batch that failed after staging is finished from its
staged result instead of being merged twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sinks import fs

DELETED = "_deleted"
BUCKET = "bucket"


class KeyedTable:
    """A Parquet table with one row per key, merged batch by batch."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = 64) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def stored(self) -> DataFrame | None:
        if not fs.exists(self.spark, f"{self.path}/_commits"):
            return None
        return self.spark.read.option("mergeSchema", True).parquet(self.path)

    def read(self) -> DataFrame:
        """Current rows: tombstones and storage columns removed."""
        stored = self.stored()
        if stored is None:
            raise FileNotFoundError(f"keyed table {self.path} has no committed batch")
        return stored.where(~F.col(DELETED)).drop(DELETED, BUCKET)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Merge ``rows`` (state-shaped, with a ``_deleted`` flag) into the table.

        ``combine`` turns stored rows plus batch rows into one row per key
        with the same columns; it must be an aggregation by the key.
        """
        marker = f"{self.path}/_commits/batch={batch_id}"
        if fs.exists(self.spark, marker):
            return
        stage = f"{self.path}/_staging/batch={batch_id}"
        made_stage = False
        if not fs.exists(self.spark, f"{stage}/_SUCCESS"):
            incoming = rows.withColumn(BUCKET, self.bucket_of())
            stored = self.stored()
            if stored is not None:
                touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
                # Columns may be new in this batch, or stored and no longer sent.
                incoming = stored.where(F.col(BUCKET).isin(touched)).unionByName(incoming, allowMissingColumns=True)
            merged = combine(incoming).withColumn(BUCKET, self.bucket_of())
            merged.write.mode("overwrite").partitionBy(BUCKET).parquet(stage)
            made_stage = True
        staged = self.spark.read.parquet(stage)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))
        fs.touch(self.spark, marker, str(batch_id))
        if made_stage:
            fs.delete(self.spark, stage, recursive=True)


def latest_by(key: Sequence[str], order: str, columns: Sequence[str],
              extra: Sequence[Column] = ()) -> Callable[[DataFrame], DataFrame]:
    """A combine step keeping, per key, the row with the greatest ``order`` value.

    Aggregated with ``max_by``, which combines partially on each task, so a
    key holding a large share of the rows is not gathered in one task first.
    """

    def combine(df: DataFrame) -> DataFrame:
        kept = [c for c in columns if c not in key]
        out = df.groupBy(*key).agg(F.max_by(F.struct(*kept), F.col(order)).alias("_last"), *extra)
        extra_names = [c for c in out.columns if c not in (*key, "_last")]
        return out.select(*key, "_last.*", *extra_names)

    return combine
