"""Streaming appends into unpartitioned warehouse tables.

Spark's file sink writes each micro-batch and records it in the table
folder's metadata log, so readers of the table see every batch once, also
after a restart from the checkpoint. Partitioned tables that publish
partitions later use :class:`landfall.streaming.commit.PartitionCommitter`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.sinks import fs


def start_table_append(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of rows to an existing Parquet table, matching its columns by position."""
    target_columns = rows.sparkSession.table(table).columns
    aligned = rows.toDF(*target_columns)
    return (aligned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).toTable(table))


def start_current_result(result: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the whole current result of a streaming aggregation below ``path``.

    Each batch writes a folder of its own and then names it as the current one, so
    readers never see half a result and a replay changes nothing.
    """
    spark = result.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch-{batch_id}")
        fs.replace_text(spark, f"{path}/current", f"batch-{batch_id}")

    return (result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_current_result(spark: SparkSession, path: str) -> DataFrame:
    """The result that the last finished batch wrote."""
    return spark.read.parquet(f"{path}/{fs.read_replaced(spark, f'{path}/current')}")
