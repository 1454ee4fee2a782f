"""Topic dumps and configuration tables stored as Parquet.

Message tables hold what a broker delivered: an envelope of partition,
offset, key, value and broker time. A redelivered record repeats its
partition and offset, so jobs deduplicate on that position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

RECORD_POSITION = ("partition_id", "record_offset")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the named envelope columns of a message table."""
    return read_table(spark, root, name).select(*columns)


def distinct_records(df: DataFrame, keys: Sequence[str] = RECORD_POSITION) -> DataFrame:
    """One row per source position; redelivered copies are exact, so any copy serves.

    On a stream the positions seen so far are kept as state without a time limit: a record is
    never dropped for being late, and a copy counts once however late it comes.
    """
    return df.dropDuplicates(list(keys))


def read_message_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored message table as a stream, file by file.

    ``name`` may be a table file or a folder of files. The schema is taken
    from the stored table, as a stream reader requires one up front.
    """
    base = root.rstrip("/")
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob keeps the stream source from treating a single file as its base folder.
    return reader.parquet(f"{base}/{name}.parque[t]")
