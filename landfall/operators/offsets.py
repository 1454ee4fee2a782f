"""Completeness checks over topic offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are examined in ranges of this many values, so each window holds at
# most this many rows however large or skewed a partition is.
OFFSET_RANGE = 1 << 20


def offset_gaps(df: DataFrame, partition_col: str, offset_col: str, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of missing offsets strictly between each partition's least and greatest offset.

    Gaps inside a fixed offset range come from a window over that range; gaps
    across ranges come from the per-range least and greatest offsets, a table
    whose size is the offset span divided by ``range_size``.
    """
    part, off = F.col(partition_col), F.col(offset_col)
    ranged = df.select(part, off, F.floor(off / range_size).alias("_range")).repartition(partition_col, "_range")
    offsets = ranged.dropDuplicates([partition_col, "_range", offset_col])
    within = Window.partitionBy(partition_col, "_range").orderBy(offset_col)
    inner = (
        offsets.withColumn("_next", F.lead(offset_col).over(within))
        .where(F.col("_next") - off > 1)
        .select(part, (off + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    ranges = offsets.groupBy(partition_col, "_range").agg(F.min(offset_col).alias("_lo"), F.max(offset_col).alias("_hi"))
    across = Window.partitionBy(partition_col).orderBy("_range")
    outer = (
        ranges.withColumn("_next_lo", F.lead("_lo").over(across))
        .where(F.col("_next_lo") - F.col("_hi") > 1)
        .select(part, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(outer)
    return gaps.select(partition_col, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))
