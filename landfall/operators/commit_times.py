"""When partitions become due under partition-time commit, computed over history.

The watermark after each record is the greatest event time so far minus a
bound, so it only rises in arrival order. A partition is due with delay
``d`` at the first record, at or after the partition's first row, whose
watermark exceeds ``start + d``. The record that first lifts the watermark
above a threshold ``X`` is the earliest-arriving record with an event time
above ``X + bound``. Event times are cut into slices: a small table of
slices (bounded by the time span, not the row count) gives the earliest
arrival over all later slices, and a join on each threshold's own slice
settles the records that share it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_SLICE_MS = 60_000


def partition_due_times(
    rows: DataFrame,
    partition_cols: Sequence[str],
    time_col: str,
    arrival_order: Sequence[str],
    start_ms: Column,
    watermark_delay_ms: int,
    delays: Mapping[str, int],
) -> DataFrame:
    """Per partition: ``first_arrival`` and, per named delay, the arrival time it becomes due (null if never).

    ``rows`` carry the partition columns, an epoch-ms ``time_col`` and the
    arrival order columns, the first of which is the arrival timestamp.
    """
    keys = list(partition_cols)
    # The rows feed several branches below; write the few columns needed once
    # to the checkpoint folder instead of re-reading and re-parsing per branch.
    rows = rows.select(*keys, time_col, *arrival_order).checkpoint()
    arrival = F.struct(*[F.col(c) for c in arrival_order])
    firsts = rows.groupBy(*keys).agg(F.min(arrival).alias("_first")).withColumn("_start", start_ms)

    thresholds = None
    for name, delay in delays.items():
        t = firsts.select(*keys, F.lit(name).alias("_delay"), (F.col("_start") + delay + watermark_delay_ms).alias("_x"))
        thresholds = t if thresholds is None else thresholds.unionByName(t)
    thresholds = thresholds.withColumn("_slice", F.floor(F.col("_x") / TIME_SLICE_MS))

    timed = rows.select(F.floor(F.col(time_col) / TIME_SLICE_MS).alias("_slice"), F.col(time_col).alias("_t"), arrival.alias("_arr"))
    slices = (
        timed.groupBy("_slice").agg(F.min("_arr").alias("_slice_first"))
        .unionByName(thresholds.select("_slice", F.lit(None).alias("_slice_first")), allowMissingColumns=True)
        .groupBy("_slice").agg(F.min("_slice_first").alias("_slice_first"))
    )
    later = Window.orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = slices.select("_slice", F.min("_slice_first").over(later).alias("_after"))

    same_slice = (
        thresholds.join(timed, "_slice").where(F.col("_t") > F.col("_x"))
        .groupBy(*keys, "_delay").agg(F.min("_arr").alias("_here"))
    )
    crossing = (
        thresholds.join(after, "_slice", "left")
        .join(same_slice, [*keys, "_delay"], "left")
        .select(*keys, "_delay", F.least("_here", "_after").alias("_cross"))
    )
    due = crossing.join(firsts, keys).select(
        *keys, "_delay",
        F.when(F.col("_cross").isNotNull(), F.greatest("_cross", "_first").getField(arrival_order[0])).alias("_due"),
    )
    per_delay = due.groupBy(*keys).agg(*[F.max(F.when(F.col("_delay") == n, F.col("_due"))).alias(n) for n in delays])
    return firsts.select(*keys, F.col("_first").getField(arrival_order[0]).alias("first_arrival")).join(per_delay, keys, "left")
