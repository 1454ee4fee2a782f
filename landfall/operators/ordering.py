"""Running maxima over a global arrival order, computed in parallel.

Watermarks and lateness rules compare each record with the greatest event
time of all records that arrived before it. A window over the whole input
would run in one task, so the arrival order is cut into time slices of the
arrival clock: each slice computes its own running maximum in parallel, and a
small table of per-slice maxima carries the maximum of all earlier slices. Busy
slices are cut further by their number of records, so a burst is spread over
many tasks and the small table has a row for some hundred thousand records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import scratch_path

SLICE_SECONDS = 60
SLICE_RECORDS = 200_000


def arrival_slice(arrival_ts: Column, slice_seconds: int = SLICE_SECONDS) -> Column:
    """Index of the arrival-clock slice a record falls in."""
    return F.floor(F.unix_micros(arrival_ts) / (slice_seconds * 1_000_000))


def with_earlier_max(
    df: DataFrame,
    value_col: str,
    order_cols: Sequence[str],
    out_col: str,
    inclusive: bool = False,
    slice_seconds: int = SLICE_SECONDS,
    slice_records: int = SLICE_RECORDS,
    stored: bool = False,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over records before each one in arrival order.

    ``order_cols`` define the arrival order and must start with the arrival
    timestamp. With ``inclusive`` the record itself counts. Null values are
    ignored; the result is null when no earlier record has a value.

    The rows are read several times, so they are first written below the checkpoint
    folder, unless ``stored`` says that they come from a table as they are. That way messages are parsed once.
    """
    if not stored:
        path = scratch_path(df.sparkSession, "arrivals")
        df.write.parquet(path)
        df = df.sparkSession.read.schema(df.schema).parquet(path)
    arrival, width = F.unix_micros(F.col(order_cols[0])), slice_seconds * 1_000_000
    coarse = arrival_slice(F.col(order_cols[0]), slice_seconds)
    busy = (
        df.groupBy(coarse.alias("_coarse")).agg(F.ceil(F.count("*") / slice_records).alias("_cuts"))
        .where("_cuts > 1")
    )
    part = F.floor(F.pmod(arrival, F.lit(width)) * F.coalesce("_cuts", F.lit(1)) / width)
    sliced = (
        df.withColumn("_coarse", coarse).join(busy, "_coarse", "left")
        .withColumn("_slice", F.struct("_coarse", part.alias("part"))).drop("_coarse", "_cuts")
    )
    per_slice = sliced.groupBy("_slice").agg(F.max(value_col).alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("_slice", F.max("_slice_max").over(before).alias("_carry"))
    upto = 0 if inclusive else -1
    within = Window.partitionBy("_slice").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    local = sliced.withColumn("_within", F.max(value_col).over(within))
    joined = local.join(carry, "_slice", "left")
    return joined.withColumn(out_col, F.greatest("_carry", "_within")).drop("_slice", "_carry", "_within")
