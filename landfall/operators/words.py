"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.text import java_split, space_tokens
from landfall.operators.ordering import arrival_slice

WHITESPACE = "[ \t\r\n]"


def explode_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per space-separated token with its 0-based position; null lines give none."""
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.posexplode(space_tokens(F.col(line_col))).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast("int"))


def explode_whitespace_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token split at each white-space character, trailing empty tokens dropped."""
    return lines.select(
        *[c for c in lines.columns if c != line_col],
        F.explode(java_split(F.col(line_col), WHITESPACE)).alias("word"),
    )


def word_totals(tokens: DataFrame) -> DataFrame:
    """Total per word, combined partially on each task before the shuffle."""
    return tokens.groupBy("word").agg(F.count("*").alias("total"))


def running_counts(tokens: DataFrame, order_cols: list[str], out_col: str = "running_total") -> DataFrame:
    """Per token, how many tokens of the same word came at or before it in ``order_cols`` order.

    ``order_cols`` start with the arrival time. The count runs per word and
    arrival-time slice, plus the count of that word in all earlier slices, so
    a very frequent word is spread over as many tasks as it has slices.
    """
    sliced = tokens.withColumn("_slice", arrival_slice(F.col(order_cols[0])))
    within = Window.partitionBy("word", "_slice").orderBy(*order_cols)
    local = sliced.withColumn("_n", F.row_number().over(within))
    per_slice = sliced.groupBy("word", "_slice").agg(F.count("*").alias("_c"))
    earlier = Window.partitionBy("word").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_slice.select("word", "_slice", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_prior"))
    joined = local.join(prior, ["word", "_slice"])
    return joined.withColumn(out_col, (F.col("_prior") + F.col("_n")).cast("bigint")).drop("_slice", "_n", "_prior")


def top_words(totals: DataFrame, k: int, exclude_empty: bool = True) -> DataFrame:
    """The ``k`` words with the greatest totals, ties by word in byte order, ranked from 1."""
    ranked = totals.where(F.col("word") != "") if exclude_empty else totals
    top = ranked.orderBy(F.col("total").desc(), F.col("word").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("word").asc())).cast("int").alias("rank"),
        "word", "total",
    )


def sliding_counts(tokens: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    """Counts per word in sliding windows of ``time_col``."""
    windowed = tokens.groupBy(F.window(time_col, size, slide).alias("w"), "word").agg(F.count("*").alias("count"))
    return windowed.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
    )
