"""Running word counts published as ``word:::total`` messages.

Tokens are counted by a streaming aggregation in update mode; each
micro-batch publishes the new totals of the words it changed, keyed by word,
so the last message per word is its total. The state lives in the query's
checkpoint, so a restart after a failure neither loses nor double-counts
tokens; a replayed batch republishes the same totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.words import explode_tokens
from landfall.sinks.topics import kafka_frame
from landfall.sources.tables import distinct_records

WORD_COUNT_SEPARATOR = ":::"


def word_total_updates(lines: DataFrame) -> DataFrame:
    """Streaming totals per word; copies of a line are dropped by source position."""
    tokens = explode_tokens(distinct_records(lines).select("line"))
    return tokens.groupBy("word").agg(F.count("*").alias("total"))


def start_word_count_publisher(
    lines: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish changed totals each micro-batch through ``publish(frame, batch_id)``.

    ``frame`` has Kafka sink columns: ``key`` = word, ``value`` = ``word:::total``.
    """
    totals = word_total_updates(lines)

    def emit(batch: DataFrame, batch_id: int) -> None:
        message = F.concat_ws(WORD_COUNT_SEPARATOR, F.col("word"), F.col("total").cast("string"))
        publish(kafka_frame(batch, F.col("word"), message), batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def start_window_count_publisher(
    lines: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    time_col: str = "arrival_ts",
    size: str = "5 seconds",
    slide: str = "1 second",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish sliding word counts over the processing clock ``time_col`` as JSON messages.

    Lines are split at each white-space character. In update mode each
    micro-batch publishes the windows it changed, keyed by window start and
    word, so the last message per key holds the window's count. Windows stay open:
    a line from a lagging partition updates the window that it belongs to.
    """
    from landfall.operators.words import explode_whitespace_tokens, sliding_counts
    from landfall.plans.words import window_count_payloads

    tokens = explode_whitespace_tokens(distinct_records(lines).select("line", time_col))
    counts = sliding_counts(tokens, time_col, size, slide)

    def emit(batch: DataFrame, batch_id: int) -> None:
        publish(window_count_payloads(batch).select("key", "value"), batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
