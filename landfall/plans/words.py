"""Word counts over the free-text topic: tokens, running totals, top words, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.words import (
    explode_tokens, explode_whitespace_tokens, running_counts, sliding_counts, top_words as top_k, word_totals,
)
from landfall.session import scratch_path
from landfall.sinks.topics import folder_publisher, read_topic_folder, write_topic_folder
from landfall.sources.tables import distinct_records, read_message_stream, read_messages
from landfall.streaming.words import WORD_COUNT_SEPARATOR, start_word_count_publisher


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct text lines (a redelivered line counts once)."""
    return distinct_records(read_messages(spark, root, "text_lines", ("partition_id", "record_offset", "line", "arrival_ts")))


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each line, split on single spaces."""
    lines = text_lines(spark, root).select("partition_id", "record_offset", "line")
    return explode_tokens(lines)


def publish_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish running word counts as ``word:::total`` messages; the last message per word, read back."""
    target = scratch_path(spark, "word_counts")
    start_word_count_publisher(read_message_stream(spark, root, "text_lines"), folder_publisher(target),
                               scratch_path(spark, "word_counts_checkpoint")).awaitTermination()
    last = spark.read.parquet(target).groupBy("key").agg(F.max_by("value", "batch_id").alias("message"))
    total = F.substring_index("message", WORD_COUNT_SEPARATOR, -1).cast("bigint")
    return last.select(F.col("key").alias("word"), total.alias("total"), "message")


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per token, the word's running total in arrival order."""
    tokens = explode_tokens(text_lines(spark, root))
    out = running_counts(tokens, ["arrival_ts", "partition_id", "record_offset", "pos"])
    return out.select("partition_id", "record_offset", "pos", "word", "running_total")


def top_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words."""
    tokens = explode_tokens(text_lines(spark, root).select("line"))
    return top_k(word_totals(tokens), k)


def sliding_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts in 5-second processing-time windows sliding by 1 second."""
    tokens = explode_whitespace_tokens(text_lines(spark, root).select("line", "arrival_ts"))
    return sliding_counts(tokens, "arrival_ts", "5 seconds", "1 second")


def window_count_payloads(counts: DataFrame) -> DataFrame:
    """Sliding counts as JSON messages keyed by window start and word."""
    payload = F.to_json(
        F.struct(
            F.col("word"), F.col("count"),
            F.unix_millis(F.col("window_start")).alias("window_start"),
            F.unix_millis(F.col("window_end")).alias("window_end"),
        ),
        {"ignoreNullFields": "false"},
    )
    return counts.select(
        F.concat_ws("|", F.unix_millis(F.col("window_start")).cast("string"), F.col("word")).alias("key"),
        payload.alias("value"), "window_start", "word",
    )


def publish_window_counts_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish sliding word counts as JSON messages, read back deduplicated by key."""
    target = scratch_path(spark, "publish_window_counts_json")
    write_topic_folder(window_count_payloads(sliding_word_counts(spark, root)), target)
    back = read_topic_folder(spark, target)
    return back.select("window_start", "word", F.col("value").alias("payload"))


# Reference SQL of the space-split tokens of distinct lines (a common prefix of the queries below).
TOKENS_SQL = """
WITH lines AS (SELECT DISTINCT partition_id, record_offset, line FROM text_lines WHERE line IS NOT NULL),
     split AS (
         SELECT partition_id, record_offset,
                CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(line, ' '), ' ') END AS toks
         FROM lines),
     tokens AS (
         SELECT partition_id, record_offset, unnest(range(len(toks))) AS pos, unnest(toks) AS word FROM split)
"""


# Reference SQL of one row per token.
EXPLODE_WORDS_SQL = TOKENS_SQL + """
SELECT partition_id, record_offset, CAST(pos AS INTEGER) AS pos, word FROM tokens
"""


# Reference SQL of the final word:::total messages.
WORD_TOTALS_SQL = TOKENS_SQL + """
SELECT word, count(*) AS total, word || ':::' || count(*) AS message FROM tokens GROUP BY word
"""


# Reference SQL of the twenty most frequent non-empty words.
TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM (SELECT word, count(*) AS total FROM tokens WHERE word <> '' GROUP BY word ORDER BY total DESC, word LIMIT 20)
"""
