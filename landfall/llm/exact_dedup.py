"""Exact deduplication: documents whose text is equal once white space is taken out.

Documents are grouped by a 128-bit content hash together with the text itself,
so two texts that share a hash by chance stay apart. Spark adds the copies that
one task holds together before the shuffle, so that a text with very many copies
reaches its group as one row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def content_hash(text: Column) -> Column:
    """The 128-bit hash that texts are first grouped by."""
    return F.unhex(F.md5(text))


def one_row_each(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each value of ``key`` in the column ``key`` of ``kept``; all columns as they are."""
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _rows(docs: DataFrame, hash_of) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("original")).select(
        "doc_id",
        F.length("original").alias("n_chars"),
        F.regexp_replace("original", WHITE_SPACE, "").alias("content"),
    ).withColumn("hash", hash_of(F.col("content")))


def _groups(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("hash", "content")
        .agg(F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("rank"))).alias("best"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "best.n_chars", F.bitwise_not("best.rank").alias("keep_id"), "group_size")
    )


def exact_groups(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """One row per document: the document of its group that stays, and the size of the group.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. The row
    with the longest original text stays, then the one with the smallest id; a
    row without an id stays only if no other row can. A null text counts as
    empty, and all empty texts are one group. Rows that repeat an id are judged
    alike, each with a row of its own in the result.
    """
    rows = _rows(docs, hash_of)
    groups = _groups(rows).drop("n_chars")
    return (
        rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The documents that stay when each group of equal texts keeps one; all columns as they are.

    One row of each group stays, also where ids are null or repeated.
    """
    original = F.coalesce("text", F.lit(""))
    content = F.sha2(F.regexp_replace(original, WHITE_SPACE, ""), 256)
    key = F.struct(content.alias("content"), F.length(original).alias("n_chars"), F.col("doc_id").alias("id"))
    kept = _groups(_rows(docs, content_hash)).select(
        F.struct(F.col("text_sha256").alias("content"), "n_chars", F.col("keep_id").alias("id")).alias("key")
    )
    return one_row_each(docs, key, kept)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       sha256(content) AS text_sha256
FROM rows
WINDOW best AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""
