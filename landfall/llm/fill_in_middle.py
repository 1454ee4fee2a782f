"""Fill-in-middle examples: a random middle part of each text moves to its end, so that a model learns to fill gaps.

Cuts are drawn in characters, texts are stored as bytes. A learned rank index leads from
one to the other: line segments predict the byte offset of every character with a
bounded error, and a stored residual of one byte a character makes each prediction exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.llm.arrow_text import slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Residuals fit one signed byte.
MAX_ERROR = 127
#: Characters of a segment before it is checked; segments whose error is too large are halved.
SEGMENT = 1 << 14


def _line(start: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return start + (slope * steps).astype(np.int64)


@dataclass
class RankIndex:
    """The offsets of a growing sequence, as line segments and residuals."""

    first: np.ndarray
    start: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, max_error: int = MAX_ERROR, segment: int = SEGMENT) -> RankIndex:
        """Segments whose lines miss none of ``offsets`` by more than ``max_error`` (at most 127)."""
        first = np.arange(0, len(offsets), segment)
        while True:
            sizes = np.diff(np.append(first, len(offsets)))
            start = offsets[first]
            slope = (offsets[first + sizes - 1] - start) / np.maximum(sizes - 1, 1)
            steps = np.arange(len(offsets)) - np.repeat(first, sizes)
            residual = offsets - _line(np.repeat(start, sizes), np.repeat(slope, sizes), steps)
            wide = np.maximum.reduceat(np.abs(residual), first) > max_error
            if not wide.any():
                return cls(first, start, slope, residual.astype(np.int8))
            first = np.union1d(first, (first + sizes // 2)[wide])

    def offset(self, rank: np.ndarray) -> np.ndarray:
        """The exact offsets at some places of the sequence."""
        segment = np.searchsorted(self.first, rank, "right") - 1
        return _line(self.start[segment], self.slope[segment], rank - self.first[segment]) + self.residual[rank]


def _reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, rows = utf8(batch.column("text"))
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        index, first = RankIndex.fit(characters), np.searchsorted(characters, rows[:-1])
        ends = [index.offset(first + batch.column(c).to_numpy()) for c in ("prefix_chars", "cut")]
        text, output = data.tobytes(), []
        for form, a, b, c, d in zip(batch.column("form").to_pylist(), rows[:-1], *ends, rows[1:]):
            prefix, middle, suffix = text[a:b], text[b:c], text[c:d]
            if form == "psm":
                output.append(b"<P>%b<S>%b<M>%b" % (prefix, suffix, middle))
            elif form == "spm":
                output.append(b"<S>%b<P>%b<M>%b" % (suffix, prefix, middle))
            else:
                output.append(text[a:d])
        yield batch.drop_columns(["text", "cut"]).append_column("output", pa.array(output, pa.binary()).cast(pa.string()))


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut at two places drawn from a hash of ``seed`` and
    the id. Of these, ``suffix_first_percent`` put the suffix first (form ``spm``), the
    others the prefix (``psm``). The rest, empty texts and texts that hold a
    marker stay ``plain``, with null counts. ``n`` is the length in characters. A null text is empty, a
    null id is drawn for like an empty one, and rows that repeat an id keep a row
    each. Only ``doc_id`` and ``text`` are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    cuts = [d % (F.col("n") + 1) for d in draw[:2]]
    drawn = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("n", F.length("text").cast("long"))
        .select(
            "doc_id", "text", "n",
            F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
            F.least(*cuts).alias("prefix_chars"),
            F.greatest(*cuts).alias("cut"),
        )
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = F.when(F.col("form") != "plain", F.col("prefix_chars"))
    return (
        drawn.withColumn("middle_chars", F.col("cut") - F.col("prefix_chars"))
        .mapInArrow(_reorder, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
        .select("doc_id", "n", "form", cut.alias("prefix_chars"), F.when(cut.isNotNull(), F.col("middle_chars")).alias("middle_chars"), "output")
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def fill_in_middle_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fill-in-middle example of every document, and the text rebuilt from it, as digests."""
    made = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
         sha256('1:' || coalesce(CAST(doc_id AS VARCHAR), '')) AS digest
  FROM documents
), numbers AS (
  SELECT *, CAST('0x' || digest[1:8] AS BIGINT) % (n + 1) AS a, CAST('0x' || digest[9:16] AS BIGINT) % (n + 1) AS b,
         CAST('0x' || digest[17:24] AS BIGINT) % 100 AS c, CAST('0x' || digest[25:32] AS BIGINT) % 100 AS d
  FROM drawn
), cut AS (
  SELECT *, least(a, b) AS x, greatest(a, b) AS y,
         CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR c >= 90 THEN 'plain' WHEN d < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM numbers
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN x END AS prefix_chars,
       CASE WHEN form != 'plain' THEN y - x END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
         WHEN 'psm' THEN '<P>' || substr(text, 1, x) || '<S>' || substr(text, y + 1) || '<M>' || substr(text, x + 1, y - x)
         ELSE '<S>' || substr(text, y + 1) || '<P>' || substr(text, 1, x) || '<M>' || substr(text, x + 1, y - x) END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
"""
