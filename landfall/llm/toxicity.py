"""Toxicity scores of documents, read after disguised words are restored.

Words and word beginnings that labelled toxic documents hold far more often than
others become markers. A document's score is a logistic function of its strongest
marker and of how many it holds, fitted on labelled documents that did not choose
the markers; then all of them choose the final markers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.llm.arrow_text import slices, span_hashes, utf8, words
from landfall.llm.deobfuscation import Restorer, character_costs

#: Labelled documents that the classifier is fitted on, and markers that it keeps, at most.
MAX_LABELLED = 20_000
MAX_MARKERS = 4_096
#: Least log-likelihood ratio (G²) of a marker.
EVIDENCE = 12.0
BEGINNINGS = (4, 5, 6)
STRONG = 2.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = _IS_WORD[128:] = True


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the classifier, never for fitting it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _features(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings (a row each), and the number of the first word of each text."""
    data, offsets = utf8(column)
    data, offsets = restorer.text(_LOWER[data], offsets)
    starts, ends, first = words(data, offsets, _IS_WORD)
    spans = [np.minimum(ends, starts + n) for n in BEGINNINGS] + [ends]
    return np.stack([span_hashes(data, starts, e).view(np.int64) for e in spans]), first


@dataclass
class Scorer:
    """A fitted toxicity classifier."""

    restorer: Restorer
    markers: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """For each text a one, its strongest marker's weight and the log of its number of strong ones."""
        hashes, first = _features(column, self.restorer)
        found = np.zeros((3, len(column)))
        found[0] = 1
        if hashes.size and len(self.markers):
            place = np.minimum(np.searchsorted(self.markers, hashes), len(self.markers) - 1)
            weight = np.where(self.markers[place] == hashes, self.weights[place], 0).max(axis=0)
            filled = np.flatnonzero(np.diff(first))
            found[1, filled] = np.maximum.reduceat(weight, first[filled])
            found[2, filled] = np.log1p(np.add.reduceat((weight >= STRONG).astype(np.int64), first[filled]))
        return found.T

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of the label ``toxic`` for each text."""
        return 1 / (1 + np.exp(-(self.evidence(column) @ self.coefficients)))


def _markers(labelled: DataFrame, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = _features(batch.column("text"), restorer)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))
            row, hashes = np.tile(row, len(hashes)), hashes.ravel()
            order = np.lexsort((row, hashes))
            row, hashes = row[order], hashes[order]
            new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[:len(row)]
            row, hashes = row[new], hashes[new]
            marked = batch.column("toxic").to_numpy(zero_copy_only=False)[row] > 0
            distinct, begins = np.unique(hashes, return_index=True)
            if len(distinct):
                toxic = np.add.reduceat(marked.astype(np.int64), begins)
                clean = np.diff(np.append(begins, len(hashes))) - toxic
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(toxic), pa.array(clean)], ["feature", "toxic", "clean"])

    n_toxic, n_clean = labelled.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    if not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    ratio = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (share * n_toxic))
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (share * n_clean))).otherwise(0)
    )
    found = (
        labelled.select("text", "toxic").mapInArrow(run, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") * n_clean > F.col("clean") * n_toxic) & (F.col("toxic") > 0))
        .withColumn("ratio", ratio).filter(F.col("ratio") >= EVIDENCE)
        .orderBy(F.desc("ratio"), "feature").limit(MAX_MARKERS).toPandas().sort_values("feature")
    )
    weights = np.log((found["toxic"] + 0.5) / (n_toxic + 1)) - np.log((found["clean"] + 0.5) / (n_clean + 1))
    return found["feature"].to_numpy(np.int64), weights.to_numpy(float)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression with a weak pull to zero, by Newton's method."""
    coefficients, pull = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        gradient = x.T @ (y - p) - pull @ coefficients
        coefficients += np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, gradient)
    return coefficients


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Scorer:
    """Learn from up to ``max_labelled`` labelled documents that are not held out, chosen by a hash of their id.

    The character model is counted over all documents. Labels that are null or
    lack a document are not used; without any toxic label every score is low.
    """
    restorer = Restorer(character_costs(docs))
    chosen = (
        labels.filter("toxic IS NOT NULL").filter(~held_out(F.col("doc_id")))
        .select(F.col("doc_id").alias("labelled_id"), "toxic")
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(max_labelled)
    )
    labelled = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("checks")).checkpoint()
    )
    markers, weights = _markers(labelled.filter("NOT checks"), restorer)
    scorer = Scorer(restorer, markers, weights, np.zeros(3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, strongest, number = scorer.evidence(batch.column("text")).T
            yield pa.RecordBatch.from_arrays([pa.array(strongest), pa.array(number), batch.column("toxic").cast(pa.int64())], ["strongest", "number", "toxic"])

    seen = labelled.filter("checks").select("text", "toxic").mapInArrow(run, "strongest double, number double, toxic long").toPandas()
    x = np.column_stack([np.ones(len(seen)), seen["strongest"], seen["number"]])
    scorer.coefficients = _logistic(x, (seen["toxic"] > 0).to_numpy(float)) if len(seen) else np.array([-3.0, 1.0, 1.0])
    scorer.markers, scorer.weights = _markers(labelled, restorer)
    return scorer


def toxicity_scores(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document; a null text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = scorer.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """The documents whose score is below one half; all columns as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(scorer.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return toxicity_scores(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
