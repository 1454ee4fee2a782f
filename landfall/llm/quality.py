"""Quality scores from weak labels: heuristics vote, a model of their errors weighs the votes, a linear scorer generalises.

Each heuristic calls a document good or bad or abstains. Expectation-maximisation
over all documents finds how often each of them is right without any true label,
and the chance that a document with given votes is good. Those chances then train
a linear scorer on hashed features of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.session import scratch_path

#: Documents that the scorer is fitted on, at most, and hash buckets of its features.
MAX_FITTED = 20_000
FEATURES = 1 << 12

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "das", "de", "der", "des", "die", "du", "el", "en", "es", "et", "for", "in", "is", "la", "las", "le", "les",
    "los", "of", "on", "que", "the", "to", "un", "und", "une", "von", "with", "y", "zu",
)


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and plain measures of each text that the heuristics vote by; a null text is an empty one."""
    text, words, lines = F.col("text"), F.col("words"), F.col("lines")
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text",
        F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", r"\n+"), lambda x: x != "").alias("lines"),
    )
    return parts.select(
        "doc_id", "text",
        F.size(words).alias("n_words"),
        _share(F.length(text) - F.size(words), F.size(words)).alias("word_length"),
        _share(F.size(F.array_distinct(words)), F.size(words)).alias("distinct"),
        (1 - _share(F.size(F.array_distinct(lines)), F.size(lines))).alias("repeated_lines"),
        _share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'’\-]")), F.length(text)).alias("symbols"),
        _share(F.regexp_count(text, F.lit(r"\p{Lu}")), F.length(text)).alias("capitals"),
        _share(F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))), F.size(words)).alias("common"),
    )


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> list[Column]:
    """One vote for each heuristic over the columns of ``measured``: 1 good, -1 bad, 0 undecided."""
    c = F.col
    return [
        _vote(c("n_words") >= 30, c("n_words") < 5),
        _vote(c("word_length").between(3, 10), (c("word_length") < 2) | (c("word_length") > 15)),
        _vote(c("distinct") >= 0.5, (c("n_words").between(20, 2000)) & (c("distinct") < 0.3)),
        _vote(c("repeated_lines") <= 0.1, c("repeated_lines") > 0.3),
        _vote(c("symbols") <= 0.01, c("symbols") > 0.03),
        _vote(c("capitals") <= 0.1, c("capitals") > 0.3),
        _vote(c("common") >= 0.1, (c("n_words") >= 20) & (c("common") < 0.05)),
    ]


def good_chances(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """The chance that documents with each pattern of votes are good, by expectation-maximisation.

    ``patterns`` has a row for each pattern and a column for each heuristic.
    Heuristics are taken as independent given the truth. At the start a document is
    good unless a heuristic objects: most objections are right, while most praise says little.
    """
    good = 0.9 * 0.1 ** (patterns < 0).sum(axis=1)
    for _ in range(steps):
        odds = np.log(((counts * good).sum() + 1) / ((counts * (1 - good)).sum() + 1)) * np.ones(len(patterns))
        for votes_cast in patterns.T:
            for vote in (-1, 0, 1):
                cast = votes_cast == vote
                given_good = ((counts * good)[cast].sum() + 1) / ((counts * good).sum() + 3)
                given_bad = ((counts * (1 - good))[cast].sum() + 1) / ((counts * (1 - good)).sum() + 3)
                odds[cast] += np.log(given_good / given_bad)
        before, good = good, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def features(text: Column) -> Column:
    """Words reduced to their shape ("Ab3!" is "Aa0!"), once each, and the measures of the text in coarse steps."""
    shape = text
    for pattern, letter in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, pattern, letter)
    steps = [
        F.concat(F.lit(f"{name}:"), F.floor(F.log2(1 + F.col(name)) if name == "n_words" else 10 * F.col(name)).cast("string"))
        for name in ("n_words", "distinct", "repeated_lines", "symbols", "capitals", "common")
    ]
    return F.array_union(F.split(shape, r"\s+"), F.array(*steps))


@dataclass
class Scorer:
    """A fitted quality scorer."""

    hashing: HashingTF
    model: LogisticRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` (the chance that the document is good) and ``good``; null texts are scored as empty ones."""
        hashed = self.hashing.transform(measured(docs).select("doc_id", features(F.col("text")).alias("terms")))
        scored = self.model.transform(hashed).select("doc_id", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
        return scored.withColumn("good", F.col("score") >= 0.5)


def fit(docs: DataFrame, max_fitted: int = MAX_FITTED) -> Scorer:
    """Learn from the votes on all documents; the scorer itself from up to ``max_fitted`` of them, chosen by a hash of the text."""
    names = [f"v{i}" for i in range(len(votes()))]
    voted = measured(docs).withColumns(dict(zip(names, votes())))
    seen = voted.groupBy(*names).agg(F.count("*").alias("n")).toPandas()
    chances = good_chances(seen[names].to_numpy(), seen["n"].to_numpy(float)) if len(seen) else np.zeros(0)
    spark = docs.sparkSession
    rows = [(*map(int, p), float(c)) for p, c in zip(seen[names].to_numpy(), chances)]
    table = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names) + ", chance double")
    share = min(1.0, 4 * max_fitted / max(1, int(seen["n"].sum())))
    drawn = voted.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    chosen = (
        drawn.join(F.broadcast(table), names).select(F.xxhash64("text").alias("draw"), features(F.col("text")).alias("terms"), "chance")
        .orderBy("draw").limit(max_fitted)
    )
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    both = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")),
    ))
    # One row of both labels, so that there is something to fit on when the corpus is empty.
    anchors = spark.createDataFrame([(0, [""], 0.5)], chosen.schema)
    labelled = hashing.transform(chosen.union(anchors)).select("features", both.alias("x")).select("features", "x.label", "x.weight")
    # A model just fitted takes its training data, and the session with it, into every task; one that was stored does not.
    path = scratch_path(spark, "quality_model")
    LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(labelled).save(path)
    return Scorer(hashing, LogisticRegressionModel.load(path))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return fit(docs).score(docs)
