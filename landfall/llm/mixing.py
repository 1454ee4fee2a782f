"""Mix a corpus to target token shares, with documents that belong to several domains in part.

A naive Bayes classifier fitted on labelled documents gives every document its
domain posteriors. Projected gradient descent then fits a nonnegative rate for each
document, so that the expected tokens of each domain, summed over all documents,
meet the targets by least squares. Errors are scaled by what the documents supply
of each domain, so that rare domains need no more steps than others. Spark sums one number a domain in each step; a
document's rate follows from its own posteriors and those sums.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Labelled documents that the classifier is fitted on, at most, and hash buckets of its words.
MAX_LABELLED = 20_000
BUCKETS = 1 << 13
#: A posterior rests on the evidence of so many average words at most, which keeps mixed documents mixed.
EVIDENCE_WORDS = 20
#: Largest difference from a target, as a share of all tokens.
TOLERANCE = 1e-4
#: A domain with a smaller part of the tokens than this, against the most common one, counts as not supplied.
LEAST_SUPPLY = 1e-9
_STEPS_PER_CHECKPOINT = 20

#: Share of tokens that each language should have in the mixed corpus.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def word_buckets(text: Column) -> Column:
    """The hash bucket of each word of a text; null has no words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _constants(values: list[float]) -> Column:
    """An array that Spark folds into one constant."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _sum(buckets: Column, table: Column) -> Column:
    return F.aggregate(buckets, F.lit(0.0), lambda a, b: a + F.get(table, b))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _softmax(values: Column) -> Column:
    raised = F.transform(values, lambda x: F.exp(x - F.array_max(values)))
    return _named(raised, lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))


@dataclass
class Domains:
    """A fitted domain classifier: for each domain a log prior and the log share of each word bucket."""

    names: list[str]
    priors: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(cls, labelled: DataFrame, names: list[str]) -> Domains:
        """Count the words of the rows of ``labelled`` (``text``, ``domain``) whose domain is named."""
        rows = labelled.select("text", "domain").filter(F.col("domain").isin(names)).checkpoint()
        sizes = {r["domain"]: r["n"] for r in rows.groupBy("domain").agg(F.count("*").alias("n")).collect()}
        priors = [math.log((sizes.get(name, 0) + 1) / (sum(sizes.values()) + len(names))) for name in names]
        counts = rows.select("domain", F.explode(word_buckets(F.col("text"))).alias("bucket")).groupBy("bucket").agg(
            *(F.count_if(F.col("domain") == name).alias(f"n{k}") for k, name in enumerate(names))
        )
        table = np.ones((len(names), BUCKETS))
        for bucket, *found in counts.collect():
            table[:, bucket] += found
        return cls(names, priors, np.log(table / table.sum(axis=1, keepdims=True)).tolist())

    def posteriors(self, buckets: Column) -> Column:
        """An array with the probability of each domain for a document's word buckets; without words, the priors."""
        n = F.size(buckets)
        scale = F.least(n, F.lit(EVIDENCE_WORDS)) / F.greatest(n, F.lit(1))
        evidence = [_sum(buckets, _constants(w)) * scale + prior for w, prior in zip(self.weights, self.priors)]
        return _named(F.array(*evidence), _softmax)


def classified(docs: DataFrame, domains: Domains) -> DataFrame:
    """``docs`` with the columns ``n_tokens`` and ``posteriors``, an array in the order of the domains' names."""
    read = _named(word_buckets(F.col("text")), lambda b: F.struct(F.size(b).alias("n_tokens"), domains.posteriors(b).alias("posteriors")))
    return docs.withColumn("posteriors", read).withColumns({"n_tokens": F.col("posteriors.n_tokens"), "posteriors": F.col("posteriors.posteriors")})


def _step(rate: Column, posteriors: Column, errors: list[Column]) -> Column:
    slope = sum((F.get(posteriors, F.lit(k)) * e for k, e in enumerate(errors)), F.lit(0.0))
    return F.greatest(F.lit(0.0), rate - slope)


def fit_rates(weighted: DataFrame, targets: dict[str, float], tolerance: float = TOLERANCE) -> list[list[float]]:
    """Projected gradient descent on rates that start at one.

    ``weighted`` has ``n_tokens`` and ``posteriors``, in the order of ``targets``.
    Returns the scaled errors of the domains' token shares before each step, from
    which ``rates`` finds any document's rate. Goes on until all errors are within
    the tolerance. If steps change them no more, the documents cannot supply the
    targets; a warning then names the shares that were reached.

    The squares are weighted by the inverse of the domains' second moments. With
    these weights a step of length one never overshoots.
    """
    size = len(targets)
    share = [F.col("n_tokens") * F.get("posteriors", F.lit(k)) for k in range(size)]
    moments = [F.sum(share[i] * F.get("posteriors", F.lit(j))) for i in range(size) for j in range(size)]
    total, *squares = weighted.agg(F.sum("n_tokens"), *moments).first()
    if not total:
        return []
    scale = np.linalg.pinv(np.array(squares, float).reshape(size, size) / total, rcond=LEAST_SUPPLY, hermitian=True)
    rated, history, before = weighted.select("n_tokens", "posteriors", F.lit(1.0).alias("rate")), [], None
    while True:
        sums = rated.agg(*(F.sum(F.col("rate") * s) for s in share)).first()
        errors = np.array(sums, float) / total - list(targets.values())
        if np.abs(errors).max() <= tolerance:
            break
        if before is not None and np.allclose(errors, before, rtol=0, atol=tolerance / 1000):
            missed = {n: f"{t + e:.4f} instead of {t:.4f}" for (n, t), e in zip(targets.items(), errors) if abs(e) > tolerance}
            warnings.warn(f"the documents cannot supply the target shares: {missed}", stacklevel=2)
            break
        before = errors
        history.append((scale @ errors).tolist())
        rated = rated.withColumn("rate", _step(F.col("rate"), F.col("posteriors"), [F.lit(e) for e in history[-1]]))
        if len(history) % _STEPS_PER_CHECKPOINT == 0:
            rated = rated.checkpoint()
    return history


def rates(posteriors: Column, history: list[list[float]]) -> Column:
    """The rate that the steps of ``fit_rates`` give a document."""
    if not history:
        return F.lit(1.0)
    steps = F.array(*map(_constants, history))
    size = len(history[0])
    return F.aggregate(steps, F.lit(1.0), lambda r, e: _step(r, posteriors, [F.get(e, F.lit(k)) for k in range(size)]))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], with_text: bool = True) -> DataFrame:
    """All documents with ``n_tokens``, ``posteriors``, ``rate`` and ``copies``; columns of those names are replaced.

    ``labelled`` has ``text`` and ``domain``; ``targets`` maps domains to shares
    of the mixed tokens and is scaled to sum to one. The mixed corpus has as many
    expected tokens as ``docs``. ``rate`` says how often a document is read;
    ``copies`` is a whole number with that mean, drawn from a hash of the id. A
    null text has no tokens and the rate of an average document. The text is read
    and classified a second time if the result shall hold it.
    """
    names = sorted(targets)
    domains = Domains.fit(labelled, names)
    every = classified(docs, domains)
    weighted = every.drop("text").checkpoint()
    history = fit_rates(weighted, {n: targets[n] / sum(targets.values()) for n in names})
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (every if with_text else weighted).withColumn("rate", rates(F.col("posteriors"), history)).withColumn(
        "copies", F.floor(F.col("rate") + draw).cast("int")
    )


def language_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Texts of up to ``max_labelled`` documents that reviewers labelled, chosen by a hash of the id, with their language as the domain."""
    chosen = labels.select(F.col("doc_id").alias("labelled_id")).distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_labelled)
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"), "left_semi").select("text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate at which each document is read for the corpus to meet the language targets."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labelled = language_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    mixed = mix(docs, labelled, LANGUAGE_TARGETS, with_text=False)
    return mixed.select("doc_id", "source", "lang", "n_tokens", "posteriors", "rate", "copies")
