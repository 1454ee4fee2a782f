"""Remove runs of words that an earlier document already holds, found with FM-indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.llm.arrow_text import slices, span_hashes, utf8, words
from landfall.llm.fm_index import FmIndex
from landfall.llm.passages import bit_filter, covered, hits, in_batches, spans_of, unpacked, with_texts
from landfall.session import scratch_path

WINDOW_WORDS = 13
ANCHOR_WORDS = 4

_LAST_ID = 2**63 - 1
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts in which all white space is one blank."""
    data, offsets = utf8(column)
    blank = ~_IS_WORD[data]
    keep = np.append(True, ~(blank[1:] & blank[:-1]))[:len(data)]
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    data = np.where(blank, np.uint8(32), data)[keep]
    starts, ends, first = words(data, np.append(0, np.cumsum(keep))[offsets], _IS_WORD)
    return data, starts, ends, span_hashes(data, starts, ends), first


def _earlier(window: int):
    """An index that finds, for every window of some passages, the least document id that holds it."""

    def index(passages: list[bytes], counts: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        _, _, _, values, first = _read(pa.array(passages, pa.large_binary()))
        sizes = np.diff(first)
        owner = np.repeat(np.arange(len(passages)), sizes)
        text = np.ones(len(values) + len(passages), np.int64)  # a 1 ends each passage
        place = np.arange(len(values)) + owner
        text[place] = np.unique(values, return_inverse=True)[1] + 2
        fm = FmIndex(text)
        begins = np.flatnonzero(np.arange(len(values)) + window <= first[owner + 1])
        low, high = fm.windows(text, place[begins], window)
        ids = np.full(len(text) + 1, _LAST_ID)
        ids[place] = least[owner]
        ids = np.append(ids[fm.starts], _LAST_ID)
        earliest = least[owner[begins]]
        shared = np.flatnonzero(high - low > 1)
        if len(shared):
            rows, which = np.unique(low[shared], return_inverse=True)
            bounds = np.empty((len(rows), 2), np.int64)
            bounds[which, 0], bounds[which, 1] = low[shared], high[shared]
            earliest[shared] = np.minimum.reduceat(ids, bounds.ravel())[::2][which]
        number, start = owner[begins], begins - first[owner[begins]]
        new = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (earliest[1:] != earliest[:-1]))[:len(number)])
        return number[new], start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start, earliest[new]

    return index


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay joined by blanks.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller id; the input decides, not what is left of it. A
    document without an id comes after all others. Null texts have no words.
    Only ``doc_id`` and ``text`` are read; rows that repeat an id keep a row each.

    Only the first document of each text is searched, since its copies lose every window they
    have, and only texts that have something to lose are shuffled. Two filters
    of fixed size tell these apart; their mistakes cost work and never change a result.
    """
    digest = F.md5(F.coalesce("text", F.lit("")))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64("text").alias("version"), "text",
    ).select("*", F.xxhash64("id", digest).alias("key"))
    firsts = bit_filter(rows.groupBy(digest.alias("digest")).agg(F.min("id").alias("id")).select(F.xxhash64("id", "digest").alias("key")))

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("key").to_numpy()

    def first_of_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(hits(firsts, keys(batch))))

    path = scratch_path(docs.sparkSession, "repeated-words")
    spans_of(rows, _read, _earlier(window), window, anchor, first_of_text).write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    touched = bit_filter(spans.select(F.xxhash64("id", "version").alias("key")))
    rows = rows.withColumn("span_key", F.xxhash64("id", "version"))

    def has_spans(batch: pa.RecordBatch) -> np.ndarray:
        return hits(firsts, keys(batch)) & hits(touched, batch.column("span_key").to_numpy())

    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            rest = batch.filter(pa.array(~has_spans(batch)))
            copies = ~hits(firsts, keys(rest))
            for id_, text, copy in zip(rest.column("id").to_pylist(), rest.column("text").cast(pa.large_binary()), copies.tolist()):
                found = (text.as_py() or b"").split()
                gone = copy and len(found) >= window
                yield id_, len(found), len(found) if gone else 0, "" if gone else b" ".join(found).decode()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for id_, text, spans in unpacked(batches):
            found = text.split()
            gone = covered(spans, len(found), window)
            kept = [w for w, g in zip(found, gone.tolist()) if not g] if gone.any() else found
            yield id_, len(found), int(gone.sum()), b" ".join(kept).decode()

    output = "id long, n_words long, n_removed long, text string"
    searched = with_texts(rows, spans, lambda batch: batch.filter(pa.array(has_spans(batch))))
    cleaned = searched.mapInArrow(lambda batches: in_batches(clean(batches), schema), output).union(
        rows.mapInArrow(lambda batches: in_batches(leave(batches), schema), output)
    )
    return cleaned.select(F.nullif("id", F.lit(_LAST_ID)).alias("doc_id"), "n_words", "n_removed", "text")


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps when words that earlier documents hold are removed, as a digest."""
    cleaned = remove_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
