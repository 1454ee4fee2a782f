"""Benchmark decontamination with a positional inverted index over the documents.

The index is a stored table with one row for each shard of about a megabyte of
text: for every term, the sorted positions at which it stands. A test phrase is
looked up from its rarest term in the shard: the postings of that term, moved
back by the term's place in the phrase, are the candidate starts, and each further
list, rarest first, keeps the starts that it confirms. The same search with some
slack finds phrases whose terms stand near their places.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.llm import arrow_text
from landfall.llm.arrow_text import span_hashes, utf8, words
from landfall.session import scratch_path

WINDOW_WORDS = 10
#: Test text searched for in one pass over the index; more takes more passes.
BLOCK_BYTES = 16 << 20
#: Text of one shard, unless a single document is longer. Indexing a shard takes some forty times as much memory.
SHARD_BYTES = 1 << 20
#: Shards in one file of the index, at most. Up to 4,096 rows of a file are decoded at once, and a shard is one large row.
FILE_SHARDS = 4
slices = partial(arrow_text.slices, limit=SHARD_BYTES)
_GAP = 1 << 10
_CANDIDATES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[ord("0"):ord("9") + 1] = _IS_WORD[ord("a"):ord("z") + 1] = _IS_WORD[128:] = True

#: Columns of numbers stored as bytes: Spark copies these whole, but arrays number by number, in more time and memory.
_POSTINGS = {"terms": np.int64, "ends": np.int32, "positions": np.int32}
_INDEX = """shard string, doc_ids array<long>, n_words array<long>, first array<long>,
            terms binary, ends binary, positions binary"""
_MATCHES = "shard string, place long, doc_id long, n_words long, hits array<struct<item_id string, first long, last long>>"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The term of every word, and the number of the first word of each row."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = words(data, offsets, _IS_WORD)
    return span_hashes(data, starts, ends).view(np.int64), first


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def store_index(docs: DataFrame) -> DataFrame:
    """Write the index of all words of ``docs`` below the checkpoint folder and return it as a table.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, first = _terms(batch.column("text"))
            n_words = np.diff(first)
            row = np.repeat(np.arange(len(n_words)), n_words)
            order = np.argsort(terms, kind="stable")
            distinct, begins = np.unique(terms[order], return_index=True)
            documents = [batch.column("doc_id"), n_words, first[:-1] + np.arange(len(n_words)) * _GAP]
            postings = [distinct, np.append(begins[1:], len(terms)) if len(terms) else begins, order + row[order] * _GAP]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), *map(_list, documents),
                 *(pa.array([values.astype(kind).tobytes()]) for values, kind in zip(postings, _POSTINGS.values()))],
                ["shard", "doc_ids", "n_words", "first", *_POSTINGS],
            )

    path = scratch_path(docs.sparkSession, "postings")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _INDEX).write.option("maxRecordsPerFile", FILE_SHARDS).parquet(path)
    return docs.sparkSession.read.parquet(path)


@dataclass
class Phrases:
    """Windows of consecutive words of test items, in groups of equal length."""

    items: list[str]
    windows: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list, size: int) -> Phrases:
        terms, first = _terms(pa.array([r["text"] for r in rows], pa.large_string()))
        by_length: dict[int, tuple[list, list]] = {}
        for i, (start, end) in enumerate(zip(first[:-1], first[1:])):
            if length := min(size, end - start):
                found = np.lib.stride_tricks.sliding_window_view(terms[start:end], length)
                owners, windows = by_length.setdefault(int(length), ([], []))
                owners.append(np.full(len(found), i))
                windows.append(found)
        return cls([r["item_id"] or "" for r in rows], [(np.concatenate(o), np.concatenate(w)) for o, w in by_length.values()])


def _search(owners, windows, terms, ends, keys, slack) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of windows in a shard: the item of each, its first and its last position.

    ``keys`` holds every posting as term number and position, sorted.
    """
    place = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    here = (terms[place] == windows).all(axis=1)
    owners, place = owners[here], place[here]
    begins = np.concatenate([[0], ends[:-1]])
    counts = (ends - begins)[place]
    order = np.argsort(counts, axis=1, kind="stable")
    rarest = np.take_along_axis(counts, order[:, :1], axis=1)[:, 0]
    cuts = np.flatnonzero(np.diff(np.cumsum(rarest) // _CANDIDATES)) + 1
    for part in np.split(np.arange(len(owners)), cuts):
        n = rarest[part]
        window = np.repeat(part, n)
        at = place[part, order[part, 0]]
        posting = np.repeat(begins[at] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        low = high = keys[posting] & 0xFFFFFFFF
        start = low - order[window, 0]
        for k in range(1, windows.shape[1]):
            offset = order[window, k]
            wanted = (place[window, offset].astype(np.int64) << 32) + start + offset
            found = keys[np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)]
            near = np.abs(found - wanted) <= slack
            window, start, position = window[near], start[near], found[near] & 0xFFFFFFFF
            low, high = np.minimum(low[near], position), np.maximum(high[near], position)
        yield owners[window], low, high


def _matches(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    def shard(row: dict) -> pa.RecordBatch:
        terms, ends, first, n_words = (np.array(row[c], np.int64) for c in ("terms", "ends", "first", "n_words"))
        keys = (np.repeat(np.arange(len(terms)), np.diff(ends, prepend=0)) << 32) + row["positions"]
        found = [np.zeros((3, 0), np.int64)]
        if len(terms):
            found += [np.stack(x) for owners, windows in phrases.windows for x in _search(owners, windows, terms, ends, keys, slack)]
        item, low, high = np.concatenate(found, axis=1)
        order = np.lexsort((low, item))
        item, low, high = item[order], low[order], high[order]
        doc = np.searchsorted(first, low, "right") - 1
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (low[1:] > high[:-1] + 1)
        runs = np.flatnonzero(new)
        item, low, doc = item[runs], low[runs], doc[runs]
        high = np.maximum.reduceat(high, runs) if len(runs) else high
        order = np.argsort(doc, kind="stable")
        hits = pa.StructArray.from_arrays(
            [pa.array([phrases.items[i] for i in item[order]], pa.string()), pa.array((low - first[doc])[order]), pa.array((high - first[doc])[order])],
            ["item_id", "first", "last"],
        )
        bounds = np.searchsorted(doc[order], np.arange(len(first) + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([row["shard"]] * len(first), pa.string()), pa.array(np.arange(len(first))), pa.array(row["doc_ids"], pa.int64()),
             pa.array(n_words), pa.ListArray.from_arrays(pa.array(bounds), hits)],
            ["shard", "place", "doc_id", "n_words", "hits"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                numbers = {k: row[k].values.to_numpy(zero_copy_only=False) for k in ("n_words", "first")}
                numbers |= {k: np.frombuffer(row[k].as_buffer(), kind) for k, kind in _POSTINGS.items()}
                yield shard({"shard": row["shard"].as_py(), "doc_ids": row["doc_ids"].as_py()} | numbers)

    return index.mapInArrow(run, _MATCHES)


def find_phrases(index: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """One row per indexed document: ``doc_id``, ``n_words`` and ``hits``, the runs of words that hold test phrases.

    A phrase is ``size`` consecutive words of an item, or all words of a shorter
    one; an item without words has none. With ``slack``, a phrase also matches
    where each term stands within so many words of its place. Items without an
    id are named by the empty string. Documents that repeat an id keep a row each.
    """
    if size + 2 * slack >= _GAP:
        raise ValueError(f"phrases and slack may span at most {_GAP} words")
    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _matches(index, Phrases.of(rows, size), slack)
        found = part if found is None else found.union(part)
    if blocks > 1:
        found = found.groupBy("shard", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits")
        )
    return found.select("doc_id", "n_words", "hits")


def words_in(hits: Column) -> Column:
    """How many words lie in at least one of the runs."""
    runs = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["last"].alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))

    def add(seen: Column, run: Column) -> Column:
        new = F.greatest(F.lit(0), run["last"] - F.greatest(seen["end"], run["first"] - 1))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], run["last"]).alias("end"))

    return F.aggregate(runs, start, add, lambda seen: seen["n"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how many of its words repeat test items, and which items.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of the items. Null texts have no words.
    """
    names = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return (
        find_phrases(store_index(docs), items)
        .withColumn("items", names)
        .select(
            "doc_id", "n_words", words_in(F.col("hits")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no phrase of a test item; all columns as they are.

    The text alone decides, so documents are told apart by a 64-bit hash of it; ids may be null or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contamination(texts, items).filter("contaminated").select(F.col("doc_id").alias("found_hash"))
    return docs.join(found, F.xxhash64(docs["text"]) == found["found_hash"], "left_anti")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it repeats."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
