"""Remove long byte strings that stand anywhere else in the corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from landfall.llm.arrow_text import utf8
from landfall.llm.passages import covered, in_batches, spans_of, unpacked, with_texts
from landfall.llm.suffix_array import suffix_array

WINDOW_BYTES = 200
ANCHOR_BYTES = 32

_ANY = -(2**63)
_LAST_ID = 2**63 - 1


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    places = np.arange(len(data) + 1)
    return data, places[:-1], places[1:], data, offsets


def _elsewhere(window: int):
    """An index that finds the windows of some passages that stand at two places or more."""

    def index(passages: list[bytes], counts: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(passages), np.uint8)
        sizes = np.fromiter(map(len, passages), np.int64, len(passages))
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(passages)), sizes)
        order = suffix_array(data.astype(np.int64) + 1)
        order = order[order + window <= ends[owner[order]]]
        a, b = order[:-1], order[1:]
        pair = np.arange(len(a))
        for k in range(0, window, 8):  # eight bytes at a time, the last ones again where the window is no multiple
            k = min(k, window - 8)
            eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
            pair = pair[eight[a[pair] + k] == eight[b[pair] + k]]
        repeated = np.zeros(len(data) + 1, bool)
        repeated[a[pair]] = repeated[b[pair]] = True
        begins = np.flatnonzero((np.arange(len(data)) + window <= ends[owner]) & (repeated[:-1] | (counts[owner] > 1)))
        number, start = owner[begins], begins - (ends - sizes)[owner[begins]]
        new = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (start[1:] != start[:-1] + 1))[:len(number)])
        last = start[np.append(new[1:], len(start)) - 1] if len(new) else start
        return number[new], start[new], last, np.full(len(new), _ANY)

    return index


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if it lies in ``window`` bytes (8 or more) of one text that also
    start at any other place, in the same text too; the input decides, not what
    is left of it. Null texts are empty. Only ``doc_id`` and ``text`` are read;
    rows that repeat an id keep a row each.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"), F.xxhash64("text").alias("version"), "text")

    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for id_, text, spans in unpacked(batches):
            data = np.frombuffer(text, np.uint8)
            gone = covered(spans, len(data), window)
            runs = (np.diff(gone.astype(np.int8), prepend=0) > 0).sum()
            yield id_, len(data), int(gone.sum()), int(runs), data[~gone].tobytes()

    cleaned = with_texts(rows, spans_of(rows, _read, _elsewhere(window), window, anchor)).mapInArrow(
        lambda batches: in_batches(clean(batches), schema), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cleaned.select(F.nullif("id", F.lit(_LAST_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps when byte strings that stand elsewhere are removed, as a digest."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
