"""Find passages that repeat across a corpus, for indexes that each hold a part of it.

Every window of a text is sent to the index of its anchor, the run of elements in
it with the least hash. Equal windows have equal anchors, so they meet, and
neighbouring windows mostly share one, so they travel as one passage. Anchors that
stand at one place of the corpus only need no index. They are told by a filter of
fixed size, whose mistakes cost work and never change a result. Equal passages are
counted before they are sent, so that many copies are one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from landfall.llm.arrow_text import slices, span_hashes
from landfall.session import scratch_path

FILTER_BITS = 1 << 26
#: Text of one index, unless a single anchor has more.
INDEX_BYTES = 3 << 20
SLICE_BYTES = 2 << 20

#: Reads a column of texts: bytes, where elements start and end in them, values to hash, and the first element of each row.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: For passages, their counts and least document ids: number of the passage, first and last window, and the least id that holds them.
Indexer = Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def anchored(values: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, the first window's start and the number of windows."""
    if len(values) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(values) - gram + 1)
    hashes = span_hashes(values, starts, starts + gram)
    least, place, span, width = hashes, starts.astype(np.int32), 1, window - gram + 1
    while span < width:
        step = min(span, width - span)
        right = least[step:] < least[:-step]
        place, least = np.where(right, place[step:], place[:-step]), np.where(right, least[step:], least[:-step])
        span += step
    inside = np.zeros(len(values) + 1, np.int8)
    long = np.diff(offsets) >= window
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - window + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside[:len(place)], dtype=np.int8))
    new = np.flatnonzero(np.append(True, place[at][1:] != place[at][:-1])[:len(at)])
    return hashes[place[at[new]]].view(np.int64), at[new], np.diff(np.append(new, len(at)))

#: Leaves rows out of a batch.
Picker = Callable[[pa.RecordBatch], pa.RecordBatch]


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A filter of the 64-bit values in the column ``key``: ``hits`` finds all of them, and a few others."""
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1)
    words = (
        keys.groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))).alias("set"))
        .select(F.col("word").cast("int"), "set").toArrow()
    )
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[words["word"].to_numpy()] = words["set"].to_numpy()
    return found


def hits(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values may be in a filter."""
    bit = keys & (FILTER_BITS - 1)
    return (found[bit >> 6] >> (bit & 63) & 1).astype(bool)


def _shared_anchors(docs: DataFrame, read: Reader, window: int, gram: int, pick: Picker) -> np.ndarray:
    """A filter of the anchors that stand at two places or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(map(pick, batches), limit=SLICE_BYTES):
            _, _, _, values, offsets = read(batch.column("text"))
            anchors, counts = np.unique(anchored(values, offsets, window, gram)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], ["anchor", "n"])

    anchors = docs.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return bit_filter(anchors.filter("n > 1").select(F.col("anchor").alias("key")))


def spans_of(docs: DataFrame, read: Reader, index: Indexer, window: int, gram: int, pick: Picker = lambda batch: batch) -> DataFrame:
    """``id``, ``version`` and ``spans`` of the rows of ``docs`` (``id``, ``version``, ``text``) with windows that repeat an earlier text.

    ``spans`` has the first and last starts of these windows. ``pick`` may leave rows out.
    """
    shared = _shared_anchors(docs, read, window, gram, pick)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(map(pick, batches), limit=SLICE_BYTES):
            data, starts, ends, values, offsets = read(batch.column("text"))
            anchors, first, count = anchored(values, offsets, window, gram)
            known = hits(shared, anchors)
            anchors, first, count = anchors[known], first[known], count[known]
            row = np.searchsorted(offsets, first, "right") - 1
            text = data.tobytes()
            passages = [text[a:b] for a, b in zip(starts[first], ends[first + count + window - 2])]
            columns = [batch.column("id").take(pa.array(row)), batch.column("version").take(pa.array(row)), pa.array(first - offsets[row]), pa.array(anchors), pa.array(passages, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "version", "place", "anchor", "passage"])

    path = scratch_path(docs.sparkSession, "passages")
    docs.mapInArrow(cut, "id long, version long, place long, anchor long, passage binary").withColumn("key", F.xxhash64("passage")).write.option("compression", "zstd").parquet(path)
    passages = docs.sparkSession.read.parquet(path)

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        number, first, last, least = index(table["passage"].to_pylist(), table["n"].to_numpy(), table["least"].to_numpy())
        spans = pa.StructArray.from_arrays([pa.array(first), pa.array(last), pa.array(least)], ["first", "last", "least"])
        bounds = np.searchsorted(number, np.arange(table.num_rows + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([table["anchor"].combine_chunks(), table["key"].combine_chunks(), pa.ListArray.from_arrays(pa.array(bounds), spans)], ["anchor", "key", "spans"])

    def indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "passage", SLICE_BYTES // 4):
            anchors = batch.column("anchor").to_numpy()
            new = np.flatnonzero(np.append(not held or anchors[0] != held[-1].column("anchor")[-1].as_py(), anchors[1:] != anchors[:-1]))
            if size >= INDEX_BYTES and len(new):
                yield search(held + [batch.slice(0, new[0])])
                batch, held, size = batch.slice(new[0]), [], 0
            held.append(batch)
            size += batch.column("passage").nbytes
        if held:
            yield search(held)

    contents = passages.groupBy("anchor", "passage").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    found = (
        contents.repartition("anchor").sortWithinPartitions("anchor").withColumn("key", F.xxhash64("passage"))
        .mapInArrow(indexes, "anchor long, key long, spans array<struct<first long, last long, least long>>").filter(F.size("spans") > 0)
    )
    place = F.col("place")
    return (
        passages.select("id", "version", "place", "anchor", "key").join(found, ["anchor", "key"])
        .select("id", "version", F.transform(
            F.filter("spans", lambda s: s["least"] < F.col("id")),
            lambda s: F.struct((s["first"] + place).alias("first"), (s["last"] + place).alias("last")),
        ).alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def with_texts(docs: DataFrame, spans: DataFrame, pick: Picker = lambda batch: batch) -> DataFrame:
    """``id``, ``packed`` and ``spans`` for each row of ``docs`` that ``pick`` leaves in; ``spans`` is null where there are none.

    ``packed`` is the compressed text, for ``unpacked``: whole texts are most of what is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ZstdCompressor(level=3)
        for batch in slices(map(pick, batches)):
            texts = [codec.compress(t.as_py() or b"") for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(texts, pa.binary())], ["id", "version", "packed"])

    packed = docs.mapInArrow(pack, "id long, version long, packed binary")
    return packed.join(spans, ["id", "version"], "left").select("id", "packed", "spans")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, pa.Scalar]]:
    """The id, text and spans of each row of ``repeated_spans``."""
    codec = ZstdDecompressor()
    for batch in batches:
        for id_, text, spans in zip(batch.column("id"), batch.column("packed"), batch.column("spans")):
            yield id_.as_py(), codec.decompress(text.as_py()), spans


def in_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows that end in a text, in batches of about ``limit`` bytes of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def covered(spans: pa.Scalar, size: int, window: int) -> np.ndarray:
    """Which of a text's elements lie in a window that starts within a span."""
    edges = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        np.add.at(edges, spans.values.field("first").to_numpy(), 1)
        np.add.at(edges, spans.values.field("last").to_numpy() + window, -1)
    return np.cumsum(edges[:-1]) > 0
