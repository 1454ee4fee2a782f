"""SimHash near-deduplication: fingerprints within a few bits of each other, found with BK-trees.

Equal fingerprints are one node. Two fingerprints that differ in at most r bits
agree in at least two of r + 2 blocks of bits, so each pair of blocks names a
shard for every fingerprint, and near fingerprints meet in some shard. A shard's
fingerprints form a BK-tree: children hang on edges labelled with their Hamming
distance to the parent, and a search follows only the edges within the radius.
The trees stay with their shards and the fingerprints travel to them, since trees
over all fingerprints would grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from landfall.llm.components import connected_components
from landfall.llm.exact_dedup import one_row_each

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_CHUNK = 1 << 17


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned number of 64 bits.

    Letters A-Z are lower-cased and words end at white space. A text of fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        octets = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a 64-bit ``text_hash`` and the fingerprint of each document's whole text, as a signed number; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            values = np.array([fingerprint(t.as_py() or b"", size) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(values)], ["doc_id", "text_hash", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, "doc_id long, text_hash long, print long")


class BkTree:
    """A set of numbers searched by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a number; returns the numbers already held that lie within the radius."""
        if self.root is None:
            self.root = (value, {})
            return []
        near, open_nodes = [], [self.root]
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            open_nodes += [child for edge, child in children.items() if -radius <= edge - distance <= radius]
        node = self.root
        while (child := node[1].get(distance := (value ^ node[0]).bit_count())) is not None:
            node = child
        node[1][distance] = (value, {})
        return near


def _shard_links(values: list[int], radius: int) -> dict[int, int]:
    """Each number's link to an earlier one of its connected part of the shard; parts, not pairs, so no more links than numbers."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree = BkTree()
    for value in values:
        parent[value] = value
        for other in tree.add(value & (2**64 - 1), radius):
            parent[root(other - 2**64 if other >= 2**63 else other)] = root(value)
    return {x: root(x) for x in parent}


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within the radius of each other."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    keys = [
        F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)).alias("bits"))
        for i, m in enumerate(masks)
    ]
    shards = (
        prints.select("print", F.explode(F.array(*keys)).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("print").alias("prints"))
        .filter(F.size("prints") > 1)
        .select("prints")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for values in batch.column("prints") for link in _shard_links(values.as_py(), radius).items()]
            a, b = (np.array(found, np.int64).reshape(-1, 2)).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return shards.mapInArrow(run, "a long, b long").filter("a != b")


def _components(prints: DataFrame, radius: int) -> DataFrame:
    """Each distinct fingerprint with the least id that has it (``first_id``) and a ``component`` that near ones share."""
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    reached = connected_components(near_links(classes, radius))
    return classes.join(reached, classes["print"] == reached["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )


def near_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``.

    The component is the smallest id that can be reached over links between
    fingerprints that differ in at most ``radius`` bits; documents with equal
    fingerprints are linked, empty ones too. Only ``doc_id`` and ``text`` are
    read. A component in which no row has an id has a null component.
    """
    prints = fingerprints(docs, size).checkpoint()
    rooted = _components(prints, radius)
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "component").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The documents that stay when each component keeps the one with the smallest id; all columns as they are.

    One row of each component stays, also where ids are null or repeated; a row without an id stays only if no other row can.
    """
    prints = fingerprints(docs, size).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    firsts = prints.groupBy("print").agg(first.alias("first")).join(_components(prints, radius), "print")
    kept = firsts.groupBy("component").agg(F.min("first").alias("first")).select(F.struct("first.doc_id", "first.text_hash").alias("key"))
    return one_row_each(docs, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")), kept)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the near-duplicate group it belongs to."""
    return near_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
