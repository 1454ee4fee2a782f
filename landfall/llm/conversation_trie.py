"""Prefix trie of conversations: which beginnings they share, and what sharing them would save.

A node is a distinct sequence of first turns. Conversations are cut into shards by
ranges of their ids. In a shard, every turn at every position has a bitset of the
conversations that hold it there. Walking depth first, the bitset of a node meets
those of the turns that follow it: each meeting is a child, its bits are the child's
conversations, and the bits that meet none end there. Nodes that several shards
hold are then merged by the hash of their turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from landfall.session import scratch_path

#: Conversations of a shard: 2 to this power consecutive ids.
SHARD_BITS = 12
#: Turns that a shard's index holds at once; longer shards are walked in several steps.
INDEX_TURNS = 1 << 18
BATCH_ROWS = 1 << 14

_ROOT = bytes(16)
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
_PART = "shard long, node binary, parent binary, depth long, conv_id long, n_convs long, n_bytes long, n_children long, ends array<long>"
_SUMS = "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


class Trie(NamedTuple):
    """``nodes`` has a row for each node; ``ends`` lists, in ascending order, the conversations that end at a node.

    A node has one list for each shard with such conversations, and lists
    follow each other in the order of ``shard``.
    """

    nodes: DataFrame
    ends: DataFrame


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` from 1, ``key`` (128 bits of a hash of role and text) and ``n_bytes`` of the text.

    Turns are ordered by ``turn``, null first, and equal ones by their key. A
    null role or text counts as empty. Rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "key")
    return (
        conversations.filter("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.substring(digest, 1, 32)).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"))
        .select("conv_id", F.row_number().over(order).cast("long").alias("position"), "key", "n_bytes")
    )


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, columns.split(","))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _bits(members: int) -> Iterator[int]:
    while members:
        yield (members & -members).bit_length() - 1
        members &= members - 1


def _indexes(turns: Iterable[tuple], limit: int) -> Iterator[dict[int, tuple[dict, dict]]]:
    """For some positions after another: the turn that each conversation holds there, and the bitset and size of each turn."""
    index, size = {}, 0
    for position, rows in groupby(turns, itemgetter(1)):
        turn_of, postings = {}, {}
        for _, _, bit, key, n_bytes in rows:
            turn_of[bit] = key
            postings[key] = (postings.get(key, (0, 0))[0] | 1 << bit, n_bytes)
        index[position], size = (turn_of, postings), size + len(turn_of)
        if position and size >= limit:
            yield index
            index, size = {}, 0
    if index:
        yield index


def _shard_nodes(shard: int, turns: Iterable[tuple], limit: int) -> Iterator[tuple]:
    """The nodes of one shard, from its turns in the order of their positions."""
    waiting: list[tuple] = []

    def node(key, parent, depth, members, n_bytes, n_children, ends):
        first = shard << SHARD_BITS
        return (shard, key, parent, depth, first + next(_bits(members)), members.bit_count(), n_bytes, n_children, [first + b for b in _bits(ends)])

    for index in _indexes(turns, limit):
        if not waiting:
            members = 0
            for position in (0, 1):
                for bit in index.get(position, ({}, {}))[0]:
                    members |= 1 << bit
            waiting = [(_ROOT, None, 0, members, 0)]
        last, stack, waiting = max(index), waiting, []
        while stack:
            key, parent, depth, members, n_bytes = stack.pop()
            if depth >= last:
                waiting.append((key, parent, depth, members, n_bytes))
                continue
            turn_of, postings = index.get(depth + 1, ({}, {}))
            left, ends, n_children = members, 0, 0
            while left:
                bit = left & -left
                turn = turn_of.get(bit.bit_length() - 1)
                if turn is None:
                    ends |= bit
                    left ^= bit
                    continue
                posting, size = postings[turn]
                child = left & posting
                left ^= child
                n_children += 1
                stack.append((blake2b(key + turn, digest_size=16).digest(), key, depth + 1, child, size))
            yield node(key, parent, depth, members, n_bytes, n_children, ends)
    for key, parent, depth, members, n_bytes in waiting:
        yield node(key, parent, depth, members, n_bytes, 0, members)


def _subtree_sums(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Add up one shard's share of each subtree, from its nodes in the order of falling depth.

    A node that several shards hold counts in the first of them only.
    """
    below: dict[bytes, tuple[int, int, int]] = {}
    waiting: list[tuple] = []
    for _, level in groupby(nodes, itemgetter(3)):
        conv_ids, sums, children = {}, {}, []
        for _, node, parent, depth, conv_id, n_convs, n_bytes, counts, leaf in level:
            n_children, n_leaves, saved = below.get(node, (0, 0, 0))
            n_leaves += counts and leaf
            saved += (n_convs - 1) * n_bytes if counts else 0
            conv_ids[node] = conv_id
            children.append((parent, (node, depth, conv_id), (n_convs, n_children, n_leaves, saved)))
            a, b, c = sums.get(parent, (0, 0, 0))
            sums[parent] = (a + counts, b + n_leaves, c + saved)
        for parent, head, tail in waiting:
            yield *head, conv_ids[parent], *tail
        below, waiting = sums, children
    for _, head, tail in waiting:
        yield *head, None, *tail


def prefix_trie(turns: DataFrame, index_turns: int = INDEX_TURNS) -> Trie:
    """The trie of conversations given as ``keyed_turns``.

    A conversation without turns is given as a row at position 0. Nodes have
    ``node`` (a hash of their turns), ``depth``, ``conv_id`` (the smallest
    conversation that starts with them, whose first turns are the node's),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below it, itself included) and ``saved``, the bytes of text that
    its subtree would not store again if each node were stored once. Without
    conversations there are no nodes, else the root is the node of depth 0.

    The turns of one conversation are read by one task, in bounded steps.
    """
    part_schema, sums_schema = _arrow_schema(_PART), _arrow_schema(_SUMS)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = groupby(_rows(batches), itemgetter(0))
        return _in_batches((n for shard, rows in shards for n in _shard_nodes(shard, rows, index_turns)), part_schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = groupby(_rows(batches), itemgetter(0))
        return _in_batches((n for _, rows in shards for n in _subtree_sums(rows)), sums_schema)

    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "conversation-trie")
    (
        turns.select(F.shiftright("conv_id", SHARD_BITS).alias("shard"), "position", F.col("conv_id").bitwiseAND((1 << SHARD_BITS) - 1).alias("bit"), "key", "n_bytes")
        .repartition("shard").sortWithinPartitions("shard", "position")
        .mapInArrow(grow, _PART).write.parquet(path)
    )
    parts = spark.read.schema(_PART).parquet(path)
    same = Window.partitionBy("node")
    whole = parts.select(
        "shard", "node", "parent", "depth",
        F.min("conv_id").over(same).alias("conv_id"),
        F.sum("n_convs").over(same).alias("n_convs"),
        "n_bytes",
        (F.col("shard") == F.min("shard").over(same)).alias("counts"),
        (F.sum("n_children").over(same) == 0).alias("leaf"),
    )
    nodes = (
        whole.repartition("shard").sortWithinPartitions("shard", F.desc("depth")).mapInArrow(add_up, _SUMS)
        .groupBy("node")
        .agg(
            *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
            *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")),
        )
    )
    return Trie(nodes, parts.filter(F.size("ends") > 0).select("node", "shard", "ends"))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in decimal, ascending and joined by commas.

    Lists are hashed as they are read, so a node may end any number of conversations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, lists in groupby(_rows(batches), itemgetter(0)):
                digest, comma = sha256(), ""
                for _, _, ids in lists:
                    digest.update((comma + ",".join(map(str, ids))).encode())
                    comma = ","
                yield node, digest.hexdigest()

        return _in_batches(digests(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    return ends.repartition("node").sortWithinPartitions("node", "shard").mapInArrow(run, "node binary, ends_sha256 string")


def trie_digests(turns: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``turns``, with a digest of the conversations that end there."""
    trie = prefix_trie(turns)
    return trie.nodes.join(end_digests(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
