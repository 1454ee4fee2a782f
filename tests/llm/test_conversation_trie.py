"""The conversation trie against brute force over all prefixes."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from landfall.llm import conversation_trie as trie


def brute_force(conversations):
    """Nodes of the trie of ``{conv_id: [(turn, bytes), ...]}``, as rows of ``trie_digests``."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = []

    def visit(path):
        below = [visit(child) for child in children[path]]
        leaves = sum(b[0] for b in below) or 1
        saved = sum(b[1] for b in below) + (len(members[path]) - 1) * (path[-1][1] if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(members[path]), len(path), parent, len(members[path]), len(below), leaves, saved, sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if conversations:
        visit(())
    return sorted(map(str, rows))


def keyed(rows):
    """Turns of each conversation from collected ``keyed_turns``."""
    conversations = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.position):
        conversations[r.conv_id] += [(bytes(r.key), r.n_bytes)] if r.position else []
    return dict(conversations)


@pytest.fixture(scope="module")
def turns(spark):
    # Made up for the test: shared, equal, one-sided and long conversations over several shards, with ids below zero.
    rows = []
    for c in range(-9000, 30000, 977):
        rows += [(c, t, "user", "hello" if t < c % 4 else f"é{c % 3}", 1) for t in range(c % 7 + 1)]
    for c in (5, 4100, 4101, 9999):
        rows += [(c, t, "system", "same", 1) for t in range(300)]
    rows += [(6, None, None, None, 1), (6, 3, "", "", 1), (6, 3, "a", "b", 1), (7, 1, "ab", "", 1), (8, 1, "a", "b", 1), (None, 1, "a", "b", 1)]
    return trie.keyed_turns(spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, node int"))


@pytest.mark.parametrize("index_turns", [1, 50, trie.INDEX_TURNS])
def test_equals_brute_force(turns, index_turns, monkeypatch):
    grown = trie.prefix_trie
    monkeypatch.setattr(trie, "prefix_trie", lambda t: grown(t, index_turns))
    assert sorted(str(tuple(r)) for r in trie.trie_digests(turns).collect()) == brute_force(keyed(turns.collect()))


def test_conversations_without_turns_end_at_the_root(turns):
    key, n_bytes = F.lit(b""), F.lit(0).cast("long")
    some = turns.filter("conv_id < 9").union(turns.sparkSession.range(50, 53).select("id", F.lit(0).cast("long"), key, n_bytes))
    found = trie.trie_digests(some).collect()
    assert sorted(str(tuple(r)) for r in found) == brute_force(keyed(some.collect()))
    assert next(r for r in found if r.depth == 0).ends_sha256 == sha256(b"50,51,52").hexdigest()


def test_turns_are_ordered_and_told_apart(turns):
    found = keyed(turns.filter("conv_id IN (6, 7, 8)").collect())
    assert len(found[6]) == 3 and found[6][0] == (found[6][0][0], 0)
    assert found[7] != found[8] and found[8][0] in found[6]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.trie_digests(trie.keyed_turns(none)).collect() == []
