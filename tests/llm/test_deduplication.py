"""Exact, near and substring deduplication against brute force on small rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import exact_dedup, repeated_bytes, simhash_dedup, substring_dedup
from landfall.llm.components import connected_components

SCHEMA = "doc_id long, text string, hash string, id long, kept string"
LONG = " ".join(f"w{i}" for i in range(60))
# Made up for the tests: nulls, empty and blank texts, a repeated row, near and exact copies, a long repetitive text.
ROWS = [
    (3, "a b  c", "x", 1, "y"), (1, "ab\tc", None, None, None), (2, "ab c d", "x", 1, "y"), (4, None, "x", 1, "y"), (5, "", "x", 1, "y"),
    (6, " \n", "x", 1, "y"), (7, LONG, "x", 1, "y"), (8, "start " + LONG + " end", "x", 1, "y"), (8, "start " + LONG + " end", "x", 1, "y"),
    (None, LONG, "x", 1, "y"), (10, "ja " * 5000, "x", 1, "y"), (11, "é ü " + LONG[:150], "x", 1, "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _order(value):
    return float("inf") if value is None else value


def test_exact_groups_keep_the_longest_then_the_first(docs):
    found = sorted((tuple(r)[:4] for r in exact_dedup.exact_groups(docs).collect()), key=lambda r: _order(r[0]))
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), _order(doc_id)))
    expected = []
    for doc_id, text, *_ in ROWS:
        group = groups["".join((text or "").split())]
        keep = min(group)[1]
        expected.append((doc_id, keep, len(group), _order(doc_id) == keep))
    assert found == sorted(expected, key=lambda r: _order(r[0]))


def test_texts_that_share_a_hash_stay_apart(docs):
    weak = exact_dedup.exact_groups(docs, hash_of=lambda text: F.lit(b"same"))
    assert sorted(map(str, weak.collect())) == sorted(map(str, exact_dedup.exact_groups(docs).collect()))


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(empty).count() == 0
    assert simhash_dedup.near_groups(empty).count() == 0
    assert substring_dedup.remove_repeated_words(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_keep_one_copy_returns_the_columns_of_its_input(docs):
    kept = exact_dedup.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(_order(r["doc_id"]) for r in kept.collect()) == [2, 3, 6, 7, 8, 10, 11]


@pytest.mark.parametrize("keep", [exact_dedup.keep_one_copy, simhash_dedup.keep_one_of_near_copies])
def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark, keep):
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, LONG), (1, other), (None, "x y z"), (None, "x y z"), (None, LONG)]
    found = keep(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, LONG), (1, other), (None, "x y z")], key=str)


def test_near_groups_equal_brute_force(docs):
    prints = {(d, simhash_dedup.fingerprint((t or "").encode())) for d, t, *_ in ROWS}
    part = {p: {p} for _, p in prints}
    for a in part:
        for b in list(part):
            if (a ^ b).bit_count() <= 3 and part[a] is not part[b]:
                part[a] |= part[b]
                for x in part[b]:
                    part[x] = part[a]
    least = {p: min(_order(d) for d, q in prints if q in part[p]) for p in part}
    found = {(r["doc_id"], int(r["fingerprint"], 16), r["component_id"]) for r in simhash_dedup.near_groups(docs).collect()}
    assert found == {(d, p, least[p]) for d, p in prints}
    assert simhash_dedup.fingerprint(b"") == 0


def test_tree_search_equals_comparing_all():
    tree, values = simhash_dedup.BkTree(), [(i * 0x9E3779B97F4A7C15 >> 3) % 4096 for i in range(300)]
    for i, value in enumerate(dict.fromkeys(values)):
        earlier = list(dict.fromkeys(values))[:i]
        assert sorted(tree.add(value, 3)) == sorted(x for x in earlier if (x ^ value).bit_count() <= 3)


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 130)] + [(None, 5), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 130)}


def test_repeated_words_equal_brute_force(docs):
    first = {}
    texts = [(_order(d), (t or "").split()) for d, t, *_ in ROWS]
    for doc_id, words in texts:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(doc_id, first.get(window, doc_id))
    expected = []
    for doc_id, words in texts:
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < doc_id:
                gone |= set(range(k, k + 13))
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(_order(r[0]), *r[1:]) for r in map(tuple, substring_dedup.remove_repeated_words(docs).collect())]
    assert sorted(found) == sorted(expected)


def test_repeated_bytes_equal_brute_force(docs):
    texts = [(_order(d), (t or "").encode()) for d, t, *_ in ROWS]
    seen = Counter(t[k:k + 50] for _, t in texts for k in range(len(t) - 49))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if seen[text[k:k + 50]] > 1:
                gone[k:k + 50] = b"\1" * 50
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        expected.append((doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    found = [(_order(r[0]), *r[1:4], bytes(r[4])) for r in map(tuple, repeated_bytes.remove_repeated_bytes(docs, 50, 12).collect())]
    assert sorted(found) == sorted(expected)
