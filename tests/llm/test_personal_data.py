"""Identifiers of strict form against plain patterns, and discovery on held-out forms. All identifiers are made up for the tests."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies as st

from landfall.llm import personal_data as pii

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == pii.IP and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == pii.CARD and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == pii.PHONE and not 8 <= len(digits) <= 15:
                continue
            yield kind, *m.span()


@given(st.text("a1.@+- (é", max_size=60) | st.text("0123456789-", max_size=60))
@settings(max_examples=1500, deadline=None)
def test_known_forms_equal_plain_patterns(text):
    assert [s[:3] for s in pii.known_forms(text)] == list(plain(text))


def test_long_runs_take_linear_time():
    for part in ("a", "1", "1.", "1 ", "a@", "+1 ", "@a", "(", "a:", "at "):
        pii._spans(part * 300_000)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_keep_all_strict_forms(spark, data_dir, folder):
    stored = {}
    for doc_id, text in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect():
        spans = list(plain(text or ""))
        listed = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        stored.setdefault(doc_id, []).append((*(sum(s[0] == k for s in spans) for k in range(4)), sha256(listed.encode()).hexdigest()))
    found = {}
    for r in pii.document_identifiers(spark, f"{data_dir}/{folder}").collect():
        found.setdefault(r.doc_id, []).append(tuple(r)[1:6])
        assert sum(tuple(r)[1:5]) <= len([s for s in r.spans.split(",") if s])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in stored.items()}


def test_discovers_unseen_forms_by_their_surroundings(spark):
    rows = []
    for i in range(12):
        rows += [
            f"You can call me on +1 202 555 {1000 + i} today.", f"Please write to user{i}@mail{i}.example.com for help.",
            f"Seen from host address 10.0.{i}.7 last night.", f"The order number {5550000 + 37 * i} was sent.",
        ]
    hidden = {
        "You can call me on 202 555 7788 today.": "phone:19:31", "Please write to jo.doe at example dot org for help.": "email:16:41",
        "Seen from host address fe80::1:2ab last night.": "ip:23:34",
        "Her number: 1 202 555 1003.": "phone:12:26",  # known from another text
    }
    rows += [*hidden, "The order number 5559999 was sent.", "Meet me at noon.", "", None]
    docs = spark.createDataFrame([(i, t, "y", 0) for i, t in enumerate(rows)], "doc_id long, text string, value string, kind int")
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        added = [f"{pii.KINDS[s.kind]}:{s.start}:{s.end}" for s in found[i].found]
        assert added == ([hidden[text]] if text in hidden else [])


def test_empty_table(spark):
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
