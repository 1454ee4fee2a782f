"""Fill-in-middle examples against SQL, an exact round trip and odd texts."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from landfall.llm import fill_in_middle as fim


@given(st.lists(st.integers(1, 400), max_size=300), st.integers(0, 127), st.integers(1, 50))
@settings(max_examples=60, deadline=None)
def test_index_returns_every_offset(steps, max_error, segment):
    offsets = np.cumsum([0, *steps])
    index = fim.RankIndex.fit(offsets, max_error, segment)
    assert np.abs(index.residual.astype(int)).max() <= max_error
    assert (index.offset(np.arange(len(offsets))) == offsets).all()


def _by_sql(path):
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        return sorted(map(str, db.execute(fim.FILL_IN_MIDDLE_SQL).fetchall()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_dir, folder):
    found = fim.fill_in_middle_digests(spark, f"{data_dir}/{folder}")
    assert sorted(str(tuple(r)) for r in found.collect()) == _by_sql(f"{data_dir}/{folder}/documents.parquet")


def test_odd_texts_round_trip(spark):
    # Made up for the test: markers, halves of markers at cuts, wide characters and a text of several slices.
    texts = [None, "", "x", "<", "<S", "<<P", "a<P>b", "<M>", "é😀" * 40, "<S" * 200, "ab\r\n" * 5, "aé漢😀" * 900_000]
    rows = [(i, t, "y", 1) for i, t in enumerate(texts * 3)] + [(None, "no id", "y", 1), (3, "again", "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fim.fill_in_middle(docs, percent=100).withColumn("again", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.again) for r in made) == sorted((str(i), t or "") for i, t, *_ in rows)
    for r in made:
        assert r.n == len(r.again)
        assert (r.form == "plain") == (not r.again or any(m in r.again for m in ("<P>", "<S>", "<M>")))
        if r.form == "psm":
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            assert r.output == f"<P>{r.again[:a]}<S>{r.again[b:]}<M>{r.again[a:b]}"


def test_empty_table(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
