"""Operators on empty tables, and on tables whose extra columns carry the names of their results."""

import pytest

from landfall.llm import html_extraction, quality, toxicity

# Made up for the test.
TEXTS = [
    "The old bridge of the town was closed in the spring, and the people had to take the ferry to the market.",
    "buy buy buy $$$ ### 1234 @@@@ >>>> buy buy buy", "", None,
]
PAGE = "<html><body><nav><a href='/'>Home</a></nav><article><p>The old bridge of the town was closed in the spring.</p></article></body></html>"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(1, "http://a.example/", PAGE), (2, None, None)], "page_id long, url string, html string")


def clashing(table, *names):
    for name in names:
        table = table.selectExpr("*", f"'kept' AS {name}")
    return table


def test_toxicity_of_no_documents(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    scorer = toxicity.fit(docs.limit(0), labels)
    assert toxicity.toxicity_scores(docs.limit(0), scorer).count() == 0
    assert toxicity.drop_toxic(docs.limit(0), scorer).count() == 0
    assert toxicity.toxicity_scores(docs, scorer).where("predicted = 0").count() == len(TEXTS)


def test_toxicity_beside_columns_of_the_same_names(spark, docs):
    extra = clashing(docs, "toxic", "score", "held_out", "predicted", "labelled_id", "checks")
    scorer = toxicity.fit(extra, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert toxicity.toxicity_scores(extra, scorer).columns == ["doc_id", "held_out", "score", "predicted"]
    assert toxicity.drop_toxic(extra, scorer).columns == extra.columns


def test_main_text_of_no_pages_and_beside_columns_of_the_same_names(pages):
    assert html_extraction.extract_text(pages.limit(0)).count() == 0
    plain = {r["page_id"]: r["text"] for r in html_extraction.extract_text(pages).collect()}
    assert plain == {1: "The old bridge of the town was closed in the spring.", 2: ""}
    extra = html_extraction.extract_text(clashing(pages, "text", "n_chars")).select("page_id", "text").collect()
    assert {r["page_id"]: r["text"] for r in extra} == plain


def test_quality_of_no_documents_and_beside_columns_of_the_same_names(docs):
    scorer = quality.fit(docs.limit(0))
    assert scorer.score(docs.limit(0)).count() == 0
    assert scorer.score(docs).where("score BETWEEN 0 AND 1").count() == len(TEXTS)
    plain = {r["doc_id"]: r["score"] for r in quality.fit(docs).score(docs).collect()}
    extra = clashing(docs, "words", "lines", "terms", "features", "score", "good")
    assert {r["doc_id"]: r["score"] for r in quality.fit(extra).score(extra).collect()} == pytest.approx(plain)
