"""Every operator gives each row a result on nulls, empty, very long and repeated texts, and on empty tables.

The texts and labels are made up for these tests.
"""

import pytest

from tidepool.llm import class_lm, contamination, fingerprints, packing, quality, repeats, simhash, toxicity, url_filter
from tidepool.llm.html_text import main_text
from tidepool.llm.rows import in_fold
from pyspark.sql import functions as F

LONG = " ".join(f"w{i % 977}x{i % 89}" for i in range(60_000))
ROWS = [(1, "", 0), (2, None, 0), (None, "no name at all", 0), (None, None, None), (3, "same words here", 1), (3, "same words here", 1),
        (3, "other words", 1), (4, LONG, 2), (5, LONG + " end", 2), (6, "ünï \U0001f600 \t\x0b  x", 3), (7, "a\n\nb. c! " * 300, 3)]
# Extra columns are named like those that the operators work with.
SCHEMA = "doc_id long, text string, text_key long, row long, score long, `print` long, `a.b` long"


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in ROWS] if request.param == "odd" else [], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, 1, None), (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")


def test_scores(docs, labels):
    for scored in (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), quality.score_quality(docs, quality.fit_quality(docs, labels))):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_language_model(docs):
    rows = class_lm.score_documents(docs, in_fold(F.col("doc_id"), 7, 2)).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens >= 1 and r.score <= 0 for r in rows)


def test_documents_keep_their_rows(docs):
    n = docs.count()
    assert repeats.remove_repeats(docs).count() == n
    assert simhash.near_duplicates(docs).count() == n
    assert packing.pack_documents(docs).where("piece = 0").count() == n
    assert fingerprints.compare_versions(docs).where("near_edited between 0 and 1 and near_next between 0 and 1").count() == n


def test_filters_return_the_columns_of_documents(docs, spark):
    items = spark.createDataFrame([(1, None), (2, ""), (None, "same words here")], "item_id long, text string")
    clean = contamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == max(0, docs.count() - 2)
    for kept in (simhash.keep_one_of_each(docs), repeats.without_repeats(docs)):
        assert kept.columns == docs.columns and kept.count() <= docs.count()


@pytest.mark.parametrize("rows", [[], [(1, None, None, 1), (None, "x", "", 1), (2, "http://a.org", "<p", 1), (2, "http://a.org", "<p", 1)]])
def test_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host long")
    assert url_filter.judge_urls(pages).where("verdict is not null").count() == len(rows)
    assert main_text(pages).where("text is not null").count() == len(rows)
