"""Ranked search against a plain version on made-up texts."""

import math
import random
import re

import pytest

from tidepool.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(docs, items, most):
    found = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    total, words = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    out = []
    for item, text in items.items():
        scores = []
        for doc, terms in found:
            score = 0
            for term in set(TERM.findall(text.translate(LOWER))) & set(terms):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in t for _, t in found) + 1)))
                tf, m = terms.count(term), 100 - 50 + 50 * len(terms) * total // words
                score += w * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:most])]
    return sorted(out)


@pytest.mark.parametrize("items_at_once", [ranked_search.ITEMS, 3])
def test_ranks_equal_a_plain_version(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "ITEMS", items_at_once)
    rng = random.Random(8)
    words = ["the", "The", "cat", "cats", "é", "É", "ünï", "x1", "42", "a", "İ", "\U0001f600", "naïve"] + [f"w{i}" for i in range(30)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", ". ", "\n", "_", "\x7f", "  "]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 60]))) for i in range(400)] + [(400, None), (401, ""), (402, " .-"), (403, "the " * 5000)]
    docs += [(500 - i, docs[3][1]) for i in range(40)]
    items = {i: text(rng.randint(1, 12)) for i in range(10)} | {10: "...", 11: "absent"}
    rows = [*items.items(), (10, None), (0, items[0])]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                       spark.createDataFrame(rows, "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, got)) == plain(docs, items, 20)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (1, "a b", 1), (1, "a b", 1), (2, "c", 1)], "doc_id long, text string, score long")
    items = spark.createDataFrame([(None, "A"), (7, None)], "item_id long, text string")
    got = ranked_search.rank_documents(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(got, key=lambda r: r.rank)] == [(None, 1, None), (None, 2, 1), (None, 3, 1)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0
