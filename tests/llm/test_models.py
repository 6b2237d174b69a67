"""Trained operators: exact inner steps, and accuracy on documents held out of training."""

import itertools
import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import class_lm, html_text, quality, toxicity, url_filter
from tidepool.llm.html_text import read_blocks, unique_runs
from tidepool.runtime import read_table


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(0)
    sizes, transition = [1, 9, 4, 12], rng.normal(size=(2, 2))
    unary = rng.normal(size=sum(sizes)) * 2
    first = np.isin(np.arange(len(unary)), np.cumsum([0, *sizes[:-1]]))
    (got, pairs), at = toxicity.marginals(unary, first, transition), 0
    for n in sizes:
        u, total, toxic, both = unary[at:at + n], 0.0, np.zeros(n), np.zeros(n - 1)
        for tags in itertools.product((0, 1), repeat=n):
            weight = math.exp(u @ tags + sum(transition[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            toxic += weight * np.array(tags)
            both += weight * np.array(tags[1:]) * np.array(tags[:-1])
        assert np.allclose(got[at:at + n], toxic / total)
        assert np.allclose(pairs[at + 1:at + n], both / total)
        at += n


def test_spans_fit_texts_that_grow_in_lower_case():
    model = toxicity.Model({"nasty": 20.0}, -9.0, np.zeros((2, 2)), (0.0, 1.0))
    text = "İzmir İstanbul NASTY end"
    (span,), = model.score([text])[1]
    assert text[span["start"]:span["end"]] == "NASTY"


def held_out(spark, folder, query, label):
    marks = read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))
    return query(spark, folder).where("held_out").join(marks, "doc_id").where("label is not null").collect()


def test_toxic_documents_are_found(spark, data_root):
    rows = held_out(spark, os.path.join(data_root, "sf0.1"), toxicity.document_toxicity, "toxic")
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95
    assert all(r.spans for r in rows if r.predicted)


def test_good_documents_are_kept(spark, small):
    rows = held_out(spark, small, quality.document_quality, "quality")
    assert np.mean([r.predicted == r.label for r in rows]) > 0.9


def test_language_model(spark, small):
    rows = class_lm.document_probability(spark, small).collect()
    words = {r.doc_id: class_lm.split_words(r.text) for r in read_table(spark, small, "documents").select("doc_id", "text").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in words[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_exchange_finds_two_kinds_of_words():
    before = np.array([a for a in range(8) for _ in range(4)])
    after = np.array([b for a in range(8) for b in range(8) if (a < 4) != (b < 4)])
    own = class_lm.exchange(before, after, np.full(32, 10), 8, 2, 5)
    assert len(set(own[:4])) == len(set(own[4:])) == 1 and own[0] != own[4]


def test_markup_tells_text_from_the_rest():
    page = ("<head><title>T</title></head><body><header>Site</header><nav><ul><li>Home</ul></nav><article><header><h1>A &amp; B</h1></header>"
            "<p><b>One\n two<br>three<p>Four <i>five</i><div class='ad-box'>Buy</div><form><input>mail</form><section id=comments><p>First!</section>"
            "<script>'</p>'</script></article><aside>More</aside><footer>&copy;")
    assert read_blocks(page) == (True, ["A & B", "One two three", "Four five"])
    assert read_blocks("<p>a<nav>x</nav>b<div class=cookie>c</div>") == (False, ["a", "b"])


def test_strings_that_pages_of_a_host_repeat_are_removed():
    notice = "all goods ship within two days of order"
    pages = [[notice, "a story of ships and sea"], ["another story", notice], [f"a third one {notice}", "end"]]
    assert unique_runs(pages, 8, 3) == [["a story of ships and sea"], ["another story"], ["a third one", "end"]]


def test_named_texts_lose_only_what_most_pages_hold():
    notice, quote = "all goods ship within two days of order", "so it was said by all who were there"
    pages = [[f"story {i} " + " ".join(f"w{i}x{j}" for j in range(20)), quote if i < 4 else f"end {i}", notice] for i in range(12)]
    copies = [[" ".join(notice.split() + [f"copy{i}"])] for i in range(3)]
    got = unique_runs(pages + pages[:2] + copies, 8, 3, [True] * 17)
    assert got == [blocks[:2] for blocks in pages + pages[:2]] + copies
    assert unique_runs(pages[:5], 8, 3, [True] * 5) == pages[:5]


def test_divided_hosts_lose_what_whole_hosts_lose(spark, monkeypatch):
    rare, notice = "all goods ship within two days of order", "read more of this in our weekly letter today"
    story = lambda i: " ".join(f"w{i}x{j}" for j in range(20))
    plain = [f"<p>{story(i)}<p>{rare if i % 20 == 0 else f'end {i}'}" for i in range(60)]
    named = [f"<article><p>{story(i)}<p>{notice if i % 3 else rare}</article>" for i in range(60)]
    copies = [f"<p>{story('copy')}"] * 30
    pages = [(f"http://{host}.org/{i}", html) for host, htmls in (("a", plain + copies), ("b", named), ("c", named + plain[:20])) for i, html in enumerate(htmls)]
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    whole = {r.page_id: r.text for r in html_text.main_text(table).collect()}
    monkeypatch.setattr(html_text, "SHARD", 6)
    assert {r.page_id: r.text for r in html_text.main_text(table).collect()} == whole
    assert whole[0] == story(0) and whole[60] == story("copy") and whole[91] == story(1) and rare in whole[90]


def test_rules_and_trees(spark):
    urls = {"http://a.example.org/en/12": ("block", "example.org/en/1"), "https://EXAMPLE.org/es/?q": ("block", "example.org/es/"),
            "ftp://x.org/a": ("allow", "org/"), "http://x.org": ("?", None), "http://xorg/": ("?", None), "http://a.com/fr/1#x": ("allow", "com/fr/"),
            "http://b.a.com/de/": ("block", "com/de/"), "a.com/de/": ("?", None), "http://notexample.org/es/1": ("allow", "org/")}
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame([(u, u) for u in urls], "page_id string, url string")).collect()}
    assert {u: r.rule for u, r in got.items()} == {u: rule for u, (_, rule) in urls.items()}
    assert all(got[u].verdict == v for u, (v, _) in urls.items() if v != "?")
    # Made-up URLs: on .com, /de/ is blocked and carries long numbers; .net follows by its features.
    made = [(f"{i}{t}", f"http://h{i % 50}.{t}/{'de/' + str(10**9 + i) if i % 2 else 'fr/a'}") for i in range(400) for t in ("com", "net")]
    judged = url_filter.judge_urls(spark.createDataFrame(made, "page_id string, url string")).where("host like '%.net'").collect()
    assert np.mean([(r.verdict == "block") == r.path.startswith("/de/") for r in judged]) > 0.95
