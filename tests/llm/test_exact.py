"""Operators against brute-force versions on small made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidepool.llm import contamination, fingerprints, packing, repeats, simhash


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(rng.choice(words) for _ in range(n)) for n in (20, 30, 60, 12, 200)]
    out = ["", None, "for " * 300, "for " * 90 + "x" * 500, "a" * 41, "b" * 40]
    for _ in range(60):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(1, 120)))
        for _ in range(rng.randint(0, 2)):
            at, passage = rng.randint(0, len(text)), rng.choice(passages)
            text = text[:at] + passage[rng.randint(0, len(passage) // 2):] + text[at:]
        out.append(text)
    return out + out[10:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).persist()


@pytest.mark.parametrize("part", [repeats.PART, 2])
def test_repeated_bytes(docs, texts, monkeypatch, part):
    monkeypatch.setattr(repeats, "PART", part)
    data, length = [(t or "").encode() for t in texts], 40
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for key, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            gone[i:i + length] |= counts[d[i:i + length]] > 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        want[key] = (len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = repeats.remove_repeats(docs, length, q=8).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


@pytest.mark.parametrize("length", [250, 400])
def test_texts_that_share_less_than_the_length_stay_whole(spark, length):
    rng = random.Random(length)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = letters(150)
    rows = [(i, letters(400) + shared + letters(400)) for i in range(2)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), length)
    assert [(r.n_bytes, r.n_removed) for r in got.collect()] == [(950, 0)] * 2


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_near_duplicate_groups(docs, spark, texts, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.print % 2**64 for r in got} == {i: plain_simhash(t) for i, t in enumerate(texts)}
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(200):  # chains of small steps, and points three bits away
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    prints = sorted(set(prints))
    want = {p: p for p in prints}
    for _ in prints:
        want = {p: min(want[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    table = spark.createDataFrame([(p - 2**64 * (p >> 63),) for p in prints], "print long")
    roots = {r.node % 2**64: r.root for r in simhash.components(simhash.near_links(table, 2)).collect()}
    groups = {frozenset(p for p in prints if want[p] == w) for w in set(want.values())}
    found = {frozenset(p for p in prints if roots.get(p, p) == w) for w in {roots.get(p, p) for p in prints}}
    assert found == groups


def test_packing_is_gapless_and_tight(docs, texts):
    import os

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    rows = packing.pack_documents(docs, size=100).collect()
    per_doc, per_sequence = Counter(), {}
    for r in rows:
        per_doc[r.doc_id] += r.length
        per_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert per_doc == sizes
    for places in per_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 100
    assert len(per_sequence) <= 1.02 * sum(sizes.values()) / 100 + 1


def test_added_tokens_are_one_token():
    import os

    folder = os.environ["TOKENIZER_DIR"]
    encoder, ours = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.token_encoder(folder)
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>\n\n x", "a  <|endoftext|>  b <|endoftext", "x<|endoftext|>'s"):
        assert ours.encode(text, allowed_special="all") == encoder.encode(text, add_special_tokens=False).ids


def test_two_pieces_replace_one_that_leaves_a_gap():
    bins = packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(bins[0][0]) == [2, 2, 6]
    assert Counter(n for lengths, times in bins for n in lengths * times) == {6: 1, 3: 1, 2: 2}


def test_items_inside_long_documents(spark, texts):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice(["red", "sea", "of", "tin", "fox", "ran", "far", "off"]) + str(rng.randint(0, 99)) for _ in range(n))
    items = [(i, filler(rng.randint(6, 60))) for i in range(12)]
    rows = []
    for i in range(120):
        words = items[i % 12][1].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "other"
        rows.append((i, f"{filler(rng.choice([0, 5, 900]))} {' '.join(words)}, {filler(8)}"))
    grams = lambda t: {tuple(w[k:k + 5]) for w in [t.replace(",", " ").split()] for k in range(max(1, len(w) - 4))}
    want = {(d, i) for d, t in rows for i, x in items if len(grams(x) & grams(t)) >= 0.8 * len(grams(x)) - 1e-9}
    got = contamination.find_contained(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and want


def test_short_items_inside_documents(spark):
    items = spark.createDataFrame([(1, "capital of France"), (2, "Paris"), (3, "of capital France"), (4, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "What is the capital of France? Paris!"), (2, "Paris"), (3, "the capital of Frances"),
                                  (4, "one two three four six"), (5, "zero one two three four five")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_contained(docs, items).collect()} == {(1, 1), (1, 2), (2, 2), (5, 4)}
    assert sorted(r.doc_id for r in contamination.without_contaminated(docs, items).collect()) == [1, 3, 4]


def test_sketches_recover_what_differs(spark):
    rng = random.Random(2)
    sets = [(k, [rng.getrandbits(62) for _ in range(a)], [rng.getrandbits(62) for _ in range(b)]) for k, (a, b) in
            enumerate([(0, 1), (3, 0), (5, 5), (40, 60), (700, 10), (1, 1)] * 10)]
    shared = [rng.getrandbits(62) for _ in range(500)]
    pairs = spark.createDataFrame([(k, a + shared, b + shared) for k, a, b in sets], "pair long, ours array<long>, theirs array<long>")
    got = {r.pair: r.differing for r in fingerprints.differing_paragraphs(pairs).collect()}
    assert got == {k: len(a) + len(b) for k, a, b in sets}


def test_digests_are_read_once_for_all_attempts(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<long>")
    def digests(pair):
        read.add(1)
        rng = random.Random(pair)
        return [rng.getrandbits(62) for _ in range(3 * pair)]

    pairs = spark.range(40).select(F.col("id").alias("pair"), digests("id").alias("ours"), F.array().cast("array<long>").alias("theirs"))
    got = {r.pair: r.differing for r in fingerprints.differing_paragraphs(pairs).collect()}
    assert got == {k: 3 * k for k in range(1, 40)}  # pairs of more than 24 digests need a second attempt
    assert read.value == 40


def test_edited_texts_take_the_start_of_the_next(docs, texts):
    order = [t or "" for t in reversed(texts)]
    want = {}
    for i, text in enumerate(order):
        n = len(text) // 3
        want[len(order) - 1 - i] = hashlib.sha256((text[:len(text) - n] + order[(i + 1) % len(order)][:n]).encode()).hexdigest()
    got = fingerprints.compare_versions(docs).collect()
    assert {r.doc_id: r.edited_sha256 for r in got} == want
    by_text = {}
    for r in got:
        assert by_text.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
