"""Find toxic spans with a linear-chain conditional random field.

Documents are labelled, tokens are not. A token of a toxic training document
is labelled toxic when its word, or a stem of it, occurs in many toxic
documents and hardly in others. The field is trained on those token labels:
each token has a weight per word and stem, each pair of neighbours a
transition weight. Forward-backward marginals over the whole text then give
the toxic tokens, and together they give the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import add_columns, field, in_fold, labelled_sample, pack_rows
from tidepool.runtime import read_table

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
BLOCK = 1 << 18  # tokens whose marginals are computed at once
CACHE = 500_000  # distinct words whose weight a task remembers


def split_words(text: str) -> list[str]:
    """Words in lower case, each changed on its own: some letters grow by it, which would shift the words behind them."""
    return [word.lower() for word in WORD.findall(text)]


def features(word: str) -> list[str]:
    """The word itself and its stems, each marked by its kind."""
    return [word, *[f"{word[:n]}*" for n in STEMS if len(word) > n]]


def label_features(sample: list[tuple[str, int]], ratio: float, least: float) -> set[str]:
    """Features in a share ``least`` of toxic documents, 4 at least, and ``ratio`` times as often as in others.

    Documents count once for each word that comes before a feature where they
    first use it, so copies of a text, and a long text, count a feature once.
    """
    seen: tuple[set[int], set[int]] = (set(), set())
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    size = [0, 0]
    for text, label in sample:
        words = split_words(text)
        size[label] += len(words)
        first: dict[str, str] = {}
        for word, before in dict(zip(reversed(words), reversed(["", *words[:-1]]))).items():
            for f in features(word):
                first.setdefault(f, before)
        new = {pair: f for f, before in first.items() if (pair := hash((f, before))) not in seen[label]}
        seen[label].update(new)
        counts[label].update(new.values())
    clean, toxic = counts
    share = max(size[1], 1) / max(size[0], 1)
    enough = max(4, least * sum(label for _, label in sample))
    return {f for f, c in toxic.items() if c >= enough and c > ratio * share * (clean[f] + 0.1)}


def marginals(unary: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each token is toxic, and that it and the token before both are, for texts laid end to end.

    The second has no meaning for the first token of a text.

    ``unary`` is each token's log weight for toxic against clean, ``first``
    marks the first token of each text, ``transition[i, j]`` is the log weight
    of state ``j`` after ``i``. The chain is cut into columns of equal length:
    products of step matrices run over all columns at once, the states at the
    column borders follow one by one, and a second run fills the columns in.
    """
    n = len(unary)
    if not n:
        return np.zeros(0), np.zeros(0)
    width = max(1, math.isqrt(n))
    depth = -(-n // width)
    pad = width * depth - n
    up = np.exp(np.clip(np.pad(unary, (0, pad)), -30, 30)).reshape(width, depth)
    new = np.pad(first, (0, pad), constant_values=True).reshape(width, depth)
    t = np.exp(transition)

    def steps(k: int) -> tuple[np.ndarray, ...]:
        """Step matrices into tokens ``k``; a first token forgets the text before it."""
        fresh = new[:, k]
        return (np.where(fresh, 1.0, t[0, 0]), np.where(fresh, 1.0, t[0, 1]) * up[:, k],
                np.where(fresh, 1.0, t[1, 0]), np.where(fresh, 1.0, t[1, 1]) * up[:, k])

    a, b, c, d = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for k in range(depth):
        e, f, g, h = steps(k)
        a, b, c, d = a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h
        s = a + b + c + d
        a, b, c, d = a / s, b / s, c / s, d / s
    before, after = np.empty((width, 2)), np.empty((width, 2))
    x = y = 0.5
    for i in range(width):
        before[i] = x, y
        x, y = x * a[i] + y * c[i], x * b[i] + y * d[i]
        x, y = x / (x + y), y / (x + y)
    x = y = 0.5
    for i in reversed(range(width)):
        after[i] = x, y
        x, y = a[i] * x + b[i] * y, c[i] * x + d[i] * y
        x, y = x / (x + y), y / (x + y)
    ahead = np.empty((depth, width, 2))
    x, y = before.T
    for k in range(depth):
        e, f, g, h = steps(k)
        x, y = x * e + y * g, x * f + y * h
        x, y = x / (x + y), y / (x + y)
        ahead[k, :, 0], ahead[k, :, 1] = x, y
    out, both = np.empty((width, depth)), np.empty((width, depth))
    x, y = after.T
    for k in reversed(range(depth)):
        clean, toxic = ahead[k, :, 0] * x, ahead[k, :, 1] * y
        out[:, k] = toxic / (clean + toxic)
        e, f, g, h = steps(k)
        clean, toxic = ahead[k - 1].T if k else before.T
        pair = toxic * h * y
        x, y = e * x + f * y, g * x + h * y
        both[:, k] = pair / (clean * x + toxic * y)
        x, y = x / (x + y), y / (x + y)
    return out.reshape(-1)[:n], both.reshape(-1)[:n]


class Model:
    """Weights of the field and the line from its evidence to a document's log odds."""

    def __init__(self, weights: dict[str, float], bias: float, transition: np.ndarray, line: tuple[float, float]):
        self.weights, self.bias, self.transition, self.line = weights, bias, transition, line
        self.cache: dict[str, float] = {}

    def weight(self, word: str) -> float:
        got = self.cache.get(word)
        if got is None:
            if len(self.cache) >= CACHE:
                self.cache.clear()
            get = self.weights.get
            got = self.cache[word] = self.bias + sum(get(f, 0.0) for f in features(word))
        return got

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's probability of toxicity per word."""
        known, unary, ends = self.cache.get, [], [0]
        for text in texts:
            words = split_words(text)
            unary += [self.weight(w) if (u := known(w)) is None else u for w in words]
            ends.append(len(unary))
        first = np.zeros(len(unary) + 1, bool)
        first[ends[:-1]] = True
        p, _ = marginals(np.array(unary, float), first[:-1], self.transition)
        return [p[a:b] for a, b in zip(ends, ends[1:])]

    def score(self, texts: list[str]) -> tuple[list[float], list[list[dict]]]:
        """Each text's score from 0 to 1, and the spans of its toxic words with their probability."""
        scores, spans = [], []
        for block in blocks(texts):
            for text, p in zip(block, self.tag(block)):
                odds = self.line[0] + self.line[1] * evidence(p)
                scores.append(1 / (1 + math.exp(-odds)))
                hits = np.flatnonzero(p >= 0.5)
                at = list(WORD.finditer(text)) if len(hits) else []
                spans.append([{"start": at[i].start(), "end": at[i].end(), "p": float(p[i])} for i in hits])
        return scores, spans


def evidence(p: np.ndarray) -> float:
    """A document's log sum of squared marginals: many nearly clean words don't add up to a toxic one."""
    return math.log(0.01 + float(p @ p))


def blocks(texts: list[str]) -> list[list[str]]:
    """Texts in order, gathered until about ``BLOCK`` words are together."""
    out, size = [[]], 0
    for text in texts:
        if size > 6 * BLOCK:
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text)
    return out


def train(sample: list[tuple[str, int]], ratio: float = 60, least: float = 0.01, window: int = 20, rounds: int = 60) -> Model:
    """Fit the field on windows around the labelled tokens, and the score on the whole sample texts.

    Without both labels in the sample every text scores the share of toxic ones.
    """
    flat = np.zeros((2, 2))
    share = (sum(y for _, y in sample) + 0.5) / (len(sample) + 1)
    prior = math.log(share / (1 - share))
    marked = label_features(sample, ratio, least)
    if len({y for _, y in sample}) < 2 or not marked:
        return Model({}, -9.0, flat, (prior, 0.0))
    words, tags, first = [], [], []
    for text, label in sample:
        tokens = split_words(text)
        tag = [int(label and not marked.isdisjoint(features(w))) for w in tokens]
        near = [i for i, y in enumerate(tag) if y] or [len(tokens) // 2]
        keep = sorted({j for i in near for j in range(max(0, i - window), min(len(tokens), i + window))})
        words += [tokens[i] for i in keep]
        tags += [tag[i] for i in keep]
        first += [k == 0 or keep[k - 1] != i - 1 for k, i in enumerate(keep)]
    names = {f: i for i, f in enumerate(sorted(marked))}
    at = [(i, names[f]) for i, w in enumerate(words) for f in features(w) if f in names]
    token, feature = np.array(at, int).reshape(-1, 2).T
    y, new = np.array(tags, float), np.array(first, bool)
    w, bias, t = np.zeros(len(names)), prior, flat.copy()
    sums = [np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    tail = np.flatnonzero(~new)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[tail - 1].astype(int), y[tail].astype(int)), 1)
    n = len(y)
    for _ in range(rounds):  # gradient steps scaled by each weight's past gradients
        u = bias + np.bincount(token, w[feature], n)
        p, both = marginals(u, new, t)
        g = np.bincount(feature, (y - p)[token], len(names)) - 0.05 * w
        before, own, two = p[tail - 1].sum(), p[tail].sum(), both[tail].sum()
        pairs = np.array([[len(tail) - before - own + two, own - two], [before - two, two]])  # expected neighbours
        for k, grad in enumerate((g, (y - p).sum(), seen - pairs - t)):
            sums[k] = sums[k] + grad**2
            step = 0.7 * grad / np.sqrt(sums[k])
            if k == 0:
                w = w + step
            elif k == 1:
                bias += step
            else:
                t = t + 0.3 * step
    model = Model({f: float(w[i]) for f, i in names.items() if abs(w[i]) > 1e-3}, float(bias), t, (0.0, 1.0))
    total = np.array([evidence(p) for block in blocks([x for x, _ in sample]) for p in model.tag(block)])
    model.line = fit_line(total, np.array([label for _, label in sample], float))
    model.cache = {}
    return model


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one variable, by Newton's method."""
    a = np.stack([np.ones_like(x), x])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ a, -30, 30)))
        h = (a * (p * (1 - p))) @ a.T + 0.05 * np.eye(2)
        w = w + np.linalg.solve(h, a @ (y - p) - 0.05 * w)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``row`` (the input row), ``score`` from 0 to 1 and ``spans`` of toxic words in code points.

    NULL and empty texts score as texts without toxic words.
    """
    return add_columns(pack_rows(docs), lambda: model.score, "score double, spans array<struct<start:int,end:int,p:double>>")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_chars: int = 40_000_000) -> Model:
    """A model from at most about ``max_rows`` labelled documents of ``max_chars`` characters."""
    return train(labelled_sample(docs, labels, "toxic", max_rows, max_chars))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on four of five folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold(field("doc_id"), 5, 0)
    scored = score_toxicity(docs, fit_toxicity(docs.where(~held_out), labels))
    return scored.select("row.doc_id", in_fold(F.col("row.doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
