"""Score text quality with a small convolutional network over bytes.

A text's UTF-8 bytes are covered by overlapping chunks. Learned filters slide
over each chunk; a chunk's answer to a filter is its mean response. One more
answer measures how far a chunk repeats itself at a short distance. The
largest answers over all chunks are combined into one probability, so a bad
passage counts wherever it stands in a long text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import add_columns, field, in_fold, labelled_sample, pack_rows
from tidepool.runtime import read_table

CHUNK, STRIDE = 256, 192
WIDTH, FILTERS = 4, 8  # bytes a filter sees, and number of filters
LAGS = range(1, 25)  # distances at which a chunk may repeat itself
BATCH = 1024  # chunks computed at once


def byte_groups() -> np.ndarray:
    """Each byte's input unit: letters share units by case, other bytes from 33 to 64 have their own."""
    group = np.zeros(256, np.int64)
    for b in range(256):
        c = chr(b)
        group[b] = (1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3 if "0" <= c <= "9" else 4 if b >= 128
                    else 5 if c == " " else 6 if c in "\n\r\t" else 7 + b % 32 if 33 <= b <= 64 else 39 if b else 0)
    return group


GROUP = byte_groups()


def chunks(text: str) -> np.ndarray:
    """Rows of ``CHUNK`` bytes that cover the whole text; a short text is padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) < CHUNK:
        data = np.pad(data, (0, CHUNK - len(data)))
    starts = np.append(np.arange(0, len(data) - CHUNK, STRIDE), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


def repetition(x: np.ndarray) -> np.ndarray:
    """Largest share of a chunk's bytes that equal the byte a fixed distance before."""
    real = x > 0
    return np.max([((x[:, k:] == x[:, :-k]) & real[:, k:]).mean(axis=1) for k in LAGS], axis=0)


class Network:
    """Filters ``w`` (offset, byte group, filter), their shifts ``b``, and the output weights."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0, 0.5, (WIDTH, 40, FILTERS)).astype(np.float32)
        self.b = np.zeros(FILTERS, np.float32)
        self.out = np.append(rng.normal(0, 1, FILTERS), -4.0)
        self.bias = 2.0
        self.tables: list[np.ndarray] = []  # kept while the filters stay as they are

    def byte_pairs(self) -> list[np.ndarray]:
        """For every two neighbouring bytes of a filter, what each pair of byte values adds to its response."""
        tables = self.w[:, GROUP]
        return [(tables[j][:, None] + tables[j + 1][None]).reshape(-1, FILTERS) for j in range(0, WIDTH, 2)]

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Every filter's rectified response at every position of chunks ``x``."""
        pairs = self.tables or self.byte_pairs()
        two = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        n = CHUNK - WIDTH + 1
        total = sum(p.take(two[:, 2 * j:2 * j + n], axis=0) for j, p in enumerate(pairs))
        return np.maximum(total + self.b, 0, out=total)

    def answers(self, x: np.ndarray) -> np.ndarray:
        """Mean response per chunk and filter, then the chunk's agreement with itself."""
        return np.column_stack([self.responses(x).mean(axis=1), repetition(x)])

    def pooled(self, texts: list[str]) -> np.ndarray:
        """The largest answers of each text."""
        out = np.full((len(texts), FILTERS + 1), -np.inf)
        held, owner, size = [], [], 0

        def flush() -> None:
            x, at = np.concatenate(held), np.concatenate(owner)
            for k in range(0, len(x), BATCH):
                got, who = self.answers(x[k:k + BATCH]), at[k:k + BATCH]
                first = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
                out[who[first]] = np.maximum(out[who[first]], np.maximum.reduceat(got, first))

        for i, text in enumerate(texts):
            held.append(chunks(text))
            owner.append(np.full(len(held[-1]), i))
            size += len(held[-1])
            if size >= 4 * BATCH:
                flush()
                held, owner, size = [], [], 0
        if held:
            flush()
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        self.tables = self.tables or self.byte_pairs()
        return 1 / (1 + np.exp(-np.clip(self.bias + self.pooled(texts) @ self.out, -30, 30)))


def train(sample: list[tuple[str, int]], steps: int = 700, texts: int = 48, rate: float = 0.03, seed: int = 0) -> Network:
    """Fit the network with ``steps`` steps of Adam, each on ``texts`` texts, half of either label.

    The output shift then moves to the labels' true shares. Without both labels
    in the sample every text scores the share of good ones.
    """
    net, rng = Network(seed), np.random.default_rng(seed)
    by_label = [[t for t, y in sample if y == k] for k in (0, 1)]
    odds = np.log((len(by_label[1]) + 0.5) / (len(by_label[0]) + 0.5))
    if not all(by_label):
        net.out[:], net.bias = 0, odds
        return net
    params = [net.w, net.b, net.out]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    bias_moments = (np.zeros(1), np.zeros(1))
    n = CHUNK - WIDTH + 1
    for step in range(1, steps + 1):
        x, owner, y = [], [], np.arange(texts) % 2
        for i in range(texts):
            pool = by_label[y[i]]
            own = chunks(pool[rng.integers(len(pool))])
            x.append(own[rng.permutation(len(own))[:24]])
            owner.append(np.full(len(x[-1]), i))
        x, owner = np.concatenate(x), np.concatenate(owner)
        response = net.responses(x)
        answers = np.column_stack([response.mean(axis=1), repetition(x)])
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        top = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(first, np.append(first[1:], len(x)))])
        h = np.take_along_axis(answers, top, axis=0)
        error = y - 1 / (1 + np.exp(-np.clip(net.bias + h @ net.out, -30, 30)))
        gw, gb = np.zeros_like(net.w), np.zeros_like(net.b)
        for f in range(FILTERS):
            best = top[:, f]
            on = (response[best, :, f] > 0) * (error * net.out[f] / n)[:, None]
            gb[f] = on.sum()
            for j in range(WIDTH):
                gw[j, :, f] = np.bincount(GROUP[x[best, j:j + n]].ravel(), on.ravel(), 40)
        for p, g, (m, v) in zip([*params, None], [gw, gb, error @ h - 0.01 * net.out, np.array([error.sum()])], [*moments, bias_moments]):
            g = g / texts
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            if p is None:
                net.bias += float(move[0])
            else:
                p += move.astype(p.dtype)
    net.bias += odds
    return net


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``row`` (the input row) and ``score``, from 0 to 1; NULL texts score as empty ones."""
    return add_columns(pack_rows(docs), lambda: lambda texts: [net.score(texts)], "score double")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, max_chars: int = 40_000_000) -> Network:
    """A network from at most about ``max_rows`` labelled documents of ``max_chars`` characters."""
    return train(labelled_sample(docs, labels, "quality", max_rows, max_chars))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a network fitted on four of five folds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = fit_quality(docs.where(~in_fold(field("doc_id"), 5, 0)), labels)
    return score_quality(docs, net).select(
        "row.doc_id", in_fold(F.col("row.doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
