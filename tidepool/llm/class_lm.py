"""Class-based bigram language model with classes from exchange clustering.

``P(word | before) = P(class | class before) * P(word | class)``. Frequent
words and the end of a text are clustered one by one. All other words are
clustered by their ending: words that end alike move between classes together,
so every word has a class, also one never seen, and the exchange works on a
table of bounded size. Word, class and transition counts cover all training
texts.

Counts are smoothed by absolute discounting: what seen words give up goes to
the event of an unseen word of their class, and to class pairs never seen.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import field, in_fold, stored
from tidepool.runtime import read_table

END = b"\n"  # no word contains white space
ENDINGS = 512
DISCOUNT = 0.6
HELD = 300_000  # distinct words a task counts before it hands them on


def split_words(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def ending(word: bytes) -> int:
    """The group of words that a word outside the frequent ones moves with."""
    return zlib.crc32(word[-3:]) % ENDINGS


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all ``texts``, added up in each task before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(split_words(text))
                if len(counts) > HELD:
                    yield made(counts)
                    counts.clear()
        yield made(counts)

    def made(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> dict[bytes, int]:
    """The words above a count that at most ``most`` words exceed."""
    level = F.floor(F.log2("n") * 8)
    total, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        total += row["count"]
        if total > most:
            break
        least = row.level
    return {bytes(r.word): r.n for r in counts.where(level >= least).collect()} if least is not None else {}


def count_pairs(texts: DataFrame, unit: dict[bytes, int]) -> DataFrame:
    """``(pair, n)``: how often each unit follows another, as ``before * units + unit``; texts start after an end."""
    units, base = len(unit) + ENDINGS, len(unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = unit.get, []
        for batch in batches:
            for text in batch.column("text").to_pylist():
                ids = [base + ending(w) if (u := known(w)) is None else u for w in split_words(text)]
                own = np.array(ids, np.int64)
                held.append(np.append(own[-1], own[:-1]) * units + own)
                if sum(map(len, held[-50:])) > 500_000 or len(held) >= 2000:
                    yield made(held)
                    held = []
        if held:
            yield made(held)

    def made(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(held), return_counts=True)], ["pair", "n"])

    return texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def exchange(before: np.ndarray, after: np.ndarray, n: np.ndarray, units: int, classes: int, sweeps: int) -> np.ndarray:
    """A class for each unit. Each unit in turn moves to the class where the texts are likeliest.

    ``n[i]`` counts how often unit ``after[i]`` follows unit ``before[i]``. With
    ``h(x) = x log x``, the log-likelihood is the sum of ``h`` over class pairs
    minus that over the classes' totals on either side.
    """
    def h(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    def by_unit(key: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(key, kind="stable")
        return np.searchsorted(key[order], np.arange(units + 1)), other[order], n[order].astype(float)

    right, left = by_unit(before, after), by_unit(after, before)
    total = np.bincount(after, n, units)
    ranked = np.argsort(-total, kind="stable")
    own = np.empty(units, np.int64)
    own[ranked] = np.arange(units) % classes
    pairs = np.bincount(own[before] * classes + own[after], n, classes**2).reshape(classes, classes)
    for _ in range(sweeps):
        moved = 0
        for u in ranked[total[ranked] > 0]:
            r, l = (np.bincount(own[x[k:e]], w[k:e], classes)
                    for x, w, k, e in ((side[1], side[2], side[0][u], side[0][u + 1]) for side in (right, left)))
            s = float(right[2][right[0][u]:right[0][u + 1]][right[1][right[0][u]:right[0][u + 1]] == u].sum())
            a = own[u]
            r[a] -= s
            l[a] -= s
            pairs[a] -= r
            pairs[:, a] -= l
            pairs[a, a] -= s
            both, now = np.diag(pairs), h(pairs)
            gain = (h(pairs + r) - now).sum(axis=1) + (h(pairs + l[:, None]) - now).sum(axis=0)
            gain += h(both + r + l + s) - h(both + r) - h(both + l) + h(both)
            out, into = pairs.sum(axis=1) + l, pairs.sum(axis=0) + r
            gain -= h(out + r.sum() + s) - h(out) + h(into + l.sum() + s) - h(into)
            b = int(gain.argmax())
            pairs[b] += r
            pairs[:, b] += l
            pairs[b, b] += s
            own[u] = b
            moved += a != b
        if not moved:
            break
    return own


class ClassModel(NamedTuple):
    """``words`` gives a frequent word's count, class and log10 probability in its class."""

    tokens: int
    types: int
    words: dict[bytes, tuple[int, int, float]]
    endings: np.ndarray  # class of each ending
    follow: np.ndarray  # log10 of each class after each class
    unseen: np.ndarray  # log10 of an unseen word in each class
    size: np.ndarray  # log10 of each class's tokens


def train(texts: DataFrame, counts: DataFrame, remembered: int = 100_000, clustered: int = 2_000, classes: int = 48,
          sweeps: int = 4) -> ClassModel:
    """Cluster the words of ``texts``, whose ``counts`` are given, and estimate the model."""
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = most_frequent(counts, remembered)
    top = sorted(known.keys() - {END}, key=lambda w: (-known[w], w))[:clustered]
    unit = {w: i for i, w in enumerate([END, *top])}
    units = len(unit) + ENDINGS
    table = count_pairs(texts, unit).toArrow()  # at most units * units rows
    pair, n = table["pair"].to_numpy(), table["n"].to_numpy()
    own = exchange(pair // units, pair % units, n, units, classes, sweeps)
    pairs = np.bincount(own[pair // units] * classes + own[pair % units], n, classes**2).reshape(classes, classes)
    size = pairs.sum(axis=0)
    of_ending = own[len(unit):]
    kinds = np.bincount(own[:len(unit)], minlength=classes).astype(float)
    for row in count_endings(counts).collect():
        kinds[of_ending[row.ending]] += row.kinds
    for w in unit:  # counted with its ending, but clustered on its own
        kinds[of_ending[ending(w)]] -= 1
    kinds = np.maximum(kinds, 1)
    share = (size + 1) / (size.sum() + classes)
    out = pairs.sum(axis=1, keepdims=True)
    spare = DISCOUNT * (pairs > 0).sum(axis=1, keepdims=True)
    follow = np.where(out > 0, (np.maximum(pairs - DISCOUNT, 0) + spare * share) / np.maximum(out, 1), share)
    logs = np.log10(np.maximum(size, 1))
    unseen = np.log10(DISCOUNT * kinds) - np.log10(np.maximum(size, DISCOUNT * kinds))
    words = {w: (c, k, float(np.log10(c - DISCOUNT) - logs[k]))
             for w, c in known.items() for k in [int(own[unit[w]] if w in unit else of_ending[ending(w)])]}
    return ClassModel(tokens, types, words, of_ending, np.log10(follow), unseen, logs)


def count_endings(counts: DataFrame) -> DataFrame:
    """``(ending, kinds)``: the number of different words per ending."""
    last = F.expr("substring(word, greatest(length(word) - 2, 1), 3)")
    return counts.groupBy((F.crc32(last) % ENDINGS).alias("ending")).agg(F.count("*").alias("kinds"))


def score_texts(texts: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``texts``.

    Frequent words and class transitions are scored where the text is. Only the
    other words go to their counts, one row per text and word.
    """
    floor = float(np.log10(model.tokens + model.types + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, follow, endings = model.words.get, model.follow, model.endings.tolist()
        unseen, size = model.unseen.tolist(), model.size.tolist()
        logs = {n: float(np.log10(n + 1)) for n, _, _ in model.words.values()}
        for batch in batches:
            whole, single = [], []
            for i, (at, text) in enumerate(zip(batch.column("at").to_pylist(), batch.column("text").to_pylist())):
                kinds, rare, base, score = [], [], 0.0, 0.0
                for w in split_words(text):
                    if (hit := known(w)) is None:
                        rare.append(w)
                        kinds.append(endings[ending(w)])
                    else:
                        n, kind, p = hit
                        kinds.append(kind)
                        base += logs[n]
                        score += p
                own = np.array(kinds)
                score += float(follow[np.append(own[-1], own[:-1]), own].sum())
                whole.append((i, at, END + at.to_bytes(8, "big"), len(own), len(own) - len(rare), base - len(own) * floor, score))
                for w, n in Counter(rare).items():
                    kind = endings[ending(w)]
                    single.append((at, w, n, unseen[kind], size[kind]))
            index, *columns = zip(*whole)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(index)) for c in ("doc_id", "held_out")], *table(columns, whole=True)], names)
            for k in range(0, len(single), 100_000):
                columns = list(zip(*single[k:k + 100_000]))
                blank = [pa.nulls(len(columns[0]), batch.schema.field(c).type) for c in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*blank, *table(columns, whole=False)], names)

    def table(columns: list[tuple], whole: bool) -> list[pa.Array]:
        """Columns ``at`` to ``size``, with NULL where a row of this kind has none."""
        at, word, *rest = columns
        places = (2, 3, 4, 5) if whole else (3, 6, 7)
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), *[pa.float64()] * 4]
        given = dict(zip((0, 1, *places), (at, word, *rest)))
        return [pa.array(given[k], t) if k in given else pa.nulls(len(at), t) for k, t in enumerate(types)]

    names = ["doc_id", "held_out", "at", "word", "n_tokens", "n", "base", "score", "unseen", "size"]
    schema = (f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean, at long, word binary, n_tokens long, n long, "
              "base double, score double, unseen double, size double")
    scored = texts.withColumn("at", F.monotonically_increasing_id()).mapInArrow(run, schema)
    joined = scored.join(counts.select("word", F.col("n").alias("seen")), "word", "left")
    own_log = F.log10(F.col("seen") - DISCOUNT) - F.col("size")
    return joined.groupBy("at").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(F.col("n_tokens").isNotNull() | F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.coalesce("base", F.col("n") * F.log10(F.col("seen") + 1), F.lit(0.0))).alias("base_score"),
        F.sum(F.coalesce("score", F.col("n") * F.coalesce(own_log, "unseen"))).alias("score")).drop("at")


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents outside ``held_out`` and score all of them.

    Gives the columns of :func:`score_texts` and ``train_tokens``, the number of
    training tokens. ``base_score`` is the text's log10 probability by single
    words with one added to each count. NULL and empty texts are an end alone.
    """
    texts = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    learned = texts.where("not held_out")
    counts = stored(count_words(learned), "words")
    model = train(learned, counts)
    return score_texts(texts, counts, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class model learned from six of seven folds."""
    found = score_documents(read_table(spark, data_dir, "documents"), in_fold(field("doc_id"), 7, 2))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
