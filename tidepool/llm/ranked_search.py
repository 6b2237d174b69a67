"""Rank all documents for each search item, counting terms in the text itself.

No index of the documents is made. The terms of all items form one automaton
that every task has; a pass over the texts gives each document's number of
occurrences of each term. A first pass counts documents and terms over the
whole corpus, a second scores every document for every item and keeps each
task's best, from which the best overall are taken.

Terms are runs of letters, digits and characters outside ASCII, with A-Z in
lower case. Everything else becomes a space in the scanned text, and the
automaton's words have a space on both sides, so a term never matches inside
a longer one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidepool.runtime import read_table

ITEMS, CHARACTERS = 2_000, 1 << 24  # items, and length of their texts, that one automaton serves, about
AT_ONCE = 256  # documents scored together
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def folded(data: bytes) -> str:
    """The text's bytes, one character each, with spaces for all that is in no term and around the whole."""
    return f" {data.translate(FOLD).decode('latin-1')} "


def terms_of(text: str | None) -> set[str]:
    return set(folded((text or "").encode()).split(" ")) - {""}


class TermScanner:
    """Counts the occurrences of given terms in texts."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for k, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", k)
        if terms:
            self.automaton.make_automaton()

    def count(self, data: bytes) -> tuple[int, Counter]:
        """The number of all terms in the text, and the occurrences of the given ones."""
        text = folded(data)
        return len(text.split()), Counter(k for _, k in self.automaton.iter(text)) if len(self.automaton) else Counter()


def corpus_counts(docs: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and per given term the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, totals = TermScanner(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                n, found = scanner.count(text.as_buffer().to_pybytes())
                totals[-2:] += n > 0, n
                totals[list(found)] += 1
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "n"])

    counted = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(terms) + 2, np.int64)
    totals[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class BestDocuments:
    """Each item's ``most`` best documents so far, equal scores by ascending id, NULL first."""

    def __init__(self, items: int, most: int):
        self.most, self.bar = most, np.ones(items, np.int64)
        self.ids, self.item, self.doc, self.score = None, *(np.empty(0, np.int64),) * 3

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        """Take in documents; ``scores`` has a row for each and a column per item."""
        doc, item = np.nonzero(scores >= self.bar)
        if not len(doc):
            return
        before = 0 if self.ids is None else len(self.ids)
        ids = pa.concat_arrays([self.ids, ids]) if before else ids
        item, score, doc = np.append(self.item, item), np.append(self.score, scores[doc, item]), np.append(self.doc, doc + before)
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        order = np.lexsort((place[doc], -score, item))
        first = np.flatnonzero(np.diff(item[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
        full = order[rank == self.most - 1]
        self.bar[item[full]] = score[full]
        kept = order[rank < self.most]
        used, self.doc = np.unique(doc[kept], return_inverse=True)
        self.ids, self.item, self.score = ids.take(pa.array(used)), item[kept], score[kept]


def best_documents(docs: DataFrame, items: dict, item_type: DataType, most: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's best documents for ``items``, which maps ids to terms."""
    terms = sorted(set().union(*items.values()))
    documents, words, holding = corpus_counts(docs, terms)
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    place = {t: k for k, t in enumerate(terms)}
    pairs = np.array(sorted((place[t], k) for k, own in enumerate(items.values()) for t in own), np.int64).reshape(-1, 2)
    bounds = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    names = pa.array(list(items), to_arrow_type(item_type))

    def scored(n: int, found: Counter) -> np.ndarray:
        term, tf = np.fromiter(found.keys(), np.int64), np.fromiter(found.values(), np.int64)
        m = 50 + 50 * n * documents // words
        value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
        size = bounds[term + 1] - bounds[term]
        at = np.repeat(bounds[term] - size.cumsum() + size, size) + np.arange(size.sum())
        return np.bincount(pairs[at, 1], np.repeat(value, size), len(names))  # sums stay far below 2^53, so they are exact

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(terms), BestDocuments(len(names), most)
        for batch in (b.slice(at, AT_ONCE) for b in batches for at in range(0, len(b), AT_ONCE)):
            scores = np.zeros((len(batch), len(names)), np.int64)
            for k, text in enumerate(batch.column("text")):
                n, found = scanner.count(text.as_buffer().to_pybytes())
                if found:
                    scores[k] = scored(n, found)
            best.add(batch.column("doc_id"), scores)
        if best.ids is not None:
            yield pa.RecordBatch.from_arrays([names.take(pa.array(best.item)), best.ids.take(pa.array(best.doc)), pa.array(best.score)],
                                             ["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, f"item_id {item_type.simpleString()}, doc_id {dict(docs.dtypes)['doc_id']}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``most`` best documents for each item, best first.

    A document scores for every term of the item that it holds, more for rare
    terms, for repeats and in short documents. Equal scores rank by ``doc_id``.
    Documents and items without terms (NULL and empty texts among them) have
    no rows. Rows of ``items`` that share an id are one item, and repeated
    documents rank beside each other. Items are taken in groups that fit one
    automaton.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.countDistinct("item_id"), F.sum(F.length("text"))).first()
    groups = max(1, -(-size[0] // ITEMS), -(-(size[1] or 0) // CHARACTERS))
    item_type, found = items.schema["item_id"].dataType, []
    for k in range(groups):
        terms: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == k).select("item_id", "text").toLocalIterator():
            terms.setdefault(row.item_id, set()).update(terms_of(row.text))
        found.append(best_documents(texts, terms, item_type, most))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
