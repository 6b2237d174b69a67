"""Pack tokenized documents into fixed-length training sequences.

Only the lengths of pieces matter to a packing, so it is planned on their
histogram: at most ``size`` counts, however many documents there are. Bins are
filled greedily with the longest pieces that fit. Then a bin's smallest piece
gives way to two unpacked ones wherever they fill the gap more tightly. A bin
pattern is used as often as the counts allow. Pieces take the places of their
length in the order of their numbers, which needs no shuffle of the documents.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.rows import stored
from tidepool.runtime import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"  # the ids of the vocabulary as ranks


def token_encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level encoder whose ranks lie in ``folder``, with the tokens added to its vocabulary."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut_pieces(n: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, the first with what is left over."""
    first = n % size or size
    return [(0, first), *[(at, size) for at in range(first, n, size)]]


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Bins for ``counts[length]`` pieces of each length, as ``(lengths, number of such bins)``."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = []
    for longest in range(size, 0, -1):
        while left[longest]:
            free, lengths = left.copy(), []
            gap = size
            while (fits := np.flatnonzero(free[:gap + 1])).size:
                length = int(fits[-1])
                lengths.append(length)
                free[length] -= 1
                gap -= length
            while gap and len(lengths) > 1 and (pair := tighter_pair(free, gap + lengths[-1], lengths[-1])):
                free[lengths.pop()] += 1
                for length in pair:
                    free[length] -= 1
                lengths = sorted([*lengths, *pair], reverse=True)
                gap = size - sum(lengths)
            need = Counter(lengths)
            times = min(int(left[length]) // n for length, n in need.items())
            for length, n in need.items():
                left[length] -= n * times
            bins.append((lengths, times))
    return bins


def tighter_pair(free: np.ndarray, gap: int, replaced: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum above ``replaced`` and at most ``gap``."""
    there = np.flatnonzero(free[:gap])
    if not len(there):
        return None
    best = np.searchsorted(there, gap - there, "right") - 1  # the longest partner of each
    ok = best >= 0
    a, b = there[ok], there[best[ok]]
    ok = (a != b) | (free[a] > 1)
    a, b = a[ok], b[ok]
    if not len(a) or (a + b).max() <= replaced:
        return None
    k = int((a + b).argmax())
    return int(a[k]), int(b[k])


def tokenized_pieces(docs: DataFrame, folder: str, size: int, end: int) -> DataFrame:
    """Each document's pieces, numbered per task and length (``task``, ``nth``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(token_encoder(folder).encode, allowed_special="all")
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            doc, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text), end], "<u4")
                for piece, (at, length) in enumerate(cut_pieces(len(ids), size)):
                    doc.append(i)
                    rows.append((piece, at, length, zlib.crc32(ids[at:at + length]), task, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 5))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *columns],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long, task long, nth long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 1024, end: int = 2) -> DataFrame:
    """One row per piece with its sequence and its place there.

    Documents longer than ``size`` tokens, their end token included, are cut;
    the first piece takes what is left over. NULL and empty texts are the end
    token alone. ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR and
    must be readable on the executors.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size, end), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in counts}
    used, sequence = Counter(), 0
    for lengths, times in plan_bins(counts, size):
        at = 0
        for length in lengths:
            places[length].append((used[length], sequence, at))
            used[length] += times
            at += length
        sequence += times
    tables = {length: np.array(rows, np.int64).T for length, rows in places.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            place = np.empty((2, len(nth)), np.int64)
            for one in np.unique(length):
                here = np.flatnonzero(length == one)
                first, sequence, at = tables[one]
                k = np.searchsorted(first, nth[here], "right") - 1
                place[:, here] = sequence[k] + nth[here] - first[k], at[k]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, place)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("skip")).alias("nth"))
    return numbered.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
