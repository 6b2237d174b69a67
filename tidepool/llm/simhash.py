"""Near-duplicate groups by SimHash, compared at the anchors of a covering code.

The anchors are pairs of words of the binary Golay code over 46 of the 64
fingerprint bits: any 23 bits lie within 3 bits of exactly one word. Two
fingerprints at most ``d`` bits apart have a point between them that is within
``ceil(d / 2)`` bits of both, and that point has its anchor within the covering
radius. So each fingerprint goes to every anchor that a change of up to
``ceil(d / 2)`` bits leads to, and fingerprints are compared per anchor only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.graph import components
from tidepool.llm.rows import add_columns, pack_rows, stored, text_key, unpack_rows
from tidepool.runtime import read_table

GENERATOR, BITS, RADIUS = 0b101011100011, 23, 3  # of the Golay code
CROWD = 256  # fingerprints at one anchor from which the finest code takes over
BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the words' shingles, repeats included; 0 for a text without words.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed
    42). Words are runs without ASCII white space; A-Z are lower-cased. A text
    of fewer words is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    total, n = np.zeros(64, np.int64), len(starts)
    spans = list(zip(starts, ends[size - 1:].tolist()))
    for k in range(0, n, 65536):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[k:k + 65536]], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BIT[2 * total > n].sum())


def golay_errors() -> np.ndarray:
    """For every remainder of division by the generator, the bits (3 at most) that lead back to a code word."""
    table = np.zeros(1 << 11, np.uint64)
    for n in range(RADIUS + 1):
        for bits in combinations(range(BITS), n):
            word = sum(1 << b for b in bits)
            table[int(remainders(np.array([word], np.uint64))[0])] = word
    return table


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, read as polynomials over two elements, by the generator."""
    words = words.copy()
    for bit in range(BITS - 1, 10, -1):
        high = (words >> np.uint64(bit)) & np.uint64(1)
        words ^= high * np.uint64(GENERATOR << (bit - 11))
    return words


ERRORS = golay_errors()


def anchors_of(prints: np.ndarray) -> np.ndarray:
    """The nearest anchor of each fingerprint, as a number of 46 bits."""
    mask = np.uint64((1 << BITS) - 1)
    halves = [(prints >> np.uint64(s)) & mask for s in (0, BITS)]
    low, high = (h ^ ERRORS[remainders(h).astype(np.int64)] for h in halves)
    return low | (high << np.uint64(BITS))


def reached_anchors(prints: np.ndarray, distance: int, finest: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(index, anchor)`` for every anchor that a pair at most ``distance`` bits apart could share.

    With ``finest`` every 64-bit number is an anchor of its own.
    """
    index, found = [], []
    flips = [sum(int(BIT[b]) for b in bits)
             for n in range(-(-distance // 2) + 1) for bits in combinations(range(64 if finest else 2 * BITS), n)]
    for k in range(0, len(prints), 4096):
        moved = prints[k:k + 4096, None] ^ np.array(flips, np.uint64)
        at = np.sort(moved if finest else anchors_of(moved), axis=1)
        new = np.ones(at.shape, bool)
        new[:, 1:] = at[:, 1:] != at[:, :-1]
        index.append(np.nonzero(new)[0] + k)
        found.append(at[new])
    return np.concatenate(index or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, np.uint64)])


def spread_to_anchors(prints: DataFrame, distance: int, finest: bool = False) -> DataFrame:
    """``(anchor, print)`` rows of distinct fingerprints ``print``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy().view(np.uint64)
            for k in range(0, len(own), 16384):
                index, anchor = reached_anchors(own[k:k + 16384], distance, finest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(own[k:k + 16384][index].view(np.int64))], ["anchor", "print"])

    return prints.select("print").mapInArrow(run, "anchor long, print long")


def links_at_anchors(spread: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between fingerprints of one anchor that differ in at most ``distance`` bits.

    Rows arrive sorted by anchor; each is compared with those after it at its
    anchor, all anchors at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rest, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])])
            cut = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            rest = rows[:, cut:]
            yield pairs(*rows[:, :cut])
        yield pairs(*rest)

    def pairs(anchor: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        own, a, b = prints.view(np.uint64), [], []
        left = np.arange(len(anchor))
        step = 1
        while len(left := left[left + step < len(anchor)]):
            left = left[anchor[left] == anchor[left + step]]
            near = left[np.bitwise_count(own[left] ^ own[left + step]) <= distance]
            a.append(prints[near])
            b.append(prints[near + step])
            step += 1
        joined = [pa.array(np.concatenate(x or [prints[:0]])) for x in (a, b)]
        return pa.RecordBatch.from_arrays(joined, ["a", "b"])

    dealt = spread.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints ``print`` at most ``distance`` bits apart.

    Crowded anchors are left to the finest code, whose anchors hold no more
    fingerprints than can differ from one number in half the distance.
    """
    spread = stored(spread_to_anchors(prints, distance), "anchors")
    crowded = spread.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor")
    quiet = spread.join(crowded, "anchor", "left_anti")
    packed = spread.join(crowded, "anchor").select("print").distinct()
    return links_at_anchors(quiet, distance).union(
        links_at_anchors(spread_to_anchors(packed, distance, finest=True), distance))


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key``, ``print``, ``root`` and ``component_id`` of every document.

    Fingerprints link at ``distance`` or fewer differing bits. ``root`` is the
    component's smallest fingerprint and ``component_id`` its smallest
    ``doc_id``, NULL if it has none. NULL and empty texts have fingerprint zero
    and link like any other. ``text_key`` is a hash of the text, which tells
    rows of one ``doc_id`` apart.
    """
    def prints(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    texts = docs.select("doc_id", text_key(), "text")
    made = stored(add_columns(pack_rows(texts), lambda: prints, "print long")
                  .select("row.doc_id", "row.text_key", "print"), "fingerprints")
    first = made.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(first, distance))
    linked = first.join(roots, first.print == roots.node, "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return made.join(linked.join(named, "root").select("print", "root", "component_id"), "print")


def keep_one_of_each(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """The documents without their near duplicates: of each component, the one of the smallest ``doc_id`` stays."""
    found = near_duplicates(docs, distance, shingle)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    chosen = found.groupBy("root").agg(F.min(order).alias("kept")).select("kept.*")
    rows = pack_rows(docs).select("row", text_key().alias("key"))
    kept = rows.join(chosen, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_semi")
    return unpack_rows(kept.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "key"]))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint over 3-word shingles and the group it reaches by steps of 2 bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
