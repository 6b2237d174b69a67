"""Remove long repeated passages, found by bucket-pointer refinement.

A passage of ``length`` bytes is repeated if it starts at two places of the
corpus. Suffixes are bucketed by q-grams and buckets refined by the bucket
identifiers of later offsets, as a suffix array is built, but only where a
repeat is possible:

1. Every window of ``length`` bytes points to its smallest q-gram. Neighbouring
   windows with the same one form a segment, so equal windows always lie in
   segments of one bucket. A bucket with one segment holds no repeat, and
   segments that are equal as a whole are repeated as a whole.
2. In the other buckets, windows are sorted by the bucket identifier of their
   first bytes. Those left alone in a bucket drop out; the others are sorted by
   the identifier at the offset where the first ended, and so on. Each round
   reuses the identifiers of the round before, so the compared length doubles.

Only segment hashes are shuffled in the first step and only the bytes of
undecided segments in the second. Buckets of many different segments are
refined in parts whose distinct windows are then compared across parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import pack_rows, stored, text_key, with_fields
from tidepool.runtime import read_table

BLOCK = 1 << 18  # bytes worked on at once
LONGEST = 1024  # windows of one segment at most
PART = 8192  # different segments of one bucket that are refined together
MIX = np.uint64(0xBF58476D1CE4E5B9)


class Rolling:
    """Hashes of any byte range from running sums of a polynomial modulo 2^64."""

    def __init__(self, seed: int, size: int):
        rng = np.random.default_rng(seed)
        self.table = rng.integers(1, 2**63, 256, dtype=np.uint64)
        base = int(rng.integers(2**40, 2**62)) | 1
        inverse = pow(base, -1, 2**64)
        self.power, self.back = (np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
                                 for b in (base, inverse))

    def over(self, data: np.ndarray) -> Rolling:
        self.sums = np.concatenate([[np.uint64(0)], (self.table[data] * self.power[:len(data)]).cumsum(dtype=np.uint64)])
        return self

    def ranges(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[:len(self.sums)][start]
        h ^= h >> np.uint64(31)
        h *= MIX
        h ^= h >> np.uint64(29)
        return h


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, from running minima of blocks in both directions."""
    n = len(values)
    grid = np.pad(values, (0, -n % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, q: int, g: Rolling, c: Rolling) -> tuple:
    """Segments of the windows that start in ``[starts, ends)``, the window starts of each text in ``data``.

    Gives ``(text, from, to, bucket, content, own)``: window starts ``from`` to
    ``to`` (excluded), the smallest q-gram, a hash of all their bytes, and
    whether the q-gram stands more than once in them.
    """
    grams = g.over(data).ranges(slice(0, len(data) - q + 1), slice(q, None))
    place = np.arange(len(grams), dtype=np.uint64)
    high, low = grams & np.uint64(~0xFFFFF & (2**64 - 1)), np.uint64(0xFFFFF)
    first = sliding_min(high | place, length - q + 1)
    last = sliding_min(high | (low - place), length - q + 1)
    sizes = ends - starts
    window = np.repeat(starts - np.concatenate([[0], sizes.cumsum()[:-1]]), sizes) + np.arange(sizes.sum())
    text = np.repeat(np.arange(len(starts)), sizes)
    bucket = first[window] >> np.uint64(20)
    new = np.append(True, (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]))
    at = np.flatnonzero(new)
    since = np.arange(len(window)) - np.repeat(at, np.diff(np.append(at, len(window))))
    at = np.flatnonzero(since % LONGEST == 0)
    until = np.append(at[1:], len(window)) - 1
    a, b = window[at], window[until]
    own = (first[a] & low) != low - (last[b] & low)
    content = c.over(data).ranges(a, b + length)
    return text[at], a, b + 1, bucket[at].view(np.int64), content.view(np.int64), own


def find_segments(docs: DataFrame, length: int, q: int) -> DataFrame:
    """Every text's segments; ``lo`` and ``hi`` bound their window starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g, c = Rolling(1, BLOCK + 2 * length), Rolling(2, BLOCK + 2 * length)
        for batch in batches:
            held, size = [], 0
            for i, text in enumerate(batch.column("text")):
                data = text.as_buffer()
                for base in range(0, len(data) - length + 1, BLOCK):
                    piece = np.frombuffer(data, np.uint8)[base:base + BLOCK + length - 1]
                    if size + len(piece) > BLOCK + length:
                        yield made(batch, held, g, c)
                        held, size = [], 0
                    held.append((i, base, piece))
                    size += len(piece)
            if held:
                yield made(batch, held, g, c)

    def made(batch: pa.RecordBatch, held: list, g: Rolling, c: Rolling) -> pa.RecordBatch:
        index, base, pieces = zip(*held)
        sizes = np.array([len(p) for p in pieces])
        starts = sizes.cumsum() - sizes
        text, lo, hi, *rest = segments(np.concatenate(pieces), starts, starts + sizes - length + 1, length, q, g, c)
        shift = np.array(base)[text] - starts[text]
        who = pa.array(np.array(index)[text])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(who), batch.column("text_key").take(who),
             *map(pa.array, (lo + shift, hi + shift, *rest))],
            ["doc_id", "text_key", "lo", "hi", "bucket", "content", "own"])

    return docs.select("doc_id", text_key(), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, lo long, hi long, bucket long, content long, own boolean")


def repeated_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, group: np.ndarray, length: int,
                     g: Rolling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine buckets of windows: ``(segment, window, identifier)``, then those whose bucket holds others.

    ``starts`` and ``ends`` bound each segment's window starts in ``data``;
    windows are compared within one ``group``. The first identifiers stand for
    q-grams; each round joins them with those at the offset where they end.
    """
    sizes = ends - starts
    segment = np.repeat(np.arange(len(starts)), sizes)
    window = np.repeat(starts - np.concatenate([[0], sizes.cumsum()[:-1]]), sizes) + np.arange(sizes.sum())
    salt = group.view(np.uint64)[segment] * MIX
    size = max(1, length // 8)
    ids = g.over(data).ranges(slice(0, len(data) - size + 1), slice(size, None))
    open_ = np.arange(len(window))
    while True:
        key = ids[window[open_]] ^ salt[open_]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        shared = np.append(same, False) | np.append(False, same)
        open_ = np.sort(open_[order[shared[:len(open_)]]])
        if size == length:
            return segment, window, ids[window], open_
        step = min(size, length - size)
        ids = (ids[:-step] * MIX) ^ (ids[:-step] >> np.uint64(32)) ^ ids[step:] * np.uint64(0x9E3779B97F4A7C15)
        size += step


def refine(cut: DataFrame, length: int, key_type: str) -> DataFrame:
    """Repeated windows of undecided segments as ``(doc_id, text_key, lo, hi)``.

    Segments of divided buckets also give one row per distinct window, with
    its identifier, to be compared with the bucket's other parts.
    """
    names = ["bucket", "doc_id", "text_key", "lo", "hi", "window"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, size = [], 0
        for batch in batches:
            for k in range(0, len(batch), 256):
                rest.append(batch.slice(k, 256))
                size += rest[-1].column("bytes").nbytes
                if size > 4 * BLOCK:
                    table = pa.Table.from_batches(rest).combine_chunks()
                    part = np.stack([table[c].to_numpy() for c in ("bucket", "part")])
                    cut_at = int(np.flatnonzero((part != part[:, -1:]).any(axis=0))[-1]) + 1 if (part != part[:, -1:]).any() else 0
                    if cut_at:
                        yield found(table.slice(0, cut_at))
                    rest = table.slice(cut_at).to_batches()
                    size = sum(b.column("bytes").nbytes for b in rest) if cut_at else 0
        if rest:
            yield found(pa.Table.from_batches(rest).combine_chunks())

    def found(t: pa.Table) -> pa.RecordBatch:
        pieces = [np.frombuffer(b.as_buffer(), np.uint8) for b in t["bytes"]]
        sizes = np.array([len(p) for p in pieces])
        starts = sizes.cumsum() - sizes
        data = np.concatenate(pieces)
        group = t["bucket"].to_numpy()
        together = group * 31 + t["part"].to_numpy()
        segment, window, ids, repeated = repeated_windows(
            data, starts, starts + sizes - length + 1, together, length, Rolling(3, len(data)))
        run_ends = np.append((np.diff(window[repeated]) != 1) | (np.diff(segment[repeated]) != 0), True)[:len(repeated)]
        last = np.flatnonzero(run_ends)
        first = np.append(0, last[:-1] + 1)[:len(last)]
        split = np.flatnonzero(t["parts"].to_numpy()[segment] > 1)
        split = split[np.unique(np.stack([together[segment[split]].view(np.uint64), ids[split]]), axis=1, return_index=True)[1]]
        who = np.concatenate([segment[repeated[first]], segment[split]])
        lo = np.concatenate([window[repeated[first]], window[split]]) - starts[who]
        hi = np.concatenate([window[repeated[last]], window[split]]) - starts[who] + 1
        base = t["lo"].to_numpy()[who]
        known = pa.array(np.concatenate([np.zeros(len(first), np.int64), ids[split].view(np.int64)]),
                         mask=np.arange(len(who)) < len(first))
        at = pa.array(who)
        return pa.RecordBatch.from_arrays(
            [pa.array(group[who]), *[t[c].combine_chunks().take(at) for c in names[1:3]], pa.array(base + lo), pa.array(base + hi), known], names)

    dealt = cut.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    rows = stored(dealt.mapInArrow(run, f"bucket long, doc_id {key_type}, text_key long, lo long, hi long, window long"), "refined")
    across = rows.where("window is not null").groupBy("bucket", "window").agg(
        F.count("*").alias("n"), F.collect_list(F.struct("doc_id", "text_key", "lo", "hi")).alias("at")).where("n > 1")
    return rows.where("window is null").select("doc_id", "text_key", "lo", "hi").union(
        across.select(F.inline("at")))


def repeated_ranges(docs: DataFrame, length: int = 400, q: int = 64) -> DataFrame:
    """``(doc_id, text_key, lo, hi)``: ranges of window starts whose ``length`` bytes also start elsewhere."""
    at = ["doc_id", "text_key", "lo", "hi"]
    made = stored(find_segments(docs, length, q), "segments")
    buckets = made.groupBy("bucket").agg(
        F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("equal"), F.max("own").alias("own")
    ).where("n > 1 or own").select("bucket", (F.col("equal") & (F.col("n") > 1)).alias("whole"))
    shared = stored(made.join(buckets, "bucket"), "shared")
    open_ = shared.where("not whole")
    contents = stored(open_.groupBy("bucket", "content").agg(F.count("*").alias("n"), F.min(F.struct(*at)).alias("at")), "contents")
    copied = open_.join(contents.where("n > 1"), ["bucket", "content"], "left_semi")
    parts = contents.groupBy("bucket").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    wanted = contents.join(parts, "bucket").select(
        "at.*", F.struct("bucket", "parts", F.pmod("content", "parts").cast("int").alias("part"), "at.lo", "at.hi").alias("segment"))
    wanted = wanted.groupBy("doc_id", "text_key").agg(F.collect_list("segment").alias("segments"))
    texts = docs.select(F.col("doc_id").alias("id"), text_key().alias("key"), F.encode("text", "UTF-8").alias("bytes"))
    cut = (wanted.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
           .select("doc_id", "text_key", "bytes", F.explode("segments").alias("s"))
           .select("doc_id", "text_key", "s.*", F.expr(f"substring(bytes, int(s.lo) + 1, int(s.hi - s.lo) + {length - 1})").alias("bytes")))
    return shared.where("whole").select(at).union(copied.select(at)).union(refine(cut, length, dict(docs.dtypes)["doc_id"]))


def remove_repeats(docs: DataFrame, length: int = 400, q: int = 64) -> DataFrame:
    """``row``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the texts; overlapping places count. All copies lose the
    passage. NULL texts are empty, and texts shorter than ``length`` stay whole.
    """
    ranges = repeated_ranges(docs, length, q).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("lo", "hi")).alias("ranges"))
    rows = pack_rows(docs).withColumns({"id": F.col("row.doc_id"), "key": text_key()})
    joined = rows.join(ranges, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left")
    schema = with_fields(rows, "kept binary, n_bytes long, n_removed long, n_spans long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [cut_out(t.as_buffer().to_pybytes(), r.values if r.is_valid else None, length)
                   for t, r in zip(batch.column("text"), batch.column("ranges"))]
            kept, *counts = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                schema.names)

    return joined.select("row", "text", "ranges").mapInArrow(run, schema)


def cut_out(data: bytes, ranges: pa.StructArray | None, length: int) -> tuple[bytes, int, int, int]:
    """The bytes outside all windows that start in ``ranges``, and the counts of bytes, removed bytes and runs."""
    if ranges is None:
        return data, len(data), 0, 0
    lo, hi = (ranges.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(lo)
    lo, end = lo[order], np.maximum.accumulate(hi[order] + length - 1)
    new = np.append(True, lo[1:] > end[:-1])
    lo, end = lo[new].tolist(), end[np.append(new[1:], True)].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *end], [*lo, len(data)]))
    return kept, len(data), len(data) - len(kept), len(lo)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents with repeated passages cut out of their texts; those left empty by it go.

    A character that is cut in part goes whole. ``n_chars``, where there is
    one, follows the new text.
    """
    found = remove_repeats(docs, length).where("n_removed = 0 or length(kept) > 0")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    new = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns])
