"""Compare versions of documents by invertible Bloom lookup sketches.

A text is a set of paragraph digests. A sketch spreads them over three tables
of cells, one cell of each per digest; a cell keeps how many digests it holds,
their XOR, and the XOR of a check value. Subtracting two sketches cancels what
the versions share. A cell that then holds a single digest gives it away, and
taking it out of its other cells may free more: peeling recovers every
paragraph that differs, unless the sketch is too small for the difference. Such
pairs are tried again with larger sketches until all are peeled.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.rows import stored, text_key
from tidepool.runtime import read_table

CELLS = 8  # per table of a document's own sketch
ROUNDS = 12  # peeling steps of one attempt
#: A paragraph ends at the first line or sentence end after 40 characters, or after 240.
PARAGRAPH = r"(?s).{40,240}?(?:[.!?\n]+\s*|$)|.{1,240}"


def paragraph_digests(text: Column) -> Column:
    """The different digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def cell(digest: Column, table: int | Column, cells: int | Column, seed: int = 0) -> Column:
    """The digest's cell in one of the three tables."""
    return F.pmod(F.xxhash64(digest, F.lit(table) if isinstance(table, int) else table, F.lit(seed)), cells)


def check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def sketch_text(digests: Column, cells: int = CELLS) -> Column:
    """A sketch as text: per cell the count, the XOR of its digests and of their check values, in hexadecimal."""
    def one(at: Column) -> Column:
        own = F.filter(digests, lambda d: cell(d, (at / cells).cast("int"), cells) == at % cells)
        total = F.aggregate(own, F.lit(0).cast("long"), lambda s, d: s.bitwiseXOR(d))
        checks = F.aggregate(own, F.lit(0).cast("long"), lambda s, d: s.bitwiseXOR(check(d)))
        return F.concat_ws(".", F.hex(F.size(own)), F.hex(total), F.hex(checks))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3 * cells - 1)), one), " ")


def peel(pairs: DataFrame, cells: Column, seed: int) -> DataFrame:
    """``(pair, differing, left)`` for ``pairs (pair, ours, theirs)`` of digest sets.

    ``differing`` counts the recovered digests; ``left`` is true where some
    could not be recovered. Each step opens the single cells of one table, so
    no digest is taken out twice. ``pairs`` must be partitioned by ``pair``;
    then no step shuffles.
    """
    tables = [0, 1, 2]
    sides = F.explode(F.concat(F.transform("ours", lambda d: F.struct(d.alias("key"), F.lit(1).alias("n"))),
                               F.transform("theirs", lambda d: F.struct(d.alias("key"), F.lit(-1).alias("n")))))
    rows = pairs.select("pair", cells.cast("int").alias("cells"), sides.alias("d")).select(
        "pair", "cells", F.col("d.n").alias("n"), F.col("d.key").alias("key"), check(F.col("d.key")).alias("sum"), F.explode(F.array(*map(F.lit, tables))).alias("part"))
    rows = rows.withColumns({"cell": cell(F.col("key"), F.col("part"), F.col("cells"), seed), "found": F.lit(0)})

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pair", "cells", "part", "cell").agg(
            F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("sum").alias("sum"), F.sum("found").alias("found")
        ).where("n <> 0 or key <> 0 or sum <> 0 or found > 0")

    def row(part: int | Column, at: Column, n: Column, key: Column, total: Column, found: Column) -> Column:
        part = F.lit(part) if isinstance(part, int) else part
        return F.struct(part.cast("int").alias("part"), at.cast("long").alias("cell"), n.cast("long").alias("n"), key.cast("long").alias("key"),
                        total.cast("long").alias("sum"), found.cast("long").alias("found"))

    zero = F.lit(0)
    rows = merged(rows)
    for step in range(ROUNDS):
        own = step % 3
        key = F.col("key")
        single = (F.col("part") == own) & (F.abs("n") == 1) & (F.col("sum") == check(key))
        freed = F.array(row(3, zero, zero, zero, zero, F.lit(1)),
                        *[row(t, cell(key, t, F.col("cells"), seed), -F.col("n"), key, F.col("sum"), zero) for t in tables if t != own])
        same = F.array(row(F.col("part"), F.col("cell"), F.col("n"), key, F.col("sum"), F.col("found")))
        rows = merged(rows.select("pair", "cells", F.inline(F.when(single, freed).otherwise(same))))
    return rows.groupBy("pair").agg(F.sum("found").alias("differing"), F.max(F.col("part") < 3).alias("left"))


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """``(pair, differing)`` for every row of ``pairs (pair, ours, theirs)`` that has any digest.

    The first attempt has the size of a document's own sketch. Pairs that are
    not peeled go on with sketches for as many differences as they could have,
    then with ever larger ones. The digests are partitioned by ``pair`` once and
    kept on the executors' disks, so that only the names of failed pairs are
    shuffled for the next attempt.
    """
    placed = pairs.select("pair", "ours", "theirs").repartition("pair").persist(StorageLevel.DISK_ONLY)
    done, open_, attempt = [], placed, 0
    try:
        while True:
            room = F.greatest(F.lit(CELLS), F.ceil((F.size("ours") + F.size("theirs")) / 2)) * 2 ** max(0, attempt - 1)
            tried = stored(peel(open_, F.lit(CELLS) if not attempt else room, attempt), "peeled")
            done.append(tried.where("not left").select("pair", "differing"))
            failed = tried.where("left").select("pair")
            if failed.isEmpty():
                return reduce(DataFrame.union, done)
            open_ = placed.join(failed, "pair", "left_semi")
            attempt += 1
    finally:
        placed.unpersist()


def one_before(docs: DataFrame) -> DataFrame:
    """For every different ``(doc_id, text_key)``, the one before it by descending ``doc_id`` and its length.

    The first follows the last. Rows are range-partitioned, and only the last
    row of each partition is handed to the next one by the driver.
    """
    order = [F.desc_nulls_last("doc_id"), F.asc("text_key")]
    ids = docs.select("doc_id", text_key(), F.char_length(F.coalesce("text", F.lit(""))).alias("n")).distinct()
    ids = stored(ids.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "order")
    own = F.struct("doc_id", "text_key", "n")
    place = F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), "text_key")
    lasts = sorted(ids.groupBy("part").agg(F.max_by(own, place).alias("last")).collect(), key=lambda r: r.part)
    border = docs.sparkSession.createDataFrame([(r.part, p.last) for r, p in zip(lasts, [*lasts[-1:], *lasts[:-1]])],
                                               f"at int, last struct<doc_id:{dict(docs.dtypes)['doc_id']},text_key:long,n:int>")
    before = F.lag(own).over(Window.partitionBy("part").orderBy(*order))
    return ids.withColumn("before", before).join(F.broadcast(border), F.col("part") == F.col("at")).select(
        "doc_id", "text_key", F.coalesce("before", "last").alias("before"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Each document's sketch beside that of an edited version and of the next document.

    The edited text has its last third replaced by the start of the next
    document, by descending ``doc_id``; the last is followed by the first.
    Likeness is the share of paragraphs that two texts have in common, 1 for
    two empty ones. NULL texts are empty. Rows that are equal in ``doc_id`` and
    text count once in the order and get the same result.
    """
    texts = docs.select("doc_id", text_key(), F.coalesce("text", F.lit("")).alias("text"))
    order = stored(one_before(docs), "neighbours")

    def on(a: str, b: str) -> Column:
        return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))

    handed = texts.alias("t").join(order.alias("o"), on("t", "o")).select(
        "before.doc_id", "before.text_key", F.substring("text", F.lit(1), F.floor(F.col("before.n") / 3).cast("int")).alias("start"),
        paragraph_digests(F.col("text")).alias("next"))
    if texts.count() > order.count():
        handed = handed.dropDuplicates(["doc_id", "text_key"])
    n = F.char_length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), F.col("start"))
    made = stored(texts.alias("t").join(handed.alias("h"), on("t", "h")).select("t.doc_id", "text", "next", n.alias("n_chars"), edited.alias("edited")).select(
        F.monotonically_increasing_id().alias("at"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next",
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed")), "digests")
    pairs = made.select(F.explode(F.array(*[
        F.struct((F.col("at") * 2 + k).alias("pair"), F.col("own").alias("ours"), F.col(c).alias("theirs"))
        for k, c in enumerate(("changed", "next"))])).alias("p")).select("p.*")
    found = differing_paragraphs(pairs).groupBy(F.floor(F.col("pair") / 2).alias("at")).agg(
        *[F.max(F.when(F.col("pair") % 2 == k, F.col("differing"))).alias(f"d{k}") for k in (0, 1)])

    def likeness(other: Column, differing: str) -> Column:
        total, d = F.size("own") + other, F.coalesce(differing, F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - d) / (total + d))

    made = made.withColumn("next", F.size("next"))  # its digests are no longer needed
    return made.join(found, "at", "left").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", sketch_text(F.col("own")).alias("fingerprint"),
        sketch_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.size("changed"), "d0").alias("near_edited"), likeness(F.col("next"), "d1").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every document with its edited version and with the next document."""
    return compare_versions(read_table(spark, data_dir, "documents"))
