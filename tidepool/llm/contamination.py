"""Find short benchmark items inside long documents by MinHash containment.

An item is contained in a document that holds most of its word shingles. The
usual MinHash of a whole document says little about so small a part of it, so
the sketch is the item's: its smallest shingle hashes, just enough that any
document with the required share must hold one of them. Sketches are
partitioned by size: a document is compared only with items of the size
classes that fit into it. Candidates are then verified by counting the exact
shingles they share. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import pack_rows, sent_if_small, stored, text_key, unpack_rows
from tidepool.runtime import read_table

SMALL_TABLE = 1_000_000  # rows of numbers up to which a table is sent to all executors


def with_words(df: DataFrame) -> DataFrame:
    """Add ``words``: runs of letters and digits in lower case. Texts without any are left out."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    return df.withColumn("words", words).drop("text").where(F.size("words") > 0)


def explode_shingles(df: DataFrame, size: int) -> DataFrame:
    """One row per shingle, with the place ``at`` of its first word; a text of fewer words has one."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))).alias("at"))


def size_class(n: Column) -> Column:
    """The power of two that a number of shingles reaches."""
    return F.floor(F.log2(n)).cast("int")


def find_contained(docs: DataFrame, items: DataFrame, size: int = 5, share: float = 0.8, short_inside: bool = True) -> DataFrame:
    """``(doc_id, text_key, item_id, shared, containment)`` for every item that a document contains.

    ``containment`` is the share of the item's distinct ``size``-word shingles
    that the document holds, at least ``share``. Items and documents without
    words match nothing. An item shorter than a shingle is found where its words
    stand in a row; without ``short_inside``, only in a document of no other
    words. ``text_key`` tells rows of one ``doc_id`` apart.
    """
    def shingles(df: DataFrame, of: Callable[..., Column], sizes: Iterable[int] = (size,)) -> DataFrame:
        made = [explode_shingles(df, n).withColumn("shingle", of(*[F.get("words", F.col("at") + k) for k in range(n)])) for n in sizes]
        return reduce(DataFrame.union, made).drop("words", "at")

    def spell(*words: Column) -> Column:
        return F.concat_ws(" ", *words)

    texts = items.select(text_key().alias("item"), "text").where("text is not null").dropDuplicates(["item"])
    of_items = with_words(texts)
    short = of_items.where(F.size("words") < size).select(F.size("words")).distinct().collect() if short_inside else []
    sizes = [size, *sorted(r[0] for r in short)]
    ranked = shingles(of_items, F.xxhash64).groupBy("item").agg(F.sort_array(F.collect_set("shingle")).alias("hashes"))
    need = F.ceil(F.size("hashes") * share - 1e-9).cast("int")
    sketches = stored(ranked.withColumn("need", need).select(
        size_class(F.col("need")).alias("class"), F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - F.col("need") + 1)).alias("shingle"))
        .groupBy("shingle").agg(F.min("class").alias("class")), "sketches")
    rows = docs.select("doc_id", text_key(), "text")
    searched = shingles(with_words(rows).withColumn("fits", size_class(F.greatest(F.size("words") - size + 1, F.lit(1)))), F.xxhash64, sizes)
    candidates = stored(searched.join(sent_if_small(sketches, SMALL_TABLE), "shingle").where("class <= fits")
                        .select("doc_id", "text_key").distinct(), "candidates")
    exact = shingles(of_items, spell).distinct()
    exact = stored(exact.join(exact.groupBy("item").agg(F.count("*").alias("of")), "item"), "items")
    wanted = sent_if_small(candidates.toDF("id", "key"), SMALL_TABLE)
    held = shingles(with_words(rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")), spell, sizes)
    found = (held.join(sent_if_small(exact, SMALL_TABLE), "shingle").groupBy("doc_id", "text_key", "item", "of")
             .agg(F.count_distinct("shingle").alias("shared")).where(F.col("shared") >= F.col("of") * share - 1e-9))
    named = items.select("item_id", text_key().alias("item")).distinct()
    return found.join(sent_if_small(named, SMALL_TABLE), "item").select(
        "doc_id", "text_key", "item_id", "shared", (F.col("shared") / F.col("of")).alias("containment"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain none of the items.

    Items of fewer than 5 words also stand in clean texts, so they only count
    as a whole document.
    """
    found = stored(find_contained(docs, items, short_inside=False).select("doc_id", "text_key").distinct(), "contaminated")
    rows = pack_rows(docs).select("row", text_key().alias("key"))
    return unpack_rows(rows.join(sent_if_small(found, SMALL_TABLE), F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
                                 & (F.col("key") == F.col("text_key")), "left_anti"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds at least four fifths of a benchmark item's 5-word shingles, with the item."""
    return find_contained(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_key")
