"""Carry whole input rows through text operators, whatever columns they have.

Operators work on two columns of their own: ``row``, a struct of every input
column, and ``text``, with NULL read as the empty string. Input columns can
therefore never clash with the columns an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidepool.runtime import job_dir


def field(name: str) -> Column:
    """A column by its literal name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def pack_rows(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` as ``(row, text)``."""
    return df.select(F.struct(*[field(c) for c in df.columns]).alias("row"),
                     F.coalesce(field(text).cast("string"), F.lit("")).alias("text"))


def text_key() -> Column:
    """A hash of ``text``, NULL read as empty, that tells rows of one ``doc_id`` apart."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")


def unpack_rows(df: DataFrame) -> DataFrame:
    """The input columns again."""
    return df.select("row.*")


def with_fields(rows: DataFrame, fields: str) -> StructType:
    """The schema of ``row`` and then ``fields``."""
    return StructType([rows.schema["row"], *StructType.fromDDL(fields).fields])


def add_columns(rows: DataFrame, setup: Callable[[], Callable[[list[str]], list]], fields: str) -> DataFrame:
    """``rows`` without their text, with ``fields`` that a function computes from each batch of texts.

    ``setup`` runs once per task and returns that function, which gives one
    list or array per field.
    """
    schema = with_fields(rows, fields)
    types = [to_arrow_type(f.dataType) for f in schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            columns = [pa.array(c, t) for c, t in zip(compute(batch.column("text").to_pylist()), types)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], schema.names)

    return rows.select("row", "text").mapInArrow(run, schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the key's text falls in ``fold``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == fold


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared one, and read back.

    Later steps read the files, so a lost executor never repeats the work
    behind them.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> list[tuple[str, int]]:
    """A bounded sample of labelled texts, chosen by a hash of their key.

    A key labelled more than once counts as 1 if any of its labels is 1; rows
    without a key or label are left out. At most about ``max_rows`` texts and
    ``max_chars`` characters are returned.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & field(label).isNotNull())
             .groupBy(F.col("doc_id").alias("key")).agg(F.max(field(label)).cast("int").alias("label")))
    texts = docs.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.select("key", F.length("text").alias("n")).join(marks, "key")
    rows, chars = known.agg(F.count("*"), F.sum("n")).first()
    share = min(1.0, max_rows / max(rows, 1), max_chars / max(chars or 0, 1))
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000)).select("key", "label").distinct()
    picked = texts.join(F.broadcast(chosen), "key")  # as many keys as the sample has texts
    return [(r.text, r.label) for r in picked.orderBy("key", "text").select("text", "label").toLocalIterator()]


def sent_if_small(df: DataFrame, most: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most`` rows; larger tables are left to be shuffled."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
