"""Record-level helpers for envelope streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per record: redelivered copies share ``seq`` and every other value.

    Because copies are whole-row repeats, any projection that is a function of
    the row is repeated too, so a plain ``distinct`` of the projected columns
    (which must include ``seq``) removes exactly the copies. It runs as a hash
    aggregate that drops copies map-side before the shuffle; call it after
    projecting away wide columns so the shuffle moves narrow rows.
    """
    if "seq" not in df.columns:
        raise ValueError("one_per_seq needs the seq column")
    return df.distinct()


def split_valid(df: DataFrame, name: str = "validity", flag: str = "valid") -> tuple[DataFrame, DataFrame]:
    """(rows whose ``flag`` is true, the other rows), counting both.

    The counts are published as observed metrics named ``<name>-<id>``
    (``kept``, ``rejected``). Observing also stops the optimizer from pushing
    either filter below the decoding projection that computes ``flag``, which
    would inline and evaluate the decoder twice per row (and before any spread
    of the scan). Both sides come from one plan; persist it when both are written.
    """
    counted = df.observe(
        f"{name}-{uuid.uuid4().hex[:8]}",
        F.count_if(F.col(flag)).alias("kept"),
        F.count_if(~F.col(flag)).alias("rejected"),
    )
    return counted.where(F.col(flag)), counted.where(~F.col(flag))


def keep_valid(df: DataFrame, name: str, flag: str = "valid") -> DataFrame:
    """Rows whose ``flag`` is true, with kept and rejected counts observed (see :func:`split_valid`)."""
    return split_valid(df, name, flag)[0]


def passthrough_union(raw: DataFrame, derived: DataFrame, value: str = "data") -> DataFrame:
    """Forward raw records and derived results together: UNION ALL with a ``kind`` column.

    Both inputs carry ``value`` (bytes or text); the result has ``kind``
    (``raw`` or ``result``) followed by the columns of both, missing ones NULL.
    """
    return (raw.withColumn("kind", F.lit("raw"))
            .unionByName(derived.withColumn("kind", F.lit("result")), allowMissingColumns=True))


def as_envelopes(df: DataFrame, data: str = "data", key: str | None = None, default_key: str = "0") -> DataFrame:
    """Shape rows as stream envelopes: partition key (a column or ``default_key``), data bytes, arrival now."""
    payload = F.col(data)
    if dict(df.dtypes).get(data) == "string":
        payload = F.encode(payload, "UTF-8")
    return df.select(
        (F.col(key) if key else F.lit(default_key)).alias("partition_key"),
        F.lit(0).alias("shard_id"), F.lit(None).cast("bigint").alias("seq"),
        F.current_timestamp().alias("arrival_ts"), payload.alias("data"),
    )

