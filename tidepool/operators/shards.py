"""Shard routing, publishing to a sharded stream and per-shard write-load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.hashing import md5_shard, usable_partition_key
from tidepool.operators.trades import trade_json

# Stream write limits per shard: records and bytes per second, and the largest payload.
RECORDS_PER_SECOND_LIMIT = 1000
BYTES_PER_SECOND_LIMIT = 1_048_576
MAX_PAYLOAD_BYTES = 1_048_576


def assign_shards(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """Add ``shard_id``: the MD5 hash range of ``key`` among ``n`` equal ranges.

    NULL when the key cannot route a record (NULL, empty, or over 256 characters).
    """
    return df.withColumn("shard_id", md5_shard(F.col(key), n))


def publish_trades(trades: DataFrame, n: int = 2) -> DataFrame:
    """Turn typed trades into stream envelopes keyed by ticker, or reject them.

    Each trade becomes compact JSON bytes keyed by its ticker and routed by
    :func:`assign_shards`; ``seq`` is the trade id. Trades whose key cannot
    route, or whose payload exceeds 1 MB, get ``rejected`` set with a reason.
    Returns partition_key, shard_id, seq, data (binary), rejected.
    """
    payload = trade_json(F.col("tickerSymbol"), F.col("tradeType"), F.col("price"), F.col("quantity"), F.col("id"))
    out = trades.select(
        F.col("tickerSymbol").alias("partition_key"),
        md5_shard(F.col("tickerSymbol"), n).alias("shard_id"),
        F.col("id").alias("seq"),
        F.encode(payload, "UTF-8").alias("data"),
    )
    rejected = (
        F.when(~usable_partition_key(F.col("partition_key")), F.lit("partition key is null, empty or over 256 characters"))
        .when(F.octet_length("data") > MAX_PAYLOAD_BYTES, F.lit("payload exceeds 1 MB"))
    )
    return out.withColumn("rejected", rejected)


def shard_load(records: DataFrame, size: str = "size") -> DataFrame:
    """Records and bytes per shard and epoch-aligned second of arrival, flagged against limits.

    ``records`` holds one row per record with ``shard_id``, ``arrival_ts`` and the
    payload byte length in ``size``. Returns shard_id, second_start, records,
    bytes and over_limit.
    """
    second = F.timestamp_seconds(F.floor(F.unix_micros("arrival_ts") / F.lit(1_000_000)))
    return (
        records.groupBy("shard_id", second.alias("second_start"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(size).cast("bigint").alias("bytes"))
        .withColumn(
            "over_limit",
            (F.col("records") > RECORDS_PER_SECOND_LIMIT) | (F.col("bytes") > BYTES_PER_SECOND_LIMIT),
        )
    )


def hot_keys(records: DataFrame, threshold: float = 1 / 3, size: str = "size") -> DataFrame:
    """Partition keys that carry at least ``threshold`` of a shard's records in a minute of arrival.

    ``records`` holds one row per record with ``shard_id``, ``partition_key``,
    ``arrival_ts`` and the payload size in ``size``. Counts are aggregated per
    key first (map-side), so the shard totals come from a window over the small
    per-key table. Returns shard_id, minute_start, partition_key, records, bytes,
    shard_records and share, for keys at or above the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    minute = F.timestamp_seconds(F.floor(F.unix_micros("arrival_ts") / F.lit(60_000_000)) * 60)
    per_key = records.groupBy("shard_id", minute.alias("minute_start"), "partition_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum(size).cast("bigint").alias("bytes"))
    total = F.sum("records").over(Window.partitionBy("shard_id", "minute_start"))
    shared = per_key.withColumn("shard_records", total).withColumn("share", F.col("records") / F.col("shard_records"))
    return shared.where(F.col("share") >= F.lit(threshold))


def plan_splits(records: DataFrame, n: int) -> DataFrame:
    """The halves of each of ``n`` shards, split at the partition-key hash that divides its records most equally.

    ``records`` hold ``partition_key``, ``arrival_ts`` and ``size``. A shard of
    a single hash can't be split and stays whole. Records below each hash are
    counted over ranges of hashes first, so no task orders all keys of a shard.
    """
    placed = records.select("arrival_ts", "size", md5_shard(F.col("partition_key"), n).alias("shard"),
                            F.md5(F.col("partition_key").cast("binary")).alias("hash")).where("shard is not null")
    hashes = placed.groupBy("shard", "hash").agg(F.count("*").alias("n")).withColumn("range", F.substring("hash", 1, 4))
    below = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashes.groupBy("shard", "range").agg(F.sum("n").alias("m")).select(
        "shard", "range", F.coalesce(F.sum("m").over(below("shard", "range")), F.lit(0)).alias("before"), F.sum("m").over(Window.partitionBy("shard")).alias("all"))
    lower = F.coalesce(F.sum("n").over(below("shard", "range", "hash")), F.lit(0))
    cuts = hashes.withColumn("lower", lower).join(ranges, ["shard", "range"]).withColumn("lower", F.col("lower") + F.col("before"))
    uneven = F.when(F.col("lower") > 0, F.struct(F.abs(F.col("all") - 2 * F.col("lower")).alias("by"), "hash"))
    halves = []
    for shard, cut in cuts.groupBy("shard").agg(F.min(uneven)["hash"]).collect():  # a row per shard
        first, last = -(-shard * 2**128 // n), -(-(shard + 1) * 2**128 // n) - 1
        at = [first, int(cut, 16)] if cut else [first]
        halves += [(shard, cut, k == 1, str(a), str(b)) for k, (a, b) in enumerate(zip(at, [*[a - 1 for a in at[1:]], last]))]
    plan = placed.sparkSession.createDataFrame(halves, "shard int, cut string, upper boolean, starting_hash_key string, ending_hash_key string")
    upper = F.coalesce(F.col("hash") >= F.col("cut"), F.lit(False))
    seconds = (placed.join(F.broadcast(plan), "shard").where(upper == F.col("upper"))
               .groupBy("shard", "starting_hash_key", "ending_hash_key", F.floor(F.unix_micros("arrival_ts") / 1_000_000).alias("second"))
               .agg(F.count("*").alias("n"), F.sum("size").alias("bytes")))
    return seconds.groupBy(F.col("shard").alias("parent_shard"), "starting_hash_key", "ending_hash_key").agg(
        F.sum("n").alias("records"), F.max("n").alias("peak_records"), F.max("bytes").alias("peak_bytes"))
