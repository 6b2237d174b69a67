"""Streaming jobs take every record once, in whatever order and number of deliveries it comes."""

import random

from pyspark.sql import functions as F

from tidepool.operators.trades import decode_trades
from tidepool.operators.trips import decode_trips
from tidepool.runtime import read_table
from tidepool.streaming import jobs
from tidepool.streaming.sources import read_record_stream


def deliver_by_shard(spark, tiny, table, scratch, job):
    """Run ``job`` after each delivery: one per shard, the newest shard first, then a shard again."""
    records = read_table(spark, tiny, table)
    shards = [r[0] for r in records.groupBy("shard_id").agg(F.max("arrival_ts").alias("t")).orderBy(F.desc("t")).select("shard_id").collect()]
    for shard in [*shards, shards[0]]:
        records.where(F.col("shard_id") == shard).write.mode("append").parquet(f"{scratch}/in")
        job()
    return records.dropDuplicates(["seq"])


def seqs(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_late_trips_reach_their_buckets(spark, tiny, scratch):
    out = f"{scratch}/out"
    records = deliver_by_shard(spark, tiny, "trip_records", scratch, lambda: jobs.trip_etl(spark, f"{scratch}/in", out, f"{scratch}/ck"))
    want = decode_trips(records).persist()
    assert seqs(spark.read.parquet(f"{out}/buckets")) == seqs(want.where("valid"))
    assert seqs(spark.read.parquet(f"{out}/quarantine")) == seqs(want.where("not valid"))
    counts = spark.read.parquet(f"{out}/counts").agg(F.sum("kept"), F.sum("rejected")).first()
    assert tuple(counts) == (want.where("valid").count(), want.where("not valid").count())


def test_late_trades_are_ingested(spark, tiny, scratch):
    out = f"{scratch}/out"
    records = deliver_by_shard(spark, tiny, "trade_records", scratch, lambda: jobs.trade_ingest(spark, f"{scratch}/in", out, f"{scratch}/ck"))
    assert seqs(spark.read.parquet(f"{out}/trades")) == seqs(decode_trades(records).where("valid"))


def test_late_raw_records_are_forwarded(spark, tiny, scratch):
    out = f"{scratch}/out"
    records = deliver_by_shard(spark, tiny, "trade_records", scratch,
                               lambda: jobs.sliding_min_to_stream(spark, f"{scratch}/in", out, f"{scratch}/ck"))
    assert seqs(spark.read.parquet(out).where("kind = 'raw'")) == seqs(records)


def test_mixed_deliveries_with_copies_are_taken_once(spark, tiny, scratch):
    records, out = read_table(spark, tiny, "trip_records"), f"{scratch}/out"
    part = F.pmod(F.xxhash64("seq"), F.lit(3))
    for k in (2, 0, 1, 0):  # each delivery holds records from between those of the others, and some of the one before
        records.where((part == k) | (F.col("seq") % 7 == k)).write.mode("append").parquet(f"{scratch}/in")
        jobs.trip_etl(spark, f"{scratch}/in", out, f"{scratch}/ck")
    taken = spark.read.parquet(f"{out}/buckets").select("seq").union(spark.read.parquet(f"{out}/quarantine").select("seq"))
    assert seqs(taken) == seqs(records.dropDuplicates(["seq"]))
