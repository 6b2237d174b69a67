"""Windowed streaming jobs wait for the slowest shard: one delivery per shard gives what one delivery of all gives."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, trade
from tidepool.plans import streams
from tidepool.runtime import read_table
from tidepool.streaming import jobs


@pytest.mark.parametrize("table, job, read, whole", [
    ("trade_records", jobs.popularity_reports, streams.read_reports, streams.shard_popularity_reports),
    ("trade_records", jobs.sessions_to_text, streams.read_sessions, streams.trade_sessions_to_text),
    ("quote_records", jobs.sliding_min_quotes, streams.read_quote_windows, streams.stream_sliding_min_quotes)])
def test_shards_delivered_one_after_the_other(spark, tiny, scratch, table, job, read, whole):
    records = read_table(spark, tiny, table)
    newest = records.groupBy("shard_id").agg(F.max("arrival_ts").alias("t")).orderBy(F.desc("t")).collect()
    shards = [r.shard_id for r in newest]
    for shard in shards:
        records.where(F.col("shard_id") == shard).write.mode("append").parquet(f"{scratch}/in")
        query = job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", shards=shards, ended=shard == shards[-1])
        assert jobs.rows_dropped_late(query) == 0
    got, want = read(spark, f"{scratch}/out"), whole(spark, tiny)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_windows_close_behind_the_slowest_shard(spark, scratch):
    def deliver(*rows):
        envelopes(spark, [(seq, shard, at, trade()) for seq, shard, at in rows]).write.mode("append").parquet(f"{scratch}/in")
        jobs.popularity_reports(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", shards=[0, 1])
        return sorted((r.shard_id, r.window_start.minute, r.buy_count) for r in streams.read_reports(spark, f"{scratch}/out").collect())

    assert deliver((1, 0, 10), (2, 0, 400)) == []
    assert deliver((1, 1, 20), (2, 1, 130)) == [(0, 0, 1), (1, 0, 1)]
    assert deliver((3, 1, 140), (4, 1, 500)) == [(0, 0, 1), (1, 0, 1), (1, 2, 2)]
