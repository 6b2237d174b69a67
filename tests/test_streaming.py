import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, trade
from tidepool.operators import popularity
from tidepool.plans import streams, trades as trade_plans
from tidepool.runtime import read_table
from tidepool.streaming import jobs, wallclock
from tidepool.streaming.sources import assign_event_time, replay_from, stream_path


def _max_arrival(spark, data_dir):
    return read_table(spark, data_dir, "trade_records").agg(F.max("arrival_ts")).first()[0]


def test_read_record_stream_keeps_every_row(spark, tiny):
    got = streams.read_record_stream(spark, tiny)
    src = spark.read.parquet(f"{tiny}/trade_records.parquet").select(*got.columns)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_replay_position_is_checked_and_monotone(spark, tiny):
    with pytest.raises(ValueError, match="'at'"):
        replay_from(read_table(spark, tiny, "trade_records"), "2024-03-06 15:00")
    early = streams.replay_at_timestamp(spark, tiny, "2024-03-06T15:00:00.000-05:00")
    late = streams.replay_at_timestamp(spark, tiny, "2024-03-07T15:00:00.000Z")
    assert late.exceptAll(early).count() == 0 and early.count() > late.count()
    assert early.where(F.col("arrival_ts") < F.lit("2024-03-06 20:00:00").cast("timestamp")).count() == 0


def test_event_time_parameters_are_checked(spark, tiny):
    env = read_table(spark, tiny, "trade_records")
    with pytest.raises(ValueError):
        assign_event_time(env, delay="-5 seconds")
    with pytest.raises(ValueError):
        assign_event_time(env, mode="column", column="nope")
    row = assign_event_time(env).select("ts", "arrival_ts").first()
    assert row.ts == row.arrival_ts


def test_stream_sessions_equal_batch_closed_sessions(spark, tiny):
    stream = streams.trade_sessions_to_text(spark, tiny)
    batch = trade_plans.session_concat(spark, tiny).where(F.col("session_end") <= F.lit(_max_arrival(spark, tiny)))
    batch = batch.withColumnRenamed("payload", "line")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_stream_popularity_equals_batch(spark, tiny):
    got = streams.shard_popularity_reports(spark, tiny)
    valid = trade_plans.valid_trades(spark, tiny).withColumn("window", F.window("arrival_ts", "1 minute"))
    counts = popularity.trade_counts(valid, ["shard_id", "window"])
    leaders = popularity.popularity_report(popularity.leaders_by_side(counts, ["shard_id", "window"]))
    want = leaders.where(F.col("window.end") <= F.lit(_max_arrival(spark, tiny))).select(
        "shard_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "buy_ticker", "buy_count", "sell_ticker", "sell_count", "report")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_sliding_min_emits_closed_windows_once(spark, tiny):
    from tidepool.plans import quotes
    got = streams.stream_sliding_min_quotes(spark, tiny)
    mx = read_table(spark, tiny, "quote_records").agg(F.max("arrival_ts")).first()[0]
    want = quotes.sliding_min_quotes(spark, tiny).where(F.col("window_end") <= F.lit(mx))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_ingest_over_several_runs(spark, tiny, scratch):
    src = f"{scratch}/input"
    rows = read_table(spark, tiny, "trade_records")
    for shard in sorted(r.shard_id for r in rows.select("shard_id").distinct().collect()):
        rows.where(F.col("shard_id") == shard).write.mode("append").parquet(src)
        jobs.trade_ingest(spark, src, f"{scratch}/out", f"{scratch}/ck")
    jobs.trade_ingest(spark, src, f"{scratch}/out", f"{scratch}/ck")
    got = streams.read_ingested(spark, f"{scratch}/out")
    want = trade_plans.valid_trades(spark, tiny)
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantine.where(F.col("data").isNull() | F.col("reason").isNull()).count() == 0


def test_sliding_min_stream_forwards_raw_and_results(spark, tiny):
    got = streams.sliding_min_trades_to_stream(spark, tiny)
    raw = got.where("kind = 'raw'").count()
    assert raw == read_table(spark, tiny, "trade_records").select("seq").distinct().count()
    results = got.where("kind = 'result'")
    mx = _max_arrival(spark, tiny)
    want = trade_plans.sliding_min_trades(spark, tiny).where(F.col("window_end") <= F.lit(mx))
    assert results.count() == want.count()
    assert results.where(~F.col("value").endswith("\n")).count() == 0


def test_stream_trip_etl_equals_batch(spark, tiny):
    from tidepool.plans import trips
    got = streams.stream_trip_etl(spark, tiny)
    want = trips.trip_etl_to_buckets(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rolling_text_respects_record_limit(spark, tiny, scratch):
    lines = trade_plans.session_concat(spark, tiny)
    jobs.write_rolling_text(lines, f"{scratch}/text", F.col("session_start"), max_records=7, line="payload")
    for folder, _, files in os.walk(f"{scratch}/text"):
        for name in files:
            if name.startswith("part-"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    assert sum(1 for _ in f) <= 7
    back = spark.read.text(f"{scratch}/text").select("value")
    assert back.exceptAll(lines.select(F.col("payload").alias("value"))).count() == 0
    assert back.count() == lines.count()


def test_long_lines_of_an_hour_are_not_gathered_in_one_task(spark, scratch):
    at = F.timestamp_seconds(F.lit(1709542800))
    size = F.when(F.col("id") % 2 == 0, jobs.LONG_LINE + F.col("id")).otherwise(F.col("id")).cast("int")
    lines = spark.range(0, 8, 1, 4).select(F.repeat(F.lit("x"), size).alias("line"), at.alias("at"))
    jobs.write_rolling_text(lines, f"{scratch}/text", F.col("at"))
    sizes = [[r.n for r in spark.read.text(f).select(F.length("value").alias("n")).collect()]
             for f in glob.glob(f"{scratch}/text/hour=*/part-*")]
    assert sorted(map(sorted, sizes)) == [[1, 3, 5, 7], *([jobs.LONG_LINE + i] for i in (0, 2, 4, 6))]


def test_stream_path_names_one_table():
    assert stream_path("/data/", "trade_records") == "/data/trade_records.parque[t]"


def test_wall_clock_sliding_min_closes_windows(spark, tiny):
    got = streams.processing_time_sliding_min(spark, tiny).collect()
    tickers = {r.ticker for r in trade_plans.extract_prices(spark, tiny).where("valid").collect()}
    assert got and {r.ticker for r in got} == tickers
    assert all((r.window_end - r.window_start).total_seconds() == 10 for r in got)


def test_wall_clock_sessions_close_after_gap(spark, tiny):
    got = streams.processing_time_sessions(spark, tiny).collect()
    valid = trade_plans.valid_trades(spark, tiny, strict=True)
    counts = {r.tickerSymbol: r["count"] for r in valid.groupBy("tickerSymbol").count().collect()}
    assert {r.ticker: r.trade_count for r in got} == counts
    assert all(r.line.count("$") >= r.trade_count for r in got)


def test_long_wall_clock_sessions_have_lines_of_bounded_size(spark, tiny, monkeypatch):
    def joined():
        rows = sorted(streams.processing_time_sessions(spark, tiny).collect(), key=lambda r: (r.ticker, r.fragment))
        return rows, {t: "".join(r.line for r in rows if r.ticker == t) for t in {r.ticker for r in rows}}

    _, whole = joined()
    monkeypatch.setattr(wallclock, "PIECES", 4)
    rows, parts = joined()
    assert parts == whole
    assert all(r.line.count('{"tickerSymbol"') == min(4, r.trade_count - 4 * r.fragment) for r in rows)
    assert max(r.fragment for r in rows) > 0


def test_stream_symbol_delivery_equals_batch(spark, tiny):
    from tidepool.plans import quotes
    got = streams.stream_deliver_by_symbol(spark, tiny)
    want = quotes.deliver_quotes_by_symbol(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    errors = want.where("kind = 'error'")
    assert errors.where(F.col("symbol").isNotNull()).count() == 0 and errors.count() > 0


def test_sessions_over_file_per_batch_stream(spark, tiny, scratch):
    src = f"{scratch}/input"
    rows = read_table(spark, tiny, "trade_records")
    cuts = ["2024-03-05 12:00:00", "2024-03-06 18:00:00", "2024-03-08 00:00:00"]
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = rows
        if lo:
            part = part.where(F.col("arrival_ts") >= F.lit(lo).cast("timestamp"))
        if hi:
            part = part.where(F.col("arrival_ts") < F.lit(hi).cast("timestamp"))
        part.coalesce(1).write.mode("append").parquet(src)
    jobs.sessions_to_text(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    got = streams.read_sessions(spark, f"{scratch}/out")
    want = trade_plans.session_concat(spark, tiny).where(F.col("session_end") <= F.lit(_max_arrival(spark, tiny)))
    assert got.exceptAll(want.withColumnRenamed("payload", "line")).count() == 0
    assert got.count() == want.count()


def test_session_duration_cap_splits_sessions(spark, tiny, scratch):
    jobs.sessions_to_text(spark, stream_path(tiny, "trade_records"), f"{scratch}/out", f"{scratch}/ck",
                          max_duration="1 hour")
    got = streams.read_sessions(spark, f"{scratch}/out")
    assert got.where((F.unix_timestamp("session_end") - F.unix_timestamp("session_start")) > 3600 + 600).count() == 0
    total = got.agg(F.sum("trade_count")).first()[0]
    assert total > 0


def test_rerun_without_new_input_writes_nothing(spark, tiny, scratch):
    src, out, ck = stream_path(tiny, "trade_records"), f"{scratch}/out", f"{scratch}/ck"
    jobs.sessions_to_text(spark, src, out, ck)
    first = sorted(os.listdir(f"{out}/sessions"))
    count = streams.read_sessions(spark, out).count()
    q = jobs.sessions_to_text(spark, src, out, ck)
    assert sorted(os.listdir(f"{out}/sessions")) == first
    assert streams.read_sessions(spark, out).count() == count
    assert all(p["numInputRows"] == 0 for p in q.recentProgress)


def test_a_ticker_that_is_never_idle_keeps_little_state(spark, scratch):
    rows = [(i, 0, i, trade(tid=i)) for i in range(0, 7200, 4)] + [(9000, 0, 9000, "no trade")]
    envelopes(spark, rows).write.parquet(f"{scratch}/in")
    query = jobs.sessions_to_text(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    (session,) = streams.read_sessions(spark, f"{scratch}/out").collect()
    assert session.trade_count == 1800 and session.line == "".join("$" + trade(tid=i) for i in range(0, 7200, 4))
    state = [op for p in query.recentProgress for op in p["stateOperators"]]
    assert max(op["numRowsTotal"] for op in state) <= 2


def test_session_texts_are_not_cached(spark, scratch, monkeypatch):
    cached, write = [], jobs.write_rolling_text

    def noted(lines, *args, **kwargs):
        cached.append(lines.storageLevel.useMemory)
        write(lines, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_rolling_text", noted)
    envelopes(spark, [(1, 0, 0, trade()), (2, 0, 5, trade()), (3, 0, 5000, trade("B"))]).write.parquet(f"{scratch}/in")
    jobs.sessions_to_text(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert cached and not any(cached)
    (session,) = streams.read_sessions(spark, f"{scratch}/out").collect()
    (line,) = spark.read.text(f"{scratch}/out/lines").collect()
    assert line.value == session.line and session.trade_count == 2
