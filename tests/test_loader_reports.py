"""Delivery manifests, reject counts, daily prices and the trip index against plain loops."""

import glob
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidepool.operators.trips import decode_trips
from tidepool.plans import landed, quotes, rejects, streams, trades, trips
from tidepool.runtime import read_table
from tidepool.streaming import jobs
from tests.helpers import envelopes


def test_manifest_lists_every_object(spark, scratch):
    # Made-up quotes: two busy symbols in one minute, one record without a symbol.
    rows = [(i, 0, i % 50, '{"TICKER_SYMBOL":"%s","PRICE":%d}' % ("AB" if i % 3 else "C d/", i)) for i in range(60)]
    envelopes(spark, rows + rows[:5] + [(99, 0, 1, '{"PRICE":1}')]).write.parquet(f"{scratch}/quote_records.parquet")
    whole = quotes.delivery_manifest(spark, scratch, out=f"{scratch}/whole").collect()
    cut = quotes.delivery_manifest(spark, scratch, max_bytes=200, out=f"{scratch}/cut").collect()
    assert len(whole) == 2 and len(cut) > 6
    for rows_, name in ((whole, "whole"), (cut, "cut")):
        assert sum(r.lines for r in rows_) == 60
        files = glob.glob(f"{scratch}/{name}/data/*/*/*/*/*.txt")
        assert sorted(os.path.getsize(f) for f in files) == sorted(r.bytes for r in rows_)
    assert sum(r.bytes for r in whole) == sum(r.bytes for r in cut)
    assert {r.symbol for r in cut} == {"AB", "C d/"}


def test_rejects_add_up(spark, tiny):
    got = rejects.rejects_by_field(spark, tiny, database="reports_test").collect()
    sums = Counter()
    for r in got:
        sums[r.stream, r.shard_id] += r.records
    want = Counter(("trade", r.shard_id) for r in trades.ingest_trades_lenient(spark, tiny).where("not valid").collect())
    want += Counter(("trip", r.shard_id) for r in trips.ingest_trips(spark, tiny).where("not valid").collect())
    shards = {r.seq: r.shard_id for r in read_table(spark, tiny, "quote_records").select("seq", "shard_id").collect()}
    want += Counter(("quote", shards[r.seq]) for r in quotes.extract_partition_keys(spark, tiny).where("error is not null").collect())
    assert sums == want
    assert {r.field for r in got if r.stream == "trade"} <= {"payload", "tickerSymbol", "tradeType", "price", "quantity", "id"}
    assert spark.table("reports_test.rejects_by_field").count() == len(got)


def test_first_trip_field_is_at_fault(spark):
    rows = envelopes(spark, [(1, 0, 0, '{"vendor_id":1,"pickup_datetime":"soon"}'), (2, 0, 0, "[1]"), (3, 0, 0, b"\xff"), (4, 0, 0, "{}")])
    got = {r.seq: r.at_fault for r in decode_trips(rows, blame=True).collect()}
    assert got == {1: "pickup_datetime", 2: "payload", 3: "payload", 4: "vendor_id"}


def test_daily_prices_come_from_a_named_view(spark, tiny):
    got = landed.daily_symbol_prices(spark, tiny, database="landing_test", table="lq_daily", view="typed_quotes").collect()
    view = spark.table("landing_test.typed_quotes")
    assert view.dtypes == [("change", "double"), ("price", "double"), ("ticker_symbol", "string"), ("sector", "string"),
                           ("year", "string"), ("month", "string"), ("day", "string"), ("hour", "string")]
    days = defaultdict(list)
    for r in landed.landed_quotes_table(spark, tiny, database="landing_test", table="lq_whole").collect():
        if r.ticker_symbol is not None and r.price is not None:
            days[r.ticker_symbol, f"{r.year}-{r.month}-{r.day}"].append(r.price)
    assert {(r.symbol, r.day): (r.quotes, r.low, r.high) for r in got} == {k: (len(v), min(v), max(v)) for k, v in days.items()}
    means = {(r.symbol, r.day): r.mean for r in got}
    for r in got:
        earlier = [d for s, d in means if s == r.symbol and d < r.day]
        assert r.previous_mean == (means[r.symbol, max(earlier)] if earlier else None)


def test_index_keeps_the_latest_record_of_a_trip(spark, tiny, scratch):
    records = read_table(spark, tiny, "trip_records")
    middle = records.agg(F.median(F.unix_micros("arrival_ts"))).first()[0]
    for late in (True, False, True):  # the newer half first, then the older one, then the newer again
        records.where((F.unix_micros("arrival_ts") >= middle) == late).write.mode("append").parquet(f"{scratch}/in")
        jobs.sync_index(spark, f"{scratch}/in", f"{scratch}/ck", streams.document_store(f"{scratch}/out"))
    want = {}
    for r in trips.valid_trips(spark, tiny).collect():
        key = str(r.trip_id) if r.trip_id else f"0-{r.seq}"
        want[key] = max(want.get(key, (r.arrival_ts, r.seq)), (r.arrival_ts, r.seq))
    got = streams.stored_documents(spark, f"{scratch}/out").collect()
    assert {r.doc_id: (r.arrival_ts, r.seq) for r in got} == want and len(got) == len(want)
    assert {(r.doc_id, r.seq) for r in streams.sync_trip_index(spark, tiny).collect()} == {(k, v[1]) for k, v in want.items()}
