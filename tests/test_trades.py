import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tests.helpers import at, envelopes, trade
from tidepool.functions.hashing import md5_shard
from tidepool.operators import popularity, trades
from tidepool.plans import trades as plans


def _decode(spark, payloads, strict=False):
    env = envelopes(spark, [(i, 0, i, p) for i, p in enumerate(payloads)])
    return {r.seq: r for r in trades.decode_trades(env, strict=strict).collect()}


def test_lenient_and_strict_rules(spark):
    payloads = [
        '{"tickerSymbol":"A","tradeType":"BUY","price":1.5,"quantity":2,"id":3,"venue":"X"}',
        '{"tickerSymbol":"A","tradeType":"SELL","price":"1.5","quantity":2.7}',
        '{"tickerSymbol":"A","tradeType":"HOLD","price":1,"quantity":1,"id":1}',
        '{"tickerSymbol":"A","tradeType":"BUY","price"',
        "null",
        "{}",
        b'{"tickerSymbol":"A\xff","tradeType":"BUY","price":1,"quantity":1,"id":1}',
        '{"tickerSymbol":"A","tradeType":"BUY","price":1,"quantity":1,"id":1,"tickerSymbol":"B"}',
        '{"tickerSymbol":"A","tradeType":"BUY","price":"x","quantity":1,"id":1}',
        '{"tickerSymbol":"A","tradeType":"BUY","price":null,"quantity":null,"id":1}',
        '{"tickerSymbol":5,"tradeType":"BUY","price":1,"quantity":1,"id":1}',
        '{"tickerSymbol":"A","tradeType":"Sell","price":1,"quantity":1,"id":1}',
        '{"TickerSymbol":"A","tickerSymbol":"A","tradeType":"BUY","price":1,"quantity":-4.9,"id":1}',
    ]
    lenient = _decode(spark, payloads)
    strict = _decode(spark, payloads, strict=True)
    assert lenient[0].valid and not strict[0].valid and strict[0].error
    assert (lenient[1].price, lenient[1].quantity, lenient[1].id) == (1.5, 2, 0)
    assert strict[1].valid
    for i in (2, 3, 4, 5, 6, 8, 10, 11):
        assert not lenient[i].valid and lenient[i].error and lenient[i].tickerSymbol is None
    assert lenient[7].tickerSymbol == "B" and strict[7].valid
    assert (lenient[9].price, lenient[9].quantity) == (0.0, 0)
    assert lenient[12].valid and lenient[12].quantity == -4 and not strict[12].valid


def test_decoding_matches_brute_force_model(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/trade_records.parquet").select("seq", "data").collect()
    expected = {r.seq: (ref.decode_trade(bytes(r.data)), ref.decode_trade(bytes(r.data), strict=True)) for r in rows}
    got_l = {r.seq: r for r in plans.ingest_trades_lenient(spark, tiny).collect()}
    got_s = {r.seq: r for r in plans.ingest_trades_strict(spark, tiny).collect()}
    assert set(got_l) == set(expected) == set(got_s)
    for seq, (lenient, strict) in expected.items():
        for got, want in ((got_l[seq], lenient), (got_s[seq], strict)):
            assert got.valid == (want is not None), (seq, got)
            if want is not None:
                assert (got.tickerSymbol, got.tradeType, got.price, got.quantity, got.id) == want
            else:
                assert got.error is not None


def test_ingest_report_laws(spark, tiny):
    for r in plans.trade_ingest_report(spark, tiny).collect():
        assert r.lenient_valid + r.lenient_rejected == r.records == r.strict_valid + r.strict_rejected
        assert r.strict_valid <= r.lenient_valid and r.input_rows >= r.records


def test_extract_prices_coercion(spark):
    payloads = ['{"tickerSymbol":null,"price":"x"}', '{"tickerSymbol":12,"price":"2.5"}', '{"price":1}',
                '{"tickerSymbol":"A","price":null}', "[1]"]
    env = envelopes(spark, [(i, 0, i, p) for i, p in enumerate(payloads)])
    got = {r.seq: r for r in trades.extract_prices(env).collect()}
    assert (got[0].ticker, got[0].price, got[0].valid) == ("null", 0.0, True)
    assert (got[1].ticker, got[1].price) == ("12", 2.5)
    assert not got[2].valid and got[2].ticker is None and got[2].error
    assert got[3].price == 0.0 and not got[4].valid


def _seconds(ts) -> float:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)).total_seconds()


def _sliding_price(obj):
    """Ticker text and price as the sliding-minimum job reads them, or None."""
    if obj is None or "tickerSymbol" not in obj or "price" not in obj:
        return None
    t, p = obj["tickerSymbol"], obj["price"]
    ticker = "null" if t is None else (t if isinstance(t, str) else json.dumps(t))
    if isinstance(p, bool) or p is None:
        price = 1.0 if p is True else 0.0
    elif isinstance(p, (int, float)):
        price = float(p)
    else:
        try:
            price = float(p)
        except (TypeError, ValueError):
            price = 0.0
    return ticker, price


def test_sliding_min_matches_brute_force(spark, tiny):
    expected = {}
    for r in spark.read.parquet(f"{tiny}/trade_records.parquet").collect():
        decoded = _sliding_price(ref.parse_object(bytes(r.data)))
        if decoded is None:
            continue
        ticker, price = decoded
        start = int(_seconds(r.arrival_ts) // 5) * 5
        for s in (start, start - 5):
            expected[(ticker, s)] = min(expected.get((ticker, s), price), price)
    got = {}
    for r in plans.sliding_min_trades(spark, tiny).collect():
        got[(r.ticker, int(_seconds(r.window_start)))] = r.min_price
        assert r.line == f"{r.ticker},{r.min_price:.2f}" or abs(float(r.line.rsplit(",", 1)[1]) - r.min_price) <= 0.005
        assert (r.window_end - r.window_start).total_seconds() == 10
    assert got == expected


def _strict_trades(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/trade_records.parquet").collect()
    seen, out = set(), []
    for r in rows:
        if r.seq in seen:
            continue
        seen.add(r.seq)
        t = ref.decode_trade(bytes(r.data), strict=True)
        if t is not None:
            out.append((t[0], r.arrival_ts, r.seq, t))
    return sorted(out, key=lambda x: (x[0], x[1], x[2]))


def test_sessions_match_sequential_model(spark, tiny):
    gap = 600
    expected, current = {}, None
    for ticker, ts, seq, t in _strict_trades(spark, tiny):
        if current and current[0] == ticker and (ts - current[2]).total_seconds() <= gap:
            current[2] = ts
            current[3] += 1
            current[4] += "$" + ref.trade_json(t)
        else:
            if current:
                expected[(current[0], current[1])] = tuple(current[2:])
            current = [ticker, ts, ts, 1, "$" + ref.trade_json(t)]
    expected[(current[0], current[1])] = tuple(current[2:])
    got = {(r.ticker, r.session_start): (r.session_end, r.trade_count, r.payload)
           for r in plans.session_concat(spark, tiny).collect()}
    assert set(got) == set(expected)
    for k, (last, n, payload) in expected.items():
        end, count, text = got[k]
        assert (end - last).total_seconds() == gap and count == n and text == payload


def test_fold_window_matches_sequential_model(spark, tiny):
    expected = {}
    for ticker, ts, seq, t in _strict_trades(spark, tiny):
        minute = ts.replace(second=0, microsecond=0)
        n, text = expected.get((ticker, minute), (0, ""))
        expected[(ticker, minute)] = (n + 1, text + "$" + ref.trade_json(t))
    got = {(r.ticker, r.window_start): (r.trade_count, r.result) for r in plans.fold_window(spark, tiny).collect()}
    assert got == expected


def test_most_popular_tie_goes_to_first_to_reach(spark):
    env = envelopes(spark, [(i, 0, i, trade(ticker=t, tid=i)) for i, t in enumerate("ABBA")])
    valid = trades.decode_trades(env).where("valid")
    counts = popularity.trade_counts(valid, ["shard_id"])
    (r,) = popularity.most_popular(counts, ["shard_id"]).collect()
    assert (r.ticker, r.trades) == ("B", 2)


def test_most_popular_matches_sequential_leader_loop(spark, tiny):
    rows = sorted(plans.valid_trades(spark, tiny).collect(), key=lambda r: (r.arrival_ts, r.seq))
    expected = {}
    counts = {}
    for r in rows:
        key = (r.shard_id, r.tradeType)
        c = counts.setdefault(key, {})
        c[r.tickerSymbol] = c.get(r.tickerSymbol, 0) + 1
        best = expected.get(key)
        if best is None or c[r.tickerSymbol] > best[1]:
            expected[key] = (r.tickerSymbol, c[r.tickerSymbol])
    got = {(r.shard_id, r.tradeType): (r.ticker, r.trades) for r in plans.most_popular_ticker(spark, tiny).collect()}
    assert got == expected


def test_report_for_buys_only(spark):
    env = envelopes(spark, [(1, 0, 1, trade(ticker="A"))])
    counts = popularity.trade_counts(trades.decode_trades(env).where("valid"), ["shard_id"])
    (r,) = popularity.popularity_report(popularity.leaders_by_side(counts, ["shard_id"])).collect()
    assert r.sell_ticker is None and r.report.endswith("null, null sells.")
    assert r.report.startswith("Most popular stock being bought: A, 1 buys.\n")


@pytest.mark.parametrize("n,expected", [(2, [0, 1, 1]), (4, [0, 2, 3])])
def test_assign_shards_examples(spark, n, expected):
    df = spark.createDataFrame([("AMZN",), ("AAPL",), ("GOOG",)], "k string")
    assert [r.s for r in df.select(md5_shard(F.col("k"), n).alias("s")).collect()] == expected


def test_assign_shards_matches_big_integer_arithmetic(spark, tiny):
    for r in plans.assign_shards(spark, tiny, 5).collect():
        key = r.partition_key
        if key is None or key == "" or len(key) > 256:
            assert r.shard_id is None
        else:
            h = int.from_bytes(hashlib.md5(key.encode("utf-8")).digest(), "big")
            assert r.shard_id == h * 5 // 2**128


def test_describe_trades_format(spark):
    df = spark.createDataFrame([(7, "VRKQ", "BUY", 12.5, 25), (8, None, None, 1.005, 1)],
                               "id long, tickerSymbol string, tradeType string, price double, quantity long")
    got = {r.id: r.description for r in trades.describe_trades(df).collect()}
    assert got[7] == "ID 7: BUY 25 shares of VRKQ for $12.50"
    assert got[8] == "ID 8: null 1 shares of null for $1.01"


def test_publish_accounts_for_every_trade(spark, tiny):
    log = spark.read.parquet(f"{tiny}/trade_log.parquet")
    published = plans.publish_trades_to_stream(spark, tiny)
    usable = log.where((F.length("tickerSymbol") > 0) & (F.length("tickerSymbol") <= 256)).count()
    assert published.count() == usable
    row = published.orderBy("seq").first()
    original = log.where(F.col("id") == row.seq).first()
    assert json.loads(row.data) == {"tickerSymbol": original.tickerSymbol, "tradeType": original.tradeType,
                                    "price": original.price, "quantity": original.quantity, "id": original.id}


def test_shard_load_counts_every_record(spark, tiny):
    total = plans.shard_load_check(spark, tiny).agg(F.sum("records")).first()[0]
    assert total == spark.read.parquet(f"{tiny}/trade_records.parquet").select("seq").distinct().count()
