"""Turnover, sector, route, lateness and shard reports against plain loops over the decoded tables."""

import hashlib
from collections import Counter, defaultdict
from statistics import median

import pytest

from tidepool.operators.quotes import typed_quotes
from tidepool.plans import quotes, trades, trips
from tidepool.runtime import read_table, use_utc


def test_turnover_counts_a_trade_once(spark, tiny):
    sent = defaultdict(list)
    for r in trades.valid_trades(spark, tiny).collect():
        sent[r.tickerSymbol, r.tradeType, r.price, r.quantity, r.id, r.seq if r.id == 0 else None].append(r.arrival_ts)
    want = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0.0])
    for (ticker, side, price, quantity, *_), times in sent.items():
        row, sold = want[ticker, min(times).date()], side == "SELL"
        row[0] += 1
        row[1] += len(times) - 1
        row[2 + sold] += quantity
        row[4 + sold] += price * quantity
    got = {(r.ticker, r.day): r[2:] for r in trades.daily_ticker_turnover(spark, tiny).collect()}
    assert got.keys() == want.keys() and sum(r[1] for r in got.values()) > 0
    assert all(tuple(got[k][:4]) == tuple(want[k][:4]) and got[k][4:] == pytest.approx(want[k][4:]) for k in want)


def test_sectors_close_with_each_symbols_last_quote(spark, tiny):
    use_utc(spark)
    last = {}
    for r in typed_quotes(read_table(spark, tiny, "quote_records")).collect():
        if r.TICKER_SYMBOL is not None and r.CHANGE is not None and (r.SECTOR or "").strip(" "):
            key = r.arrival_ts.date(), r.TICKER_SYMBOL
            last[key] = max(last.get(key, (r.arrival_ts, -1)), (r.arrival_ts, r.seq, r.SECTOR.strip(" ").upper(), r.CHANGE))
    want = defaultdict(list)
    for (day, symbol), (*_, sector, change) in last.items():
        want[day, sector].append((-change, symbol.encode(), change))
    got = {(r.day, r.sector): r[2:] for r in quotes.daily_sector_breadth(spark, tiny).collect()}
    assert got == {k: (sum(c > 0 for *_, c in v), sum(c < 0 for *_, c in v), sum(c == 0 for *_, c in v), min(v)[1].decode(), min(v)[2])
                   for k, v in want.items()}


def test_routes(spark, tiny):
    latest, routes = {}, defaultdict(list)
    for r in trips.valid_trips(spark, tiny).collect():
        key = r.trip_id or (0, r.seq)
        latest[key] = max(latest.get(key, (r.arrival_ts, -1)), (r.arrival_ts, r.seq, r))
    for *_, r in latest.values():
        if r.dropoff_datetime > r.pickup_datetime:
            routes[r.pickup_location_id, r.dropoff_location_id].append(((r.dropoff_datetime - r.pickup_datetime).total_seconds(), r.total_amount))
    got = {(r[0], r[1]): r[2:] for r in trips.route_travel_times(spark, tiny).collect()}
    assert got.keys() == routes.keys()
    assert all(got[k] == pytest.approx((len(v), median(s for s, _ in v), median(t for _, t in v))) for k, v in routes.items())


def test_trips_dropped_as_late(spark, tiny):
    want, latest = Counter(), None
    for r in sorted(trips.valid_trips(spark, tiny).collect(), key=lambda r: (r.arrival_ts, r.seq)):
        latest = max(latest or r.dropoff_datetime, r.dropoff_datetime)
        for minutes in (0, 10, 60, 1440):
            want[r.arrival_ts.date(), minutes, "trips"] += 1
            want[r.arrival_ts.date(), minutes, "dropped"] += (latest - r.dropoff_datetime).total_seconds() > 60 * minutes
    got = trips.trips_dropped_as_late(spark, tiny).collect()
    assert len(got) == len(want) / 2 and sum(r.dropped for r in got) > 0
    assert all((r.trips, r.dropped) == (want[r.day, r.allowance_minutes, "trips"], want[r.day, r.allowance_minutes, "dropped"]) for r in got)


@pytest.mark.parametrize("n", [1, 3, 4])
def test_shard_splits(spark, tiny, n):
    records = {r.seq: r for r in read_table(spark, tiny, "trade_records").collect()}
    shards = defaultdict(list)
    for r in records.values():
        if 0 < len(r.partition_key) <= 256:
            h = int(hashlib.md5(r.partition_key.encode()).hexdigest(), 16)
            shards[h * n >> 128].append((h, int(r.arrival_ts.timestamp() // 1), len(r.data) + len(r.partition_key.encode())))
    want = set()
    for shard, rows in shards.items():
        lo, hi = -(-shard * 2**128 // n), -(-(shard + 1) * 2**128 // n) - 1
        cuts = sorted({h for h, *_ in rows})[1:]
        cut = min(cuts, key=lambda c: (abs(len(rows) - 2 * sum(h < c for h, *_ in rows)), c), default=None)
        for a, b in [(lo, cut - 1), (cut, hi)] if cut else [(lo, hi)]:
            count, size = Counter(), Counter()
            for h, second, n_bytes in rows:
                if a <= h <= b:
                    count[second] += 1
                    size[second] += n_bytes
            want.add((shard, str(a), str(b), sum(count.values()), max(count.values()), max(size.values())))
    assert {tuple(r) for r in trades.plan_shard_splits(spark, tiny, n).collect()} == want
