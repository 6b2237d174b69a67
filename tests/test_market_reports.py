"""Price bars, current quotes and trip revenue against plain loops over the decoded tables."""

from collections import defaultdict

from tidepool.operators.quotes import quote_prices
from tidepool.plans import trades, trips
from tidepool.runtime import read_table


def test_price_bars(spark, tiny):
    bars = defaultdict(list)
    for r in trades.valid_trades(spark, tiny).where("price > 0").collect():
        bars[r.tickerSymbol, r.arrival_ts.replace(second=0, microsecond=0)].append((r.arrival_ts, r.seq, r.price, r.quantity))
    want = {k: (min(v)[2], max(x[2] for x in v), min(x[2] for x in v), max(v)[2], len(v), sum(x[3] for x in v)) for k, v in bars.items()}
    got = {(r.ticker, r.minute_start): (r.open, r.high, r.low, r.close, r.trades, int(r.volume)) for r in trades.minute_price_bars(spark, tiny).collect()}
    assert got == want


def test_current_quotes(spark, tiny):
    quotes = defaultdict(set)
    for q in quote_prices(read_table(spark, tiny, "quote_records")).collect():
        quotes[q.symbol].add((q.arrival_ts, q.seq, q.price))
    want = {}
    for t in trades.valid_trades(spark, tiny).collect():
        want[t.seq] = max((q for q in quotes[t.tickerSymbol] if q[0] <= t.arrival_ts), default=(None, None, None))
    got = trades.trades_with_latest_quote(spark, tiny).collect()
    assert len(got) == len(want)
    assert {r.seq: (r.quote_ts, r.quote_seq, r.quote_price) for r in got} == want


def test_monthly_revenue_counts_a_trip_once(spark, tiny):
    valid = trips.valid_trips(spark, tiny).select("trip_id").collect()
    ids = [r.trip_id for r in valid]
    got = trips.monthly_trip_revenue(spark, tiny).collect()
    assert sum(r.trips for r in got) == len({i for i in ids if i}) + ids.count(0)
