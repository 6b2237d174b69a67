"""Ordered folds whose partial results are merged in time order."""

from itertools import groupby

import pytest

from tests.helpers import at
from tidepool.plans import trades


def test_price_moves_equal_a_walk_over_the_trades(spark, tiny):
    rows = sorted((r.tickerSymbol, r.arrival_ts.replace(second=0, microsecond=0), r.arrival_ts, r.seq, r.price)
                  for r in trades.valid_trades(spark, tiny).where("price > 0").collect())
    want = set()
    for (ticker, minute), group in groupby(rows, key=lambda r: r[:2]):
        prices = [r[4] for r in group]
        steps = list(zip(prices, prices[1:]))
        want.add((ticker, minute, len(prices), sum(a < b for a, b in steps), sum(a > b for a, b in steps)))
    got = [tuple(r) for r in trades.minute_price_moves(spark, tiny).collect()]
    assert set(got) == want and len(got) == len(want)
