"""Builders of small made-up inputs for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidepool.schemas import ENVELOPE

EPOCH = dt.datetime(1970, 1, 1)
BASE = dt.datetime(2024, 3, 4, 15, 0, 0)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def envelopes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Envelope rows from (seq, shard_id, seconds after BASE, payload bytes or text[, key])."""
    out = []
    for r in rows:
        seq, shard, secs, data = r[:4]
        key = r[4] if len(r) > 4 else "K"
        payload = data.encode("utf-8") if isinstance(data, str) else data
        out.append((key, shard, seq, at(secs), payload))
    return spark.createDataFrame(out, ENVELOPE)


def trade(ticker="A", side="BUY", price=1.0, quantity=1, tid=1) -> str:
    return ('{"tickerSymbol":"%s","tradeType":"%s","price":%s,"quantity":%s,"id":%s}'
            % (ticker, side, price, quantity, tid))
