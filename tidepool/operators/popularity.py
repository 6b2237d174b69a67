"""Trade counts and most-popular tickers per scope (shard, or shard and minute).

Counting is a grouped count over de-duplicated records; the leader of a side
is picked with ``min_by`` over (-count, last arrival, last seq), so there is
no sort. Among tickers tied at the top count, the winner is the one whose last
trade came first, which is the ticker that reached that count first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _two_64() -> Column:
    return F.lit(str(2**64)).cast("decimal(38,0)")


def _two_63() -> Column:
    return F.lit(str(2**63)).cast("decimal(38,0)")


def arrival_position(ts: Column, seq: Column) -> Column:
    """One decimal that orders records exactly by (arrival time, seq).

    ``micros * 2^64 + (seq + 2^63)``; a plain ``max`` of it stays a hash
    aggregate (a ``max`` over a struct would force a sort-based one). Exact for
    arrival times before the year 2141.
    """
    return F.unix_micros(ts).cast("decimal(38,0)") * _two_64() + (seq.cast("decimal(38,0)") + _two_63())


def position_time(pos: Column) -> Column:
    return F.timestamp_micros(F.floor(pos / _two_64()).cast("bigint"))


def position_seq(pos: Column) -> Column:
    return (F.pmod(pos, _two_64()) - _two_63()).cast("bigint")


def trade_counts(trades: DataFrame, scope: list[str], side: str = "tradeType", key: str = "tickerSymbol") -> DataFrame:
    """Trades (not shares) per scope, side and ticker, with the latest (arrival_ts, seq).

    ``trades`` must hold one row per record. Partial aggregation combines each
    hot ticker map-side before the shuffle.
    """
    last = F.max(arrival_position(F.col("arrival_ts"), F.col("seq")))
    return (
        trades.groupBy(*scope, side, key)
        .agg(F.count(F.lit(1)).alias("trades"), last.alias("_last"))
        .select(*scope, side, key, "trades",
                position_time(F.col("_last")).alias("last_arrival_ts"), position_seq(F.col("_last")).alias("last_seq"))
    )


def _rank_key(trades: Column) -> Column:
    return F.struct((-trades).alias("n"), F.col("last_arrival_ts").alias("t"), F.col("last_seq").alias("s"))


def most_popular(counts: DataFrame, scope: list[str], side: str = "tradeType", key: str = "tickerSymbol") -> DataFrame:
    """Leader per scope and side from :func:`trade_counts` output: ticker and its count."""
    return (
        counts.groupBy(*scope, side)
        .agg(F.min_by(F.col(key), _rank_key(F.col("trades"))).alias("ticker"), F.max("trades").alias("trades"))
    )


def leaders_by_side(counts: DataFrame, scope: list[str], side: str = "tradeType", key: str = "tickerSymbol") -> DataFrame:
    """Buy and sell leaders of each scope in one row; a side without trades is NULL."""
    def pick(s: str) -> Column:
        return F.min_by(F.col(key), F.when(F.col(side) == s, _rank_key(F.col("trades"))))

    def top(s: str) -> Column:
        return F.max(F.when(F.col(side) == s, F.col("trades")))

    return counts.groupBy(*scope).agg(
        pick("BUY").alias("buy_ticker"), top("BUY").alias("buy_count"),
        pick("SELL").alias("sell_ticker"), top("SELL").alias("sell_count"),
    )


def popularity_report(leaders: DataFrame) -> DataFrame:
    """Add the two-sentence report; NULL leaders and counts print as ``null``."""
    report = F.format_string(
        "Most popular stock being bought: %s, %s buys.\nMost popular stock being sold: %s, %s sells.",
        F.col("buy_ticker"), F.col("buy_count"), F.col("sell_ticker"), F.col("sell_count"),
    )
    return leaders.withColumn("report", report)
