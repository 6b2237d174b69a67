"""Jobs over the trade stream (``trade_records``) and the trade log (``trade_log``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import popularity, quotes, shards, trades, windows
from tidepool.operators.records import keep_valid, one_per_seq
from tidepool.runtime import job_dir, read_table, read_written, use_utc
from tidepool.schemas import ENVELOPE, ENVELOPE_COLUMNS

_DECODED = ["seq", "shard_id", "arrival_ts", "tickerSymbol", "tradeType", "price", "quantity", "id", "valid", "error"]


def trade_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade stream table as envelopes."""
    use_utc(spark)
    return read_table(spark, data_dir, "trade_records").select(*ENVELOPE_COLUMNS)


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker and price per trade record as the sliding-minimum job reads them, with validity."""
    out = trades.extract_prices(trade_records(spark, data_dir))
    return one_per_seq(out.select("seq", "shard_id", "arrival_ts", "ticker", "price", "valid", "error"))


def ingest_trades_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades, one row per record; unknown fields ignored, rejected records kept with a reason."""
    return one_per_seq(trades.decode_trades(trade_records(spark, data_dir)).select(*_DECODED))


def ingest_trades_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades as the session job decodes them: any field beyond the five trade fields rejects."""
    return one_per_seq(trades.decode_trades(trade_records(spark, data_dir), strict=True).select(*_DECODED))


def valid_trades(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Accepted trades, one row per record."""
    decoded = trades.decode_trades(trade_records(spark, data_dir), strict=strict)
    return one_per_seq(keep_valid(decoded, "trade-decoding").select(*_DECODED[:-2]))


def minute_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price and shares traded, per ticker and minute of arrival.

    A price of 0 stands for a missing one and is left out; retries under a new ``seq`` count as trades.
    """
    priced = valid_trades(spark, data_dir).where("price > 0")
    place = F.struct("arrival_ts", "seq")
    bars = priced.groupBy(F.col("tickerSymbol").alias("ticker"), F.window("arrival_ts", "1 minute").alias("w")).agg(
        F.min(F.struct(place, "price")).alias("first"), F.max(F.struct(place, "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.count("*").alias("trades"),
        F.sum(F.col("quantity").cast("decimal(28,0)")).alias("volume"))
    return bars.select("ticker", F.col("w.start").alias("minute_start"), F.col("first.price").alias("open"), "high", "low",
                       F.col("last.price").alias("close"), "trades", F.col("volume").cast("decimal(38,0)").alias("volume"))


def trades_with_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trade beside the latest quote of its ticker at or before its arrival.

    Trades and quotes meet per ticker and hour, so a busy ticker is spread over
    its hours; each hour starts with the last quote of the hours before.
    """
    bought = valid_trades(spark, data_dir).select(
        F.col("tickerSymbol").alias("ticker"), F.col("arrival_ts").alias("at"), "seq", "tradeType", "price", "quantity")
    records = read_table(spark, data_dir, "quote_records").select(*ENVELOPE_COLUMNS)
    quoted = one_per_seq(quotes.quote_prices(records).select(F.col("symbol").alias("ticker"), "arrival_ts", "seq", "price"))
    quote = F.struct(F.col("arrival_ts").alias("ts"), "seq", "price").alias("quote")
    hour = F.date_trunc("hour", "at").alias("hour")
    offered = quoted.select("ticker", F.col("arrival_ts").alias("at"), quote).select("*", hour)
    earlier = Window.partitionBy("ticker").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = offered.select("ticker", "hour", "quote").union(
        bought.select("ticker", hour, F.lit(None).cast(offered.schema["quote"].dataType))).groupBy("ticker", "hour").agg(F.max("quote").alias("last"))
    carried = hours.select("ticker", "hour", F.max("last").over(earlier).alias("quote")).where("quote is not null")
    both = bought.select("*", hour).unionByName(
        offered.unionByName(carried.withColumn("at", F.col("hour"))), allowMissingColumns=True)
    so_far = Window.partitionBy("ticker", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("current", F.max("quote").over(so_far)).where("seq is not null")
    return found.select("seq", "ticker", F.col("at").alias("trade_ts"), "tradeType", "price", "quantity",
                        F.col("current.seq").alias("quote_seq"), F.col("current.ts").alias("quote_ts"), F.col("current.price").alias("quote_price"))


def trade_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: input rows, distinct records, and records valid or rejected under both decodings."""
    decoded = trades.decode_trades(trade_records(spark, data_dir), both=True)
    per_record = decoded.groupBy("shard_id", "seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("valid").cast("int")).alias("lv"),
        F.max(F.col("strict_valid").cast("int")).alias("sv"),
    )
    return per_record.groupBy("shard_id").agg(
        F.sum("rows").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum("lv").cast("bigint").alias("lenient_valid"),
        F.sum(1 - F.col("lv")).cast("bigint").alias("lenient_rejected"),
        F.sum("sv").cast("bigint").alias("strict_valid"),
        F.sum(1 - F.col("sv")).cast("bigint").alias("strict_rejected"),
    )


def describe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable description line per trade of the trade log."""
    return trades.describe_trades(read_table(spark, data_dir, "trade_log"))


def assign_shards(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Shard of each logged trade by the MD5 hash of its ticker over ``n`` equal ranges."""
    log = read_table(spark, data_dir, "trade_log")
    return shards.assign_shards(log.select("id", F.col("tickerSymbol").alias("partition_key")), "partition_key", n)


def publish_trades_to_stream(spark: SparkSession, data_dir: str, n: int = 2, out: str | None = None) -> DataFrame:
    """Publish logged trades as JSON envelopes to a sharded, file-backed stream and read it back.

    Trades that cannot carry a partition key, or whose payload is over 1 MB, are
    not published; their count is kept in the stream folder's ``_rejected`` table.
    """
    use_utc(spark)
    target = out or job_dir(spark, "published-trades")
    envelopes = shards.publish_trades(read_table(spark, data_dir, "trade_log"), n)
    envelopes = envelopes.withColumn("arrival_ts", F.current_timestamp())
    envelopes.persist()
    try:
        published = envelopes.where(F.col("rejected").isNull()).select(
            "partition_key", "shard_id", "seq", "arrival_ts", "data")
        published.write.mode("errorifexists").partitionBy("shard_id").parquet(f"{target}/records")
        (envelopes.where(F.col("rejected").isNotNull())
         .groupBy(F.col("rejected").alias("reason")).agg(F.count(F.lit(1)).alias("trades"))
         .write.mode("errorifexists").parquet(f"{target}/_rejected"))
    finally:
        envelopes.unpersist()
    back = read_written(spark, f"{target}/records", ENVELOPE)
    return back.select("partition_key", "shard_id", "seq", F.col("data").cast("string").alias("data"))


def trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per shard, side and ticker, with the arrival position of each group's last trade."""
    return popularity.trade_counts(valid_trades(spark, data_dir), ["shard_id"])


def most_popular_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most traded ticker per shard and side; ties go to the ticker that reached the count first."""
    counts = popularity.trade_counts(valid_trades(spark, data_dir), ["shard_id"])
    return popularity.most_popular(counts, ["shard_id"])


def sliding_min_trades(
    spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Lowest trade price per ticker in each sliding window of arrival time, with its result line.

    The minimum does not change when a redelivered copy is counted twice, so
    records are not de-duplicated first (no extra shuffle).
    """
    prices = keep_valid(trades.extract_prices(trade_records(spark, data_dir)), "price-extraction")
    mins = windows.sliding_min(prices, "ticker", "price", "arrival_ts", size, slide)
    return mins.withColumn("line", windows.price_line(F.col("ticker"), F.col("min_price")))


def _session_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_trades(spark, data_dir, strict=True)
    piece = F.concat(F.lit("$"), trades.trade_json(
        F.col("tickerSymbol"), F.col("tradeType"), F.col("price"), F.col("quantity"), F.col("id")))
    return valid.select(F.col("tickerSymbol").alias("ticker"), "arrival_ts", "seq", piece.alias("piece"))


def session_concat(spark: SparkSession, data_dir: str, gap: str = "10 minutes") -> DataFrame:
    """Per-ticker inactivity sessions of strictly decoded trades, each trade's JSON prefixed by ``$``."""
    return windows.inactivity_sessions(_session_pieces(spark, data_dir), "ticker", "arrival_ts", "seq", "piece", gap)


def fold_window(spark: SparkSession, data_dir: str, size: str = "1 minute") -> DataFrame:
    """Per ticker and tumbling minute, the ``$``-prefixed trade JSON folded in arrival order."""
    return windows.tumbling_fold(_session_pieces(spark, data_dir), "ticker", "arrival_ts", "seq", "piece", size)


def minute_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ticker's price rose and fell from one trade to the next, within every minute of arrival.

    A price of 0 stands for a missing one and is left out.
    """
    def state(first: Column, last: Column, rises: Column, falls: Column) -> Column:
        return F.struct(first.cast("double").alias("first"), last.cast("double").alias("last"),
                        rises.cast("bigint").alias("rises"), falls.cast("bigint").alias("falls"))

    def merge(a: Column, b: Column) -> Column:
        step = lambda moved: F.when(moved, 1).otherwise(0)
        return state(F.coalesce(a["first"], b["first"]), F.coalesce(b["last"], a["last"]),
                     a["rises"] + b["rises"] + step(a["last"] < b["first"]), a["falls"] + b["falls"] + step(a["last"] > b["first"]))

    none, zero = F.lit(None), F.lit(0)
    folded = windows.fold_window(
        valid_trades(spark, data_dir).where("price > 0"), "tickerSymbol", "arrival_ts", "seq", "price", "1 minute",
        state(none, none, zero, zero), lambda acc, price: merge(acc, state(price, price, zero, zero)), merge=merge)
    return folded.select(F.col("tickerSymbol").alias("ticker"), F.col("window_start").alias("minute_start"),
                         F.col("trade_count").alias("trades"), "result.rises", "result.falls")


def daily_ticker_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares and money bought and sold per ticker and day, each trade counted once however often it was sent.

    Records of one id with the same content are one trade, of the day it first
    arrived. An id of 0 is a missing one, so each such record is a trade of its own.
    """
    fields = ["tickerSymbol", "tradeType", "price", "quantity", "id"]
    own = F.when(F.col("id") == 0, F.col("seq")).alias("own")
    sent = valid_trades(spark, data_dir).groupBy(*fields, own).agg(F.min("arrival_ts").alias("first"), F.count("*").alias("times"))

    def side(name: str, amount: Column, zero: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("tradeType") == name, amount)), F.lit(0)).cast(zero)

    shares, value = F.col("quantity").cast("decimal(28,0)"), F.col("price") * F.col("quantity")
    return sent.groupBy(F.col("tickerSymbol").alias("ticker"), F.to_date("first").alias("day")).agg(
        F.count("*").alias("trades"), F.sum(F.col("times") - 1).alias("resent"),
        side("BUY", shares, "decimal(38,0)").alias("bought"), side("SELL", shares, "decimal(38,0)").alias("sold"),
        side("BUY", value, "double").alias("bought_value"), side("SELL", value, "double").alias("sold_value"))


def plan_shard_splits(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Where to split each of ``n`` shards so that both halves carry equally many records, with the halves' peak load."""
    use_utc(spark)
    env = read_table(spark, data_dir, "trade_records")
    size = F.octet_length("data") + F.octet_length(F.encode("partition_key", "UTF-8"))
    return shards.plan_splits(one_per_seq(env.select("seq", "partition_key", "arrival_ts", size.alias("size"))), n)


def shard_load_check(spark: SparkSession, data_dir: str, stream: str = "trade_records") -> DataFrame:
    """Records and bytes per shard and second of arrival, flagged against the per-shard write limits.

    ``stream`` names the envelope table: trade_records, quote_records or trip_records.
    """
    use_utc(spark)
    env = read_table(spark, data_dir, stream)
    records = one_per_seq(env.select("shard_id", "seq", "arrival_ts", F.octet_length("data").alias("size")))
    return shards.shard_load(records, "size")


def hot_partition_keys(spark: SparkSession, data_dir: str, stream: str = "trade_records",
                       threshold: float = 1 / 3) -> DataFrame:
    """Per shard and minute of arrival, partition keys carrying at least ``threshold`` of the shard's records.

    Explains shards that break their write limits: one hot key cannot be
    spread over shards, since all its records hash to the same shard.
    """
    use_utc(spark)
    env = read_table(spark, data_dir, stream)
    records = one_per_seq(env.select("shard_id", "partition_key", "seq", "arrival_ts",
                                     F.octet_length("data").alias("size")))
    return shards.hot_keys(records, threshold)


# Expected-result SQL (DuckDB, tables as views) for jobs whose output SQL can state exactly.
SHARD_LOAD_SQL = """
WITH records AS (
  SELECT DISTINCT seq, shard_id, arrival_ts, octet_length(data) AS size FROM trade_records
)
SELECT shard_id, date_trunc('second', arrival_ts) AS second_start, count(*) AS records,
       CAST(sum(size) AS BIGINT) AS bytes, count(*) > 1000 OR sum(size) > 1048576 AS over_limit
FROM records
GROUP BY shard_id, date_trunc('second', arrival_ts)
"""

TRADE_DESCRIPTIONS_SQL = """
SELECT id,
       'ID ' || coalesce(CAST(id AS VARCHAR), 'null') || ': ' || coalesce(tradeType, 'null') || ' '
       || coalesce(CAST(quantity AS VARCHAR), 'null') || ' shares of ' || coalesce(tickerSymbol, 'null')
       || ' for $' || coalesce(printf('%.2f', price), 'null') AS description
FROM trade_log
"""

SHARD_ASSIGNMENT_SQL = """
SELECT id, tickerSymbol AS partition_key,
       CASE WHEN tickerSymbol IS NULL OR length(tickerSymbol) = 0 OR length(tickerSymbol) > 256 THEN NULL
            ELSE CAST(((('0x' || substr(md5(tickerSymbol), 1, 16))::UHUGEINT * 2
                        + ((('0x' || substr(md5(tickerSymbol), 17, 16))::UHUGEINT * 2) >> 64)) >> 64) AS INTEGER)
       END AS shard_id
FROM trade_log
"""

HOT_PARTITION_KEYS_SQL = """
WITH records AS (
  SELECT DISTINCT shard_id, partition_key, seq, arrival_ts, octet_length(data) AS size FROM trade_records
), per_key AS (
  SELECT shard_id, date_trunc('minute', arrival_ts) AS minute_start, partition_key, count(*) AS records,
         CAST(sum(size) AS BIGINT) AS bytes
  FROM records GROUP BY ALL
), shared AS (
  SELECT *, sum(records) OVER (PARTITION BY shard_id, minute_start) AS shard_records FROM per_key
)
SELECT shard_id, minute_start, partition_key, records, bytes, CAST(shard_records AS BIGINT) AS shard_records,
       records / shard_records AS share
FROM shared WHERE records / shard_records >= 1.0 / 3
"""
