"""Jobs over the quote stream (``quote_records``): keys, prices and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import two_decimals
from tidepool.operators import delivery, quotes, windows
from tidepool.operators.records import keep_valid, one_per_seq
from tidepool.runtime import job_dir, read_table, spread, use_utc
from tidepool.schemas import ENVELOPE_COLUMNS


def quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote stream table as envelopes."""
    use_utc(spark)
    return spread(read_table(spark, data_dir, "quote_records").select(*ENVELOPE_COLUMNS))


def extract_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery partition key ``symbol`` of each quote record, or an error where it cannot be taken."""
    out = quotes.extract_partition_keys(quote_records(spark, data_dir))
    return one_per_seq(out.select("seq", "arrival_ts", "symbol", "error", "data"))


def sliding_min_quotes(spark: SparkSession, data_dir: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Lowest quote price per symbol in every sliding window of arrival time, with two-decimal text.

    Counts records with a string TICKER_SYMBOL and a numeric PRICE. Copies do
    not change a minimum, so records are not de-duplicated first.
    """
    prices = quotes.quote_prices(quote_records(spark, data_dir))
    mins = windows.sliding_min(prices, "symbol", "price", "arrival_ts", size, slide)
    return mins.withColumn("price_text", two_decimals(F.col("min_price")))


def conform_price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-minimum results mapped onto the price record (symbol and price text), failures flagged."""
    mins = sliding_min_quotes(spark, data_dir)
    return conform_prices(mins, "symbol", "min_price")


def conform_prices(mins: DataFrame, symbol: str, price: str) -> DataFrame:
    """Price records: symbol unchanged, price as two-decimal text; a NULL symbol or price sets ``error``."""
    error = (
        F.when(F.col(symbol).isNull(), F.lit("symbol is required by the price schema"))
        .when(F.col(price).isNull(), F.lit("price is required by the price schema"))
    )
    staged = mins.select(F.col(symbol).alias("_s"), "window_start", F.col(price).alias("_p"), error.alias("error"))
    ok = F.col("error").isNull()
    return staged.select(
        F.when(ok, F.col("_s")).alias("symbol"), "window_start",
        F.when(ok, two_decimals(F.col("_p"))).alias("price"), "error",
    )


def buffer_delivery_objects(
    spark: SparkSession, data_dir: str, seconds: int = 60, max_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Delivery object of each keyed quote record: per symbol, clock-aligned buffers split at ``max_bytes``."""
    keyed = quotes.extract_partition_keys(quote_records(spark, data_dir))
    records = one_per_seq(
        keep_valid(keyed.withColumn("_keyed", F.col("symbol").isNotNull()), "delivery-buffers", "_keyed")
        .select("seq", "arrival_ts", "symbol", (F.octet_length("data") + 1).alias("size"))
    )
    placed = delivery.buffer_objects(records, ["symbol"], seconds, max_bytes)
    return placed.select("seq", "symbol", "bucket_start", "object_no", "object_ts")


def deliver_quotes_by_minute(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land each quote record once as a text line under ``data/date=…/time=…/`` and read it back.

    A buffer is one epoch-aligned minute of arrival; each buffer is written as
    one object. Records with an empty payload land nothing.
    """
    target = out or job_dir(spark, "quotes-by-minute")
    env = quote_records(spark, data_dir)
    recs = one_per_seq(env.where(F.octet_length("data") > 0).select("seq", "arrival_ts", "data"))
    lines = recs.select(delivery.payload_line(F.col("data")).alias("line"), *delivery.minute_folders(F.col("arrival_ts")))
    delivery.land_text(lines, f"{target}/data", ["date", "time"])
    back = delivery.read_landed_text(spark, f"{target}/data", ["date", "time"])
    return back.select("date", "time", F.col("value").alias("line"))


def deliver_quotes_by_symbol(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land quote records under date, minute and payload symbol folders; keyless records under errors/."""
    target = out or job_dir(spark, "quotes-by-symbol")
    keyed = extract_partition_keys(spark, data_dir).persist()
    try:
        delivery.land_by_symbol(keyed, target)
    finally:
        keyed.unpersist()
    return delivery.read_symbol_delivery(spark, target)


def delivery_manifest(spark: SparkSession, data_dir: str, max_bytes: int = 64 * 1024 * 1024, out: str | None = None) -> DataFrame:
    """Land quotes by symbol in objects of at most about ``max_bytes`` and list the objects for their loaders.

    The list is saved beside the objects, under ``manifest/``.
    """
    target = out or job_dir(spark, "quote-objects")
    keyed = extract_partition_keys(spark, data_dir).persist()
    try:
        delivery.land_by_symbol(keyed, target, max_bytes)
    finally:
        keyed.unpersist()
    delivery.symbol_manifest(spark, target).write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def daily_sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and market sector, how many symbols closed higher, lower or unchanged, and the one that rose most.

    A symbol closes with its last quote of the day that names a sector and a change.
    """
    typed = quotes.typed_quotes(quote_records(spark, data_dir)).select(
        F.to_date("arrival_ts").alias("day"), "arrival_ts", "seq", F.col("TICKER_SYMBOL").alias("symbol"), F.col("CHANGE").alias("change"),
        F.upper(F.trim("SECTOR")).alias("sector"))
    whole = F.col("symbol").isNotNull() & F.col("change").isNotNull() & F.coalesce(F.length("sector") > 0, F.lit(False))
    closing = (keep_valid(typed.withColumn("_whole", whole), "sector-quotes", "_whole").groupBy("day", "symbol")
               .agg(F.max(F.struct("arrival_ts", "seq", "sector", "change")).alias("last")).select("day", "symbol", "last.*"))
    top = F.min(F.struct((-F.col("change")).alias("rank"), "symbol", "change"))
    sectors = closing.groupBy("day", "sector").agg(
        F.count_if(F.col("change") > 0).alias("rising"), F.count_if(F.col("change") < 0).alias("falling"),
        F.count_if(F.col("change") == 0).alias("unchanged"), top.alias("top"))
    return sectors.select("day", "sector", "rising", "falling", "unchanged", F.col("top.symbol").alias("top_symbol"), F.col("top.change").alias("top_change"))


# Expected-result SQL (DuckDB, tables as views): closed-form 10 s / 5 s sliding minimum over quote payloads.
QUOTE_SLIDING_MIN_SQL = """
WITH texts AS (
  SELECT TRY(decode(data)) AS t, arrival_ts FROM quote_records
), counted AS (
  SELECT json_extract_string(t, '$.TICKER_SYMBOL') AS symbol, CAST(json_extract(t, '$.PRICE') AS DOUBLE) AS price,
         arrival_ts
  FROM texts
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.TICKER_SYMBOL') = 'VARCHAR'
    AND json_type(t, '$.PRICE') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
), placed AS (
  SELECT symbol, price, (epoch_us(arrival_ts) // 5000000 - i) * 5000000 AS start_us
  FROM counted, (VALUES (0), (1)) AS v(i)
)
SELECT symbol, make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 10000000) AS window_end,
       min(price) AS min_price, printf('%.2f', min(price)) AS price_text
FROM placed
GROUP BY symbol, start_us
"""
