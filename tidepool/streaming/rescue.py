"""Rescue quarantined trades that lost only their ticker.

Producers use the ticker as partition key, so it can be restored from there.
Rescued trades are written to ``rescued`` beside the ingest's ``trades`` and
``quarantine``. This one write is the whole move: the readers below count a
record as a trade and no longer as quarantined from the moment it is there. A
run that stops midway therefore loses and doubles nothing, and the next one
goes on with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.records import keep_valid
from tidepool.operators.trades import decode_trades
from tidepool.runtime import path_exists, read_written

TRADES = ("seq bigint, shard_id int, arrival_ts timestamp, tickerSymbol string, tradeType string, "
          "price double, quantity bigint, id bigint")
QUARANTINE = "seq bigint, shard_id int, partition_key string, arrival_ts timestamp, data binary, reason string"


def _rescued(spark: SparkSession, out: str) -> DataFrame:
    """Trades rescued so far, each once even if two runs at the same time have found it."""
    path = f"{out}/rescued"
    return read_written(spark, path, TRADES).dropDuplicates(["seq"]) if path_exists(spark, path) else spark.createDataFrame([], TRADES)


def all_trades(spark: SparkSession, out: str) -> DataFrame:
    """The ingested trades under ``out`` with the rescued ones, which ``rescued`` marks."""
    taken = read_written(spark, f"{out}/trades", TRADES).withColumn("rescued", F.lit(False))
    return taken.union(_rescued(spark, out).withColumn("rescued", F.lit(True)))


def still_quarantined(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined records under ``out`` that haven't been rescued, payload unchanged."""
    return read_written(spark, f"{out}/quarantine", QUARANTINE).join(_rescued(spark, out), "seq", "left_anti")


def rescue_trades(spark: SparkSession, out: str) -> None:
    """Move to the trades every quarantined record that is a valid trade with its partition key as ticker."""
    decoded = decode_trades(still_quarantined(spark, out), lost_ticker="partition_key")
    columns = spark.createDataFrame([], TRADES).columns
    keep_valid(decoded, "trade-rescue").select(*columns).write.mode("append").parquet(f"{out}/rescued")
