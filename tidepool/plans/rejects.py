"""Account for rejected records across the trade, quote and trip streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.quotes import extract_partition_keys
from tidepool.operators.records import one_per_seq, split_valid
from tidepool.operators.trades import decode_trades
from tidepool.operators.trips import decode_trips
from tidepool.plans.quotes import quote_records
from tidepool.plans.trades import trade_records
from tidepool.plans.trips import trip_records
from tidepool.sources.catalog import save_report


def field_at_fault() -> Column:
    """The field that a trade or quote error is about: its first word, which is ``payload`` for unreadable ones."""
    return F.substring_index("error", " ", 1)


def rejects_by_field(spark: SparkSession, data_dir: str, database: str = "reports", table: str = "rejects_by_field") -> DataFrame:
    """Rejected records per stream, shard and field at fault, saved as the table ``database.table``.

    Redelivered copies count once. ``payload`` stands for data that isn't a JSON object.
    """
    decoded = {
        "trade": decode_trades(trade_records(spark, data_dir)).withColumn("field", field_at_fault()),
        "quote": extract_partition_keys(quote_records(spark, data_dir)).withColumn("field", field_at_fault()),
        "trip": decode_trips(trip_records(spark, data_dir), blame=True).withColumnRenamed("at_fault", "field"),
    }
    rejected = [
        one_per_seq(split_valid(rows.withColumn("taken", F.col("error").isNull()), f"{stream}-rejects", "taken")[1]
                    .select(F.lit(stream).alias("stream"), "shard_id", "field", "seq", "arrival_ts"))
        for stream, rows in decoded.items()]
    counts = reduce(DataFrame.unionByName, rejected).groupBy("stream", "shard_id", "field").agg(
        F.count("*").alias("records"), F.max("arrival_ts").alias("last_arrival_ts"))
    return save_report(counts, database, table)
