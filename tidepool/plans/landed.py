"""Jobs over landed hourly quote objects (``landed_quotes``): table, scans and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import retention
from tidepool.runtime import job_dir, read_table, use_utc
from tidepool.sources import landed
from tidepool.sources.objects import write_objects


def land_quote_objects(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the landed quote lines as text objects at their keys under ``root``."""
    lines = read_table(spark, data_dir, "landed_quotes").dropDuplicates(["object_key", "line_no"])
    stats = write_objects(lines, root, "object_key", "line", "line_no")
    stats.write.mode("errorifexists").parquet(f"{root}/_objects")


def _landed_table(spark: SparkSession, data_dir: str, database: str, table: str) -> tuple[str, str]:
    use_utc(spark)
    root = job_dir(spark, "landed-quotes")
    land_quote_objects(spark, data_dir, root)
    return landed.register_landed_table(spark, database, table, f"{root}/data"), root


def landed_quotes_table(spark: SparkSession, data_dir: str, database: str = "landing", table: str = "landed_quotes") -> DataFrame:
    """Register landed hourly quote files as an external partitioned table and read it whole."""
    qualified, _ = _landed_table(spark, data_dir, database, table)
    return landed.read_landed_quotes(spark, qualified)


def daily_symbol_prices(spark: SparkSession, data_dir: str, database: str = "landing", table: str = "landed_quotes_daily",
                        view: str = "quotes") -> DataFrame:
    """Each symbol's quotes, lowest, highest and mean price per day, beside the mean of its previous day.

    The quotes come from the typed view ``database.view``, which stays
    registered for SQL users. Quotes without a symbol or price don't count.
    """
    qualified, _ = _landed_table(spark, data_dir, database, table)
    quotes = spark.table(landed.register_quote_view(spark, database, view, qualified))
    daily = (quotes.where("ticker_symbol IS NOT NULL AND price IS NOT NULL")
             .groupBy(F.concat_ws("-", "year", "month", "day").alias("day"), F.col("ticker_symbol").alias("symbol"))
             .agg(F.count("*").alias("quotes"), F.min("price").alias("low"), F.max("price").alias("high"), F.avg("price").alias("mean")))
    return daily.withColumn("previous_mean", F.lag("mean").over(Window.partitionBy("symbol").orderBy("day")))


def scan_landed_quotes(
    spark: SparkSession, data_dir: str, from_hour: str = "2024-03-04T00:00:00Z", to_hour: str = "2024-03-06T23:00:00Z",
    database: str = "landing", table: str = "landed_quotes_scan",
) -> DataFrame:
    """Landed quotes of the hours in [from_hour, to_hour] only; other folders are never read."""
    qualified, _ = _landed_table(spark, data_dir, database, table)
    lo = dt.datetime.fromisoformat(from_hour.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    hi = dt.datetime.fromisoformat(to_hour.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    return landed.scan_hours(spark, qualified, lo.strftime("%Y-%m-%d %H"), hi.strftime("%Y-%m-%d %H"))


def compact_landed_quotes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Landed quotes rewritten as typed columns, one file per hour, also where several ran together on one line.

    With ``path``, the hours of an earlier run there are replaced.
    """
    use_utc(spark)
    path = path or job_dir(spark, "compacted-quotes")
    landed.compact_quotes(read_table(spark, data_dir, "landed_quotes"), path)
    return landed.read_compacted(spark, path)


def expire_landed_quotes(
    spark: SparkSession, data_dir: str, as_of: str = "2024-03-11T00:00:00Z", days: int = 7,
    database: str = "landing", table: str = "landed_quotes_retention",
) -> DataFrame:
    """List every hourly partition with its size and expiry, then remove the expired ones."""
    qualified, root = _landed_table(spark, data_dir, database, table)
    when = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    listing = retention.partition_listing(spark, qualified, when, days)
    report_path = f"{root}/_retention"
    listing.write.mode("errorifexists").parquet(report_path)
    return retention.expire_partitions(spark, qualified, report_path, f"{root}/data")
