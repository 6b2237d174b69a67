"""Retention of landed data: list hourly partitions, expire the old ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.times import utc_literal
from tidepool.runtime import delete_own_folder
from tidepool.sources.landed import HOUR_FOLDERS


def partition_listing(spark: SparkSession, table: str, as_of: dt.datetime, days: int) -> DataFrame:
    """One row per hourly partition: objects, lines (empty ones included) and whether it expires.

    A partition expires when its hour start plus ``days`` is at or before ``as_of``.
    """
    if days < 0:
        raise ValueError("days must not be negative")
    start = F.to_timestamp(F.concat_ws("-", "year", "month", "day", "hour"), "yyyy-MM-dd-HH")
    listing = (
        spark.table(table).withColumn("_object", F.input_file_name())
        .groupBy(*HOUR_FOLDERS)
        .agg(F.countDistinct("_object").alias("objects"), F.count(F.lit(1)).alias("lines"))
    )
    expires = (F.timestamp_micros(F.unix_micros(start) + F.lit(days * 86_400_000_000))) <= utc_literal(as_of)
    return listing.withColumn("expired", expires)


def expire_partitions(spark: SparkSession, table: str, listing_path: str, location: str) -> DataFrame:
    """Drop the expired partitions of a table this job landed, deleting their folders.

    The listing (from :func:`partition_listing`, saved at ``listing_path``) is
    the retention report returned to the caller. Only folders under
    ``location``, which the same job created, are deleted.
    """
    report = spark.read.parquet(listing_path)
    expired = report.where("expired").select(*HOUR_FOLDERS).collect()  # one row per hour: metadata, not data
    for row in expired:
        spec = ", ".join(f"{k}='{row[k]}'" for k in HOUR_FOLDERS)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
        folder = "/".join(f"{k}={row[k]}" for k in HOUR_FOLDERS)
        delete_own_folder(spark, f"{location.rstrip('/')}/{folder}")
    spark.sql(f"REFRESH TABLE {table}")
    return report
