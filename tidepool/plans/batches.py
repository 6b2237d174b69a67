"""Jobs over delivery batches (``quote_batches``): unpacking, transform, audit and hourly landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import delivery
from tidepool.runtime import job_dir, read_table, use_utc

_UNPACKED = ["invocation_id", "position", "record_id", "arrival_ts", "partition_key", "shard_name",
             "sequence_number", "data", "decoded"]


def quote_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "quote_batches")


def unpack_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered record with its id, arrival time, stream metadata and decoded payload."""
    return delivery.unpack_batches(quote_batches(spark, data_dir)).select(*_UNPACKED)


def transform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The identity record transform over delivered records: Ok with the payload, or ProcessingFailed."""
    unpacked = delivery.unpack_batches(quote_batches(spark, data_dir))
    return delivery.transform_records(unpacked).select("record_id", "result", "data")


def transform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch, records received by the transform and records it returned."""
    return delivery.transform_audit(quote_batches(spark, data_dir))


def deliver_batches_by_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Transform delivery batches and land the results under year/month/day/hour folders.

    Ok records land as single lines by arrival hour (UTC); failures land their
    original base64 text under ``errors/``; the per-batch audit is written to
    ``audit/``. Returns the landed lines read back with their kind and folders.
    """
    target = out or job_dir(spark, "batches-by-hour")
    batches = quote_batches(spark, data_dir)
    delivery.transform_audit(batches).write.mode("errorifexists").parquet(f"{target}/audit")
    results = delivery.transform_records(delivery.unpack_batches(batches))
    results.persist()
    try:
        ok = results.where(F.col("result") == delivery.OK).select(
            delivery.payload_line(F.col("data")).alias("line"), *delivery.hour_folders(F.col("arrival_ts")))
        delivery.land_text(ok, f"{target}/data", ["year", "month", "day", "hour"])
        failed = results.where(F.col("result") == delivery.PROCESSING_FAILED).select(F.col("data_base64").alias("line"))
        failed.write.mode("errorifexists").text(f"{target}/errors")
    finally:
        results.unpersist()
    data = delivery.read_landed_text(spark, f"{target}/data", ["year", "month", "day", "hour"]).select(
        F.lit("data").alias("kind"), "year", "month", "day", "hour", F.col("value").alias("line"))
    nulls = [F.lit(None).cast("string").alias(c) for c in ["year", "month", "day", "hour"]]
    errors = spark.read.text(f"{target}/errors").select(F.lit("error").alias("kind"), *nulls, F.col("value").alias("line"))
    return data.unionByName(errors)


# Expected-result SQL (DuckDB, tables as views) for jobs whose output SQL can state exactly.
BATCH_AUDIT_SQL = """
SELECT invocationId AS invocation_id,
       CAST(len(records) AS BIGINT) AS records_in,
       CAST(len(list_filter(records, lambda r: octet_length(TRY(from_base64(r.data))) > 0)) AS BIGINT) AS records_out,
       CAST(len(list_filter(records, lambda r: TRY(from_base64(r.data)) IS NULL)) AS BIGINT) AS failed
FROM quote_batches
"""

UNPACKED_RECORDS_SQL = """
WITH exploded AS (
  SELECT invocationId AS invocation_id, unnest(generate_series(0, len(records) - 1)) AS position,
         unnest(records) AS r
  FROM quote_batches
  WHERE len(records) > 0
)
SELECT invocation_id, CAST(position AS INTEGER) AS position, r.recordId AS record_id,
       make_timestamptz(r.approximateArrivalTimestamp * 1000) AS arrival_ts,
       r.kinesisRecordMetadata.partitionKey AS partition_key, r.kinesisRecordMetadata.shardId AS shard_name,
       r.kinesisRecordMetadata.sequenceNumber AS sequence_number,
       TRY(from_base64(r.data)) AS data, TRY(from_base64(r.data)) IS NOT NULL AS decoded
FROM exploded
"""
