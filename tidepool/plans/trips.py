"""Jobs over the taxi-trip stream (``trip_records``): decoding, quarantine, buckets and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import trips
from tidepool.operators.records import keep_valid, one_per_seq
from tidepool.operators.trips import quarantine_of, read_buckets, write_buckets
from tidepool.runtime import job_dir, read_table, use_utc
from tidepool.schemas import ENVELOPE_COLUMNS, TRIP_FIELDS


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "trip_records").select(*ENVELOPE_COLUMNS)


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips, one row per record, with rejected records flagged and explained."""
    decoded = trips.decode_trips(trip_records(spark, data_dir))
    return one_per_seq(decoded.select("seq", "shard_id", "arrival_ts", *TRIP_FIELDS, "valid", "error"))


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records that fail decoding, payload untouched, with the reason."""
    return one_per_seq(quarantine_of(trips.decode_trips(trip_records(spark, data_dir))))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = trips.decode_trips(trip_records(spark, data_dir))
    return one_per_seq(keep_valid(decoded, "trip-decoding").select("seq", "arrival_ts", *TRIP_FIELDS))


def trip_etl_to_buckets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decode trips, quarantine rejects and write valid trips under location/year/month buckets.

    Returns the buckets read back; the quarantine is under ``quarantine/``.
    """
    target = out or job_dir(spark, "trip-buckets")
    decoded = one_per_seq(trips.decode_trips(trip_records(spark, data_dir))
                          .select(*ENVELOPE_COLUMNS, *TRIP_FIELDS, "valid", "error"))
    decoded.persist()
    try:
        write_buckets(decoded.where("valid").select("seq", "arrival_ts", *TRIP_FIELDS), f"{target}/buckets")
        quarantine_of(decoded).write.mode("errorifexists").parquet(f"{target}/quarantine")
    finally:
        decoded.unpersist()
    return read_buckets(spark, f"{target}/buckets")


def scan_trip_buckets(
    spark: SparkSession, data_dir: str, locations: tuple[int, ...] = (7, 48, 132, 161),
    first_month: tuple[int, int] = (2018, 1), last_month: tuple[int, int] = (2018, 6), out: str | None = None,
) -> DataFrame:
    """Land the trip buckets, then read only the chosen pickup locations and months.

    The conditions use the folder columns only, so Spark prunes folders
    outside them before listing files (``PartitionFilters`` in the plan).
    """
    target = out or job_dir(spark, "trip-buckets")
    trip_etl_to_buckets(spark, data_dir, target)
    return read_trip_buckets(spark, f"{target}/buckets", locations, first_month, last_month)


def monthly_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance and revenue per pickup location and month, from the trip buckets.

    Of the rows of one trip only the latest counts. An id of 0 is an unreadable
    one, so each of its rows is a trip of its own.
    """
    latest = latest_of_each_trip(trip_etl_to_buckets(spark, data_dir), "pickup_location", "year", "month", "trip_distance", "total_amount")
    return latest.groupBy("pickup_location", "year", "month").agg(
        F.count("*").alias("trips"), F.sum("trip_distance").alias("distance"), F.sum("total_amount").alias("revenue"))


def latest_of_each_trip(rows: DataFrame, *fields: str) -> DataFrame:
    """The latest record of every trip; each record with the unreadable id 0 is a trip of its own."""
    own = F.when(F.col("trip_id") == 0, F.col("seq")).alias("own")
    return rows.groupBy("trip_id", own).agg(F.max(F.struct("arrival_ts", "seq", *fields)).alias("trip")).select("trip.*")


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median duration and price of the trips from each pickup to each drop-off location, for estimates before a ride.

    Trips that don't end after their start are left out.
    """
    rides = latest_of_each_trip(valid_trips(spark, data_dir), "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime", "total_amount")
    seconds = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 1_000_000
    return (rides.withColumn("seconds", seconds).where("seconds > 0").groupBy("pickup_location_id", "dropoff_location_id")
            .agg(F.count("*").alias("trips"), F.median("seconds").alias("median_seconds"), F.median("total_amount").alias("median_total")))


def trips_dropped_as_late(spark: SparkSession, data_dir: str, allowances: tuple[int, ...] = (0, 10, 60, 1440)) -> DataFrame:
    """Per day, the trips that windows by drop-off time would drop under each allowance, in minutes.

    A trip is late by how far its drop-off lies behind the latest one that has
    arrived. That one is found over whole minutes of arrival first, then within
    the trip's own minute, so no task goes through all trips.
    """
    path = job_dir(spark, "drop-offs")
    minute = F.floor(F.unix_seconds("arrival_ts") / 60).alias("minute")
    valid_trips(spark, data_dir).select("seq", "arrival_ts", F.unix_micros("dropoff_datetime").alias("end"), minute).write.parquet(path)
    rides = spark.read.parquet(path)
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rides.groupBy("minute").agg(F.max("end").alias("latest")).select("minute", F.max("latest").over(before).alias("earlier"))
    so_far = F.max("end").over(Window.partitionBy("minute").orderBy("arrival_ts", "seq"))
    late = rides.withColumn("so_far", so_far).join(minutes, "minute").withColumn("late", F.greatest("so_far", "earlier") - F.col("end"))
    counts = late.groupBy(F.to_date("arrival_ts").alias("day")).agg(F.count("*").alias("trips"), F.array(*[
        F.struct(F.lit(m).alias("allowance_minutes"), F.count_if(F.col("late") > m * 60_000_000).alias("dropped")) for m in allowances]).alias("a"))
    return counts.select("day", "trips", F.inline("a")).select("day", "allowance_minutes", "trips", "dropped")


def read_trip_buckets(spark: SparkSession, path: str, locations, first_month, last_month) -> DataFrame:
    """Read trip buckets restricted to pickup locations and an inclusive month range."""
    ym = F.concat(F.col("year"), F.col("month"))
    lo = "%04d%02d" % tuple(first_month)
    hi = "%04d%02d" % tuple(last_month)
    wanted = F.col("pickup_location").cast("int").isin(*[int(x) for x in locations])
    return read_buckets(spark, path).where(wanted & (ym >= F.lit(lo)) & (ym <= F.lit(hi)))


def trip_json_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Valid trips as compact 18-field JSON lines, written as text; returns seq and line."""
    target = out or job_dir(spark, "trip-json")
    lines = valid_trips(spark, data_dir).select("seq", trips.trip_json_line().alias("line"))
    return _decoded_once(lines, "trip-json-rows", target, F.col("line"))


def trip_search_export(
    spark: SparkSession, data_dir: str, index: str = "trips", doc_type: str = "trip", out: str | None = None
) -> DataFrame:
    """Valid trips as bulk-index text: an action line, then the document line, per trip."""
    target = out or job_dir(spark, "trip-search")
    docs = trips.search_documents(valid_trips(spark, data_dir), index, doc_type)
    return _decoded_once(docs, "trip-search-rows", target, F.concat_ws("\n", "action", "body"))


def _decoded_once(rows: DataFrame, name: str, target: str, line: Column) -> DataFrame:
    """Write ``line`` of each row as text to ``target`` and return the rows, decoding the trips only once."""
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    made = rows.sparkSession.read.schema(rows.schema).parquet(path)
    made.select(line.alias("value")).write.mode("errorifexists").text(target)
    return made
