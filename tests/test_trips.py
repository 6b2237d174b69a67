import json

from pyspark.sql import functions as F

from tests.helpers import envelopes
from tidepool.operators import trips
from tidepool.plans import trips as trip_plans
from tidepool.schemas import TRIP_EXPORT_FIELDS, TRIP_REQUIRED

BASE_TRIP = {
    "vendor_id": 1, "pickup_datetime": "2018-01-31T23:30:00-05:00", "dropoff_datetime": "2018-02-01T00:10:00.123Z",
    "passenger_count": 2, "trip_distance": 1.5, "ratecode_id": 1, "store_and_fwd_flag": "N",
    "pickup_location_id": 7, "dropoff_location_id": 9, "payment_type": 1, "fare_amount": 10.0, "extra": 0.5,
    "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 12.3,
    "trip_id": 42, "type": "trip",
}


def _trip(**changes):
    t = dict(BASE_TRIP)
    for k, v in changes.items():
        if v is ...:
            t.pop(k)
        else:
            t[k] = v
    return json.dumps(t)


def test_trip_decoding_rules(spark):
    payloads = [
        _trip(), _trip(trip_id=...), _trip(passenger_count="x"), _trip(store_and_fwd_flag=None),
        _trip(pickup_datetime="yesterday"), _trip(fare_amount="12.5", vendor_id=2.9), _trip(padding="~~"),
        _trip(pickup_datetime="2018-02-30T10:00:00Z"),
    ]
    env = envelopes(spark, [(i, 0, i, p) for i, p in enumerate(payloads)])
    got = {r.seq: r for r in trips.decode_trips(env).collect()}
    assert got[0].valid and got[0].padding == "" and got[0].trip_id == 42
    assert not got[1].valid and "trip_id" in got[1].error and got[1].vendor_id is None
    assert got[2].valid and got[2].passenger_count == 0
    assert got[3].store_and_fwd_flag == "null"
    assert not got[4].valid and not got[7].valid
    assert got[5].fare_amount == 12.5 and got[5].vendor_id == 2
    assert got[6].padding == "~~"


def test_trip_export_fields(spark):
    env = envelopes(spark, [(1, 0, 1, _trip(padding="p"))])
    valid = trips.decode_trips(env).where("valid")
    (line,) = [r.l for r in valid.select(trips.trip_json_line().alias("l")).collect()]
    obj = json.loads(line)
    assert list(obj) == TRIP_EXPORT_FIELDS and len(obj) == 18
    assert obj["trip_id"] == "42" and obj["pickup_datetime"] == 1517459400000
    assert "payment_type" not in obj and "padding" not in obj and " " not in line


def test_bucket_folder_of_pickup(spark, scratch):
    env = envelopes(spark, [(1, 0, 1, _trip())])
    valid = trips.decode_trips(env).where("valid").select("seq", "arrival_ts", *[c for c in trips.TRIP_FIELDS])
    trips.write_buckets(valid, f"{scratch}/buckets")
    (r,) = trips.read_buckets(spark, f"{scratch}/buckets").collect()
    assert (r.pickup_location, r.year, r.month) == ("007", "2018", "02")


def test_valid_plus_quarantined_is_every_record(spark, tiny):
    decoded = trip_plans.ingest_trips(spark, tiny)
    bad = trip_plans.quarantine_bad_trips(spark, tiny)
    records = spark.read.parquet(f"{tiny}/trip_records.parquet").select("seq").distinct().count()
    assert decoded.where("valid").count() + bad.count() == records
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_scan_reads_only_matching_buckets(spark, tiny):
    scanned = trip_plans.scan_trip_buckets(spark, tiny, locations=(132, 7), first_month=(2018, 2),
                                           last_month=(2018, 5))
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "pickup_location" in plan.split("PartitionFilters")[1]
    rows = scanned.collect()
    assert rows and all(int(r.pickup_location) in (7, 132) and "201802" <= r.year + r.month <= "201805" for r in rows)


def test_required_keys_listed():
    assert len(TRIP_REQUIRED) == 19 and "padding" not in TRIP_REQUIRED
