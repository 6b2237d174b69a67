"""Deliveries of many small objects: every record may have a folder of its own."""

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F

from tests.helpers import envelopes
from tidepool.operators import delivery
from tidepool.plans import quotes
from tidepool.streaming import jobs

ODD = "a/b=c %:?*'\"#\\{[]}^é\t."


def keyed(spark, symbols):
    rows = [(i, dt.datetime(2024, 3, 4, 10, i % 60), s, None if s else "no symbol", b"line %d" % i) for i, s in enumerate(symbols)]
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, symbol string, error string, data binary")


def test_thousands_of_objects_land_in_seconds(spark, scratch):
    delivery.land_by_symbol(keyed(spark, ["A", None]), f"{scratch}/one")  # warms up
    symbols = [ODD, " ", *(f"S{i}" for i in range(2500)), *[None] * 60]
    began = time.monotonic()
    delivery.land_by_symbol(keyed(spark, symbols), f"{scratch}/many")
    assert time.monotonic() - began < 30
    back = delivery.read_symbol_delivery(spark, f"{scratch}/many").collect()
    assert sorted((r.symbol or "", r.payload) for r in back) == sorted((s or "", f"line {i}") for i, s in enumerate(symbols))


def test_repeated_landing_replaces_its_files(spark, scratch):
    records = keyed(spark, ["A", "B", "A", None]).withColumn("batch", F.lit(3))
    for _ in range(2):
        delivery.land_by_symbol(records, scratch, mode="overwrite", extra_folders=["batch"])
    assert len(glob.glob(f"{scratch}/data/**/batch=3/*", recursive=True)) == 3
    assert delivery.read_symbol_delivery(spark, scratch).count() == 4


def test_manifest_of_many_objects(spark, scratch):
    rows = [(i, 0, i, '{"TICKER_SYMBOL":"S%d"}' % i) for i in range(2000)]  # made-up quotes
    envelopes(spark, rows).write.parquet(f"{scratch}/quote_records.parquet")
    began = time.monotonic()
    got = quotes.delivery_manifest(spark, scratch, out=f"{scratch}/out").collect()
    assert time.monotonic() - began < 40
    assert {(r.symbol, r.lines, r.bytes) for r in got} == {(f"S{i}", 1, len(p) + 1) for i, _, _, p in rows} and len(got) == 2000


def test_manifest_and_files_are_the_work_of_many_tasks(spark, scratch):
    delivery.land_by_symbol(keyed(spark, [f"S{i}" for i in range(200)]), scratch)
    assert len(glob.glob(f"{scratch}/landed/data/*.parquet")) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = delivery.symbol_manifest(spark, scratch).collect()
    assert sorted((r.symbol, r.object_ts.minute, r.lines, r.bytes) for r in listed) == sorted(
        (f"S{i}", i % 60, 1, len(f"line {i}\n")) for i in range(200))


def test_stream_of_many_objects(spark, scratch):
    rows = [(i, 0, i, '{"TICKER_SYMBOL":"S%d"}' % i) for i in range(2000)]  # made-up quotes
    envelopes(spark, rows).write.parquet(f"{scratch}/in")
    began = time.monotonic()
    jobs.deliver_by_symbol(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    assert time.monotonic() - began < 40
    assert delivery.read_symbol_delivery(spark, f"{scratch}/out").select("symbol").distinct().count() == 2000


def test_only_listed_files_are_read_back(spark, scratch):
    rows = [(i, 0, i, '{"TICKER_SYMBOL":"S%d"}' % (i % 3)) for i in range(9)] + [(9, 0, 9, "no quote")]  # made-up quotes
    envelopes(spark, rows).write.parquet(f"{scratch}/in")
    jobs.deliver_by_symbol(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    (landed,) = glob.glob(f"{scratch}/out/data/**/symbol=S0/**/rows.txt", recursive=True)
    left = os.path.dirname(landed.replace("symbol=S0", "symbol=S9"))  # as a task that failed may leave it
    os.makedirs(left)
    with open(f"{left}/rows.txt", "w") as out:
        out.write("left over\n")
    back = delivery.read_symbol_delivery(spark, f"{scratch}/out").collect()
    assert sorted(r.payload for r in back) == sorted(p for *_, p in rows)
