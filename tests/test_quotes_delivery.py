import base64
import os

from pyspark.sql import functions as F

from tests.helpers import envelopes
from tidepool.functions.text import single_line_payload
from tidepool.operators import delivery, quotes
from tidepool.plans import batches, quotes as quote_plans
from tidepool.schemas import DELIVERY_RECORD
import datetime as dt


def test_partition_key_rules(spark):
    payloads = [
        '{"TICKER_SYMBOL":"LMNB","SECTOR":"HEALTHCARE","CHANGE":-0.05,"PRICE":84.51}',
        '{\n  "TICKER_SYMBOL": "A B/c",\n  "PRICE": 1\n}\n',
        '{"ticker_symbol":"low","PRICE":1}',
        '{"TICKER_SYMBOL":null}',
        '{"TICKER_SYMBOL":123}',
        '{"TICKER_SYMBOL":""}',
        "[]", "", b"\xff\xfe",
    ]
    env = envelopes(spark, [(i, 0, i, p) for i, p in enumerate(payloads)])
    got = {r.seq: r for r in quotes.extract_partition_keys(env).collect()}
    assert got[0].symbol == "LMNB" and got[1].symbol == "A B/c"
    assert got[4].symbol == "123" and got[5].symbol == ""
    for i in (2, 3, 6, 7, 8):
        assert got[i].symbol is None and got[i].error is not None
    assert all((r.error is None) == (r.symbol is not None) for r in got.values())


def test_single_line_payload(spark):
    df = spark.createDataFrame([('{\n  "a": "x  y",\n  "b": [1, 2]\n}\n',), ("plain text\n",), ('{"a":1}',)], "t string")
    got = [r.l for r in df.select(single_line_payload(F.col("t")).alias("l")).collect()]
    assert got == ['{"a":"x  y","b":[1,2]}', "plain text", '{"a":1}']


def test_symbol_delivery_layout_and_errors(spark, scratch):
    arrived = dt.datetime(2022, 6, 15, 1, 0, 0)
    keyed = spark.createDataFrame(
        [(1, arrived, "LMNB", None, b'{"TICKER_SYMBOL":"LMNB","PRICE":84.51}'),
         (2, arrived, None, "TICKER_SYMBOL is missing", b'{"PRICE":1}')],
        "seq long, arrival_ts timestamp, symbol string, error string, data binary")
    delivery.land_by_symbol(keyed, scratch)
    assert os.path.isdir(f"{scratch}/data/date=2022-06-15/time=0100/symbol=LMNB")
    back = {r.kind: r for r in delivery.read_symbol_delivery(spark, scratch).collect()}
    assert back["data"].payload == '{"TICKER_SYMBOL":"LMNB","PRICE":84.51}'
    assert back["error"].payload == '{"PRICE":1}' and back["error"].symbol is None


def test_buffer_objects_match_sequential_cut(spark):
    rows = [(i, dt.datetime(2024, 3, 4, 10, 0, 0) + dt.timedelta(seconds=i * 0.7), "S", 40) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, symbol string, size long")
    got = {r.seq: (r.object_no, r.object_ts) for r in delivery.buffer_objects(df, ["symbol"], 60, 1000).collect()}
    expected, before, bucket, first = {}, 0, None, {}
    for seq, ts, _, size in rows:
        b = int(ts.timestamp() // 60)
        if b != bucket:
            bucket, before = b, 0
        k = before // 1000
        first.setdefault((b, k), ts)
        expected[seq] = (k, first[(b, k)])
        before += size
    assert got == expected


def test_minute_delivery_lands_each_record_once(spark, tiny):
    back = quote_plans.deliver_quotes_by_minute(spark, tiny)
    env = spark.read.parquet(f"{tiny}/quote_records.parquet")
    assert back.count() == env.where(F.octet_length("data") > 0).select("seq").distinct().count()
    assert back.where(F.col("line").contains("\n")).count() == 0


def _batches(spark, records):
    return spark.createDataFrame(
        [("inv-1", "arn:made-up", "region-1", records)],
        f"invocationId string, deliveryStreamArn string, region string, records array<{DELIVERY_RECORD.simpleString()}>")


def test_sample_batch_transform_and_hourly_landing(spark, scratch):
    text = "Heartbeat of line 7, all quiet."
    rec = ("49571", 1709564645250, None, base64.b64encode(text.encode()).decode())
    empty = ("49572", 1709564645250, None, "")
    df = _batches(spark, [rec, empty])
    (a,) = delivery.transform_audit(df).collect()
    assert (a.records_in, a.records_out, a.failed) == (2, 1, 0)
    out = delivery.transform_records(delivery.unpack_batches(df)).collect()
    assert [(r.record_id, r.result, bytes(r.data).decode()) for r in out] == [("49571", "Ok", text)]


def test_batch_delivery_accounts_for_records(spark, tiny):
    back = batches.deliver_batches_by_hour(spark, tiny)
    unpacked = batches.unpack_delivery_batches(spark, tiny).dropDuplicates(["record_id"])
    nonempty = unpacked.where(~F.col("decoded") | (F.octet_length("data") > 0)).count()
    assert back.count() == nonempty
    assert back.where("kind = 'data'").where(F.length("hour") != 2).count() == 0


def test_transform_audit_law(spark, tiny):
    audit = batches.transform_audit(spark, tiny)
    records = batches.unpack_delivery_batches(spark, tiny)
    empties = records.where(F.col("decoded") & (F.octet_length("data") == 0)).groupBy("invocation_id").count()
    joined = audit.join(empties, "invocation_id", "left").fillna(0, ["count"])
    assert joined.where(F.col("records_out") + F.col("failed") + F.col("count") != F.col("records_in")).count() == 0


def test_sample_batch_lands_under_its_arrival_hour(spark, scratch):
    text = "Heartbeat of line 7, all quiet."
    df = _batches(spark, [("49571", 1709564645250, None, base64.b64encode(text.encode()).decode())])
    results = delivery.transform_records(delivery.unpack_batches(df))
    lines = results.select(delivery.payload_line(F.col("data")).alias("line"),
                           *delivery.hour_folders(F.col("arrival_ts")))
    delivery.land_text(lines, f"{scratch}/data", ["year", "month", "day", "hour"])
    assert os.path.isdir(f"{scratch}/data/year=2024/month=03/day=04/hour=15")
    (r,) = delivery.read_landed_text(spark, f"{scratch}/data", ["year", "month", "day", "hour"]).collect()
    assert r.value == text and (r.year, r.month, r.day, r.hour) == ("2024", "03", "04", "15")
