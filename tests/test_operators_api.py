import base64

from pyspark.sql import functions as F

from tests.helpers import envelopes, trade
from tidepool.operators import delivery
from tidepool.operators.records import as_envelopes, passthrough_union
from tidepool.schemas import DELIVERY_RECORD
from tidepool.streaming.sources import assign_event_time, start_at


def test_python_transform_marks_failures(spark):
    records = [("1", 1, None, base64.b64encode(b"abc").decode()), ("2", 1, None, base64.b64encode(b"boom").decode()),
               ("3", 1, None, "not base64!")]
    batches = spark.createDataFrame([("i", "arn", "r", records)],
                                    f"invocationId string, deliveryStreamArn string, region string, "
                                    f"records array<{DELIVERY_RECORD.simpleString()}>")

    def upper(b: bytes) -> bytes:
        if b == b"boom":
            raise ValueError("made-up failure for the test")
        return b.upper()

    out = {r.record_id: r for r in delivery.transform_records_with_python(delivery.unpack_batches(batches), upper).collect()}
    assert bytes(out["1"].data) == b"ABC" and out["1"].result == "Ok"
    assert out["2"].result == "ProcessingFailed" and out["3"].result == "ProcessingFailed"


def test_passthrough_union_and_envelopes(spark):
    env = envelopes(spark, [(1, 0, 0, trade())])
    derived = spark.createDataFrame([("A,1.00\n",)], "data string")
    both = passthrough_union(env.select("data"), as_envelopes(derived).select("data"))
    assert sorted(r.kind for r in both.collect()) == ["raw", "result"]
    assert as_envelopes(derived).first().partition_key == "0"


def test_start_positions_and_processing_time(spark):
    env = envelopes(spark, [(1, 0, 0, "x"), (2, 0, 3600, "y")])
    assert start_at(env).count() == 2
    assert start_at(env, "AT_TIMESTAMP", at="2024-03-04T15:30:00.000Z").count() == 1
    assert assign_event_time(env, mode="processing").where(F.col("ts").isNull()).count() == 0
