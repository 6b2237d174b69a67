"""Payloads that are almost a JSON document or almost a number, and exact hash ranges."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, trade
from tidepool.functions.hashing import md5_shard
from tidepool.functions.json import number_from_text
from tidepool.functions.text import single_line_payload
from tidepool.operators import delivery
from tidepool.operators.quotes import extract_partition_keys
from tidepool.operators.trades import decode_trades
from tidepool.operators.validation import validate_documents


@pytest.mark.parametrize("after", [" trailing", "{}", ",", ", null", "]", trade()])
def test_text_after_the_object_is_rejected(spark, after):
    good, bad = decode_trades(envelopes(spark, [(1, 0, 0, trade() + " \n"), (2, 0, 0, trade() + after)])).orderBy("seq").collect()
    assert good.valid and bad.error == "payload is not a JSON object"


def test_a_body_followed_by_text_breaks_its_model(spark):
    docs = spark.createDataFrame([("m", '{"data":[]} x'), ("m", '{"data":[]}'), ("m", ""), ("m", None)], "model_name string, body string")
    found = [r.violations for r in validate_documents(docs, {"m": {"type": "object"}}).collect()]
    assert found == [["$"], [], ["$"], ["$"]]


def test_numbers_in_text(spark):
    cases = {"12.5": (12.5, 12), " 7 ": (7.0, 7), "-2.9999999999": (-2.9999999999, -2), "1.5e3": (1500.0, 1500), ".5": (0.5, 0),
             "9223372036854775807": (9.223372036854775807e18, 9223372036854775807), "NaN": (None, None), "12.5d": (None, None),
             "0x1p3": (None, None), "Infinity": (None, None), "": (None, None), "1 2": (None, None)}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    got = df.select("t", number_from_text(F.col("t"), "double"), number_from_text(F.col("t"), "bigint")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == cases


def test_a_long_string_in_json_of_several_lines_becomes_one_line(spark):
    text = "a \\\" b" * 400_000
    df = spark.createDataFrame([('{\n "k": "%s"\n}\n' % text,)], "t string")
    assert df.select(single_line_payload(F.col("t"))).first()[0] == '{"k":"%s"}' % text


@pytest.mark.parametrize("text, line", [
    ('{"a": 1}\nhello big world', None), ('{"a": 1}\n{"b": 2}', None), ('{"a":\n tru}', None), ("],[\n 1", None),
    ('[1,\n 2]\n', "[1,2]"), ('{"a": 1,\n"a": "x  y"}', '{"a":1,"a":"x  y"}'), ("\nnull", "null")])
def test_only_json_loses_its_white_space(spark, text, line):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(single_line_payload(F.col("t"))).first()[0] == (line or text)


@pytest.mark.parametrize("payload", ['{"TICKER_SYMBOL": "AB"}', "no quote"])
def test_deliveries_without_errors_or_without_symbols_read_back(spark, scratch, payload):
    records = extract_partition_keys(envelopes(spark, [(1, 0, 0, payload)]))
    delivery.land_by_symbol(records, scratch)
    back = delivery.read_symbol_delivery(spark, scratch).collect()
    assert [(r.date, r.time, r.payload) for r in back] == [("2024-03-04", "1500", payload)]


def test_shards_next_to_range_borders(spark):
    keys = ["K4223180", *[f"k{i}" for i in range(3000)]]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for n in (2, 3, 7, 1000):
        got = {r[0]: r[1] for r in df.select("k", md5_shard(F.col("k"), n)).collect()}
        assert got == {k: int(hashlib.md5(k.encode()).hexdigest(), 16) * n >> 128 for k in keys}


def test_each_delivery_object_is_a_file(spark, scratch):
    rows = [(i, 0, i, trade(tid=i)) for i in range(10)]
    keyed = envelopes(spark, rows).withColumns({"symbol": F.lit("S"), "error": F.lit(None).cast("string")})
    delivery.land_by_symbol(keyed, scratch, max_bytes=1, mode="append")
    back = spark.read.text(f"{scratch}/data")
    assert back.count() == 10 and back.select(F.input_file_name()).distinct().count() == 10
