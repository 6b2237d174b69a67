import pytest

from tidepool.plans import avro
from tidepool.sources.avro import read_avro, write_avro


def _quotes(spark, path):
    df = spark.createDataFrame([(1, 0.5, 10.0, "A", "X"), (2, None, 3.0, "B", None)],
                               "seq long, CHANGE double, PRICE double, TICKER_SYMBOL string, SECTOR string")
    schema = {**avro.QUOTE_AVRO, "fields": [f for f in avro.QUOTE_AVRO["fields"] if f["name"] != "arrival_ts"]}
    write_avro(df, path, schema)


def test_reader_schema_defaults_and_promotion(spark, scratch):
    _quotes(spark, f"{scratch}/q")
    reader = {"type": "record", "name": "StockQuote", "namespace": "tidepool.quotes", "fields": [
        {"name": "seq", "type": "double"},
        {"name": "PRICE", "type": ["null", "double"], "default": None},
        {"name": "EXCHANGE", "type": "string", "default": "NYSE"}]}
    rows = sorted(read_avro(spark, f"{scratch}/q", reader).collect())
    assert [(r.seq, r.PRICE, r.EXCHANGE) for r in rows] == [(1.0, 10.0, "NYSE"), (2.0, 3.0, "NYSE")]


def test_unresolvable_reader_is_refused_before_reading(spark, scratch):
    _quotes(spark, f"{scratch}/q")
    missing = {"type": "record", "name": "StockQuote", "fields": [{"name": "VOLUME", "type": "long"}]}
    with pytest.raises(ValueError, match="VOLUME"):
        read_avro(spark, f"{scratch}/q", missing)
    narrowing = {"type": "record", "name": "StockQuote", "fields": [{"name": "PRICE", "type": "int"}]}
    with pytest.raises(ValueError, match="PRICE"):
        read_avro(spark, f"{scratch}/q", narrowing)


def test_avro_job_round_trips_prices(spark, tiny):
    from tidepool.plans import quotes
    got = avro.sliding_min_quotes_avro(spark, tiny)
    want = quotes.sliding_min_quotes(spark, tiny).selectExpr("symbol", "window_start", "price_text AS price")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
