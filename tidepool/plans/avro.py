"""The Avro twin of the sliding-minimum job: quotes as Avro in, price records as Avro out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import quotes, windows
from tidepool.operators.records import one_per_seq
from tidepool.plans.quotes import QUOTE_SLIDING_MIN_SQL, conform_prices, quote_records
from tidepool.runtime import job_dir
from tidepool.sources.avro import read_avro, write_avro


def _nullable(name: str, avro_type: str) -> dict:
    return {"name": name, "type": ["null", avro_type], "default": None}


# Quote record as stored: the quote fields, its sequence number and arrival time.
QUOTE_AVRO = {
    "type": "record", "name": "StockQuote", "namespace": "tidepool.quotes",
    "fields": [
        {"name": "seq", "type": "long"},
        _nullable("CHANGE", "double"), _nullable("PRICE", "double"),
        _nullable("TICKER_SYMBOL", "string"), _nullable("SECTOR", "string"),
        {"name": "arrival_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    ],
}

# Price record: symbol and price text, both required; the window start rides along with a default.
PRICE_AVRO = {
    "type": "record", "name": "Price", "namespace": "tidepool.prices",
    "fields": [
        {"name": "symbol", "type": "string"},
        {"name": "price", "type": "string"},
        {"name": "window_start", "type": {"type": "long", "logicalType": "timestamp-micros"}, "default": 0},
    ],
}


def stage_quotes_as_avro(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the countable quote records (string symbol, numeric price) as an Avro dataset."""
    counted = quotes.quote_prices(quote_records(spark, data_dir)).select("seq", "arrival_ts", "data")
    typed = quotes.typed_quotes(one_per_seq(counted))
    write_avro(typed.select("seq", "CHANGE", "PRICE", "TICKER_SYMBOL", "SECTOR", "arrival_ts"), path, QUOTE_AVRO)


def read_avro_quotes(spark: SparkSession, data_dir: str, reader: dict | None = None) -> DataFrame:
    """Quote records stored as Avro, read back under ``reader`` (default: the stored schema)."""
    path = f"{job_dir(spark, 'avro-quotes')}/quotes"
    stage_quotes_as_avro(spark, data_dir, path)
    schema = reader or {**QUOTE_AVRO, "fields": [f for f in QUOTE_AVRO["fields"] if f["name"] != "arrival_ts"]}
    return read_avro(spark, path, schema)


def sliding_min_quotes_avro(
    spark: SparkSession, data_dir: str, reader: dict | None = None,
    size: str = "10 seconds", slide: str = "5 seconds",
) -> DataFrame:
    """Read quotes from Avro, take each symbol's sliding minimum and write price records as Avro.

    Windows whose symbol cannot fill the required ``symbol`` field are set
    aside under ``rejected/`` and counted there. Returns the written price
    records read back: symbol, window_start, price.
    """
    root = job_dir(spark, "avro-sliding-min")
    stage_quotes_as_avro(spark, data_dir, f"{root}/quotes")
    stored = read_avro(spark, f"{root}/quotes", reader or QUOTE_AVRO)
    mins = windows.sliding_min(stored, "TICKER_SYMBOL", "PRICE", "arrival_ts", size, slide, key_alias="symbol")
    conformed = conform_prices(mins, "symbol", "min_price")
    conformed.persist()
    try:
        write_avro(conformed.where(F.col("error").isNull()).select("symbol", "price", "window_start"),
                   f"{root}/prices", PRICE_AVRO)
        conformed.where(F.col("error").isNotNull()).write.mode("errorifexists").parquet(f"{root}/rejected")
    finally:
        conformed.unpersist()
    return read_avro(spark, f"{root}/prices", PRICE_AVRO).select("symbol", "window_start", "price")


# Expected-result SQL (DuckDB, tables as views): the stored quote records and the written price records.
AVRO_QUOTES_SQL = """
WITH texts AS (
  SELECT DISTINCT seq, TRY(decode(data)) AS t FROM quote_records
)
SELECT seq,
       CASE WHEN json_type(t, '$.CHANGE') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(t, '$.CHANGE') AS DOUBLE) END AS CHANGE,
       CAST(json_extract(t, '$.PRICE') AS DOUBLE) AS PRICE,
       json_extract_string(t, '$.TICKER_SYMBOL') AS TICKER_SYMBOL,
       CASE WHEN json_type(t, '$.SECTOR') = 'VARCHAR' THEN json_extract_string(t, '$.SECTOR') END AS SECTOR
FROM texts
WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
  AND json_type(t, '$.TICKER_SYMBOL') = 'VARCHAR'
  AND json_type(t, '$.PRICE') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
"""

AVRO_PRICE_RECORDS_SQL = f"""
SELECT symbol, window_start, price_text AS price FROM ({QUOTE_SLIDING_MIN_SQL}) AS windows
"""
