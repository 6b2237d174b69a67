"""Quote payloads: delivery partition keys and prices.

Quotes are JSON objects with upper-case keys ``TICKER_SYMBOL``, ``SECTOR``,
``CHANGE`` and ``PRICE``; keys are case-sensitive and payloads may be
pretty-printed over several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json import is_json_object, json_document, variant_kind, variant_text
from tidepool.functions.text import utf8_or_null
from tidepool.operators.records import keep_valid
from tidepool.schemas import QUOTE_FIELDS


def parse_quotes(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``_quote`` (variant fields), ``_obj`` and the kinds of the symbol and price."""
    parsed = df.select(F.col("*"), json_document(utf8_or_null(F.col(data)), QUOTE_FIELDS).alias("_quote"))
    return parsed.select(
        F.col("*"),
        is_json_object(F.col("_quote")).alias("_obj"),
        variant_kind(F.col("_quote.TICKER_SYMBOL")).alias("_sym_kind"),
        variant_kind(F.col("_quote.PRICE")).alias("_price_kind"),
    )


def extract_partition_keys(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``symbol`` from each payload's ``TICKER_SYMBOL`` and ``error`` where it cannot be taken.

    The symbol is the field's text exactly as written (a number as its decimal
    text); it cannot be taken when the payload is not a UTF-8 JSON object or the
    key is missing or JSON null.
    """
    p = parse_quotes(df, data)
    error = (
        F.when(~F.col("_obj"), F.lit("payload is not a JSON object"))
        .when(F.col("_sym_kind") == "missing", F.lit("TICKER_SYMBOL is missing"))
        .when(F.col("_sym_kind") == "null", F.lit("TICKER_SYMBOL is null"))
    )
    return p.select(
        *df.columns,
        F.when(error.isNull(), variant_text(F.col("_quote.TICKER_SYMBOL"))).alias("symbol"),
        error.alias("error"),
    )


def quote_prices(df: DataFrame, data: str = "data") -> DataFrame:
    """Records with a string ``TICKER_SYMBOL`` and a numeric ``PRICE``: adds symbol and price."""
    p = parse_quotes(df, data)
    counted = F.col("_obj") & (F.col("_sym_kind") == "string") & (F.col("_price_kind") == "number")
    return keep_valid(p.withColumn("_counted", counted), "quote-prices", "_counted").select(
        *df.columns,
        variant_text(F.col("_quote.TICKER_SYMBOL")).alias("symbol"),
        F.try_variant_get(F.col("_quote.PRICE"), "$", "double").alias("price"),
    )


def typed_quotes(df: DataFrame, data: str = "data") -> DataFrame:
    """Quote fields under the quote schema: a field of another JSON type is NULL."""
    p = df.select(F.col("*"), json_document(utf8_or_null(F.col(data)), QUOTE_FIELDS).alias("_quote"))

    def number(f: str):
        return F.when(variant_kind(F.col(f"_quote.{f}")) == "number", F.try_variant_get(F.col(f"_quote.{f}"), "$", "double"))

    def string(f: str):
        return F.when(variant_kind(F.col(f"_quote.{f}")) == "string", variant_text(F.col(f"_quote.{f}")))

    return p.select(
        *df.columns,
        number("CHANGE").alias("CHANGE"), number("PRICE").alias("PRICE"),
        string("TICKER_SYMBOL").alias("TICKER_SYMBOL"), string("SECTOR").alias("SECTOR"),
    )
