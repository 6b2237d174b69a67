"""Decode trade payloads and describe trades.

Trades arrive as UTF-8 JSON objects with the keys ``tickerSymbol``,
``tradeType``, ``price``, ``quantity`` and ``id``. Decoding is a single
projection: every row keeps its envelope columns and gains typed fields plus
``valid`` and ``error``, so rejected records are kept beside accepted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json import is_json_object, json_document, number_from_text, top_level_keys, variant_text, with_kinds
from tidepool.functions.text import compact_json_text, two_decimals, utf8_or_null
from tidepool.runtime import spread
from tidepool.schemas import TRADE_FIELDS, TRADE_SIDES

_P = "_trade"
_K = "_kind"


def _parse(df: DataFrame, data: str, with_keys: bool) -> DataFrame:
    """Parse once, then expose each field's kind and candidate value as columns.

    The steps are separate projections so that each expensive expression is
    evaluated once per row and referenced by name afterwards.
    """
    out = spread(df).select(F.col("*"), utf8_or_null(F.col(data)).alias("_text"))
    extra = [json_document(F.col("_text"), TRADE_FIELDS).alias(_P)]
    if with_keys:
        extra.append(top_level_keys(F.col("_text")).alias("_keys"))
    out = out.select(F.col("*"), *extra)
    out = with_kinds(out, _P, TRADE_FIELDS, _K + "_")

    def number(f: str, to: str) -> Column:
        k = _kind(f)
        return (F.when(k == "number", F.try_variant_get(v(f), "$", to))
                .when(k == "string", number_from_text(variant_text(v(f)), to)))

    values = [
        F.when(_kind("tickerSymbol") == "string", variant_text(v("tickerSymbol")))
        .otherwise(variant_text(v("tickerSymbol"))).alias("_v_tickerSymbol"),
        variant_text(v("tradeType")).alias("_v_tradeType"),
        number("price", "double").alias("_v_price"),
        number("quantity", "bigint").alias("_v_quantity"),
        number("id", "bigint").alias("_v_id"),
    ]
    return out.select(F.col("*"), is_json_object(F.col(_P)).alias("_obj"), *values)


def v(f: str) -> Column:
    """The variant value of trade field ``f`` in the parsed struct."""
    return F.col(_P)[f]


def _kind(f: str) -> Column:
    return F.col(f"{_K}_{f}")


def _value(f: str) -> Column:
    return F.col(f"_v_{f}")


def _lenient_number(f: str, default: Column) -> tuple[Column, Column]:
    """(value, ok) for a numeric field: missing/null default, number or numeric text parsed."""
    k = _kind(f)
    val = F.when(k.isin("missing", "null"), default).when(k.isin("number", "string"), _value(f))
    ok = k.isin("missing", "null") | (k.isin("number", "string") & _value(f).isNotNull())
    return val, ok


def decode_trades(df: DataFrame, strict: bool = False, data: str = "data", both: bool = False,
                  lost_ticker: str | None = None) -> DataFrame:
    """Decode trade payloads in ``data``; adds trade columns, ``valid`` and ``error``.

    Lenient rules: the payload must be valid UTF-8 holding a JSON object; keys are
    case-sensitive and a repeated key keeps its last value; ``tickerSymbol`` must
    be a JSON string (kept exactly) and ``tradeType`` exactly ``BUY`` or ``SELL``;
    ``price`` (double), ``quantity`` and ``id`` (bigint, fraction dropped toward
    zero) take a number or a numeric string, 0 when missing or null, and reject
    any other value. Unknown keys are ignored.

    With ``strict``, a key other than the five trade keys rejects the record.
    Rejected rows carry NULL trade fields and a non-NULL ``error``. With
    ``both``, the lenient decoding is returned plus ``strict_valid``, from the
    same single parse. ``lost_ticker`` names a column whose text, unless empty,
    stands in for a missing or null ticker.
    """
    p = _parse(df, data, with_keys=strict or both)
    price, price_ok = _lenient_number("price", F.lit(0.0))
    qty, qty_ok = _lenient_number("quantity", F.lit(0).cast("bigint"))
    tid, id_ok = _lenient_number("id", F.lit(0).cast("bigint"))
    ticker, ticker_ok = _value("tickerSymbol"), _kind("tickerSymbol") == "string"
    if lost_ticker:
        lost = _kind("tickerSymbol").isin("missing", "null") & (F.length(lost_ticker) > 0)
        ticker, ticker_ok = F.when(lost, F.col(lost_ticker)).otherwise(ticker), ticker_ok | F.coalesce(lost, F.lit(False))
    error = (
        F.when(F.col("_text").isNull(), F.lit("payload is not valid UTF-8"))
        .when(~F.col("_obj"), F.lit("payload is not a JSON object"))
        .when(~ticker_ok, F.lit("tickerSymbol missing or not a string"))
        .when((_kind("tradeType") != "string") | ~_value("tradeType").isin(*TRADE_SIDES),
              F.lit("tradeType is not BUY or SELL"))
        .when(~price_ok, F.lit("price is not a number"))
        .when(~qty_ok, F.lit("quantity is not a number"))
        .when(~id_ok, F.lit("id is not a number"))
    )
    checked = [error.alias("error")]
    if strict or both:
        unknown = F.size(F.array_except(F.col("_keys"), F.array(*[F.lit(f) for f in TRADE_FIELDS])))
        extra_key = F.col("_obj") & (unknown > 0)
        if both:
            checked.append((error.isNull() & ~extra_key).alias("strict_valid"))
        else:
            checked = [F.when(extra_key, F.lit("payload has a field beyond the trade fields"))
                       .otherwise(error).alias("error")]
    staged = p.select(
        *df.columns, *checked,
        ticker.alias("_t"), _value("tradeType").alias("_s"),
        price.alias("_p"), qty.alias("_q"), tid.alias("_i"),
    )
    valid = F.col("error").isNull()
    tail = ["strict_valid"] if both else []
    return staged.select(
        *df.columns,
        F.when(valid, F.col("_t")).alias("tickerSymbol"),
        F.when(valid, F.col("_s")).alias("tradeType"),
        F.when(valid, F.col("_p")).cast("double").alias("price"),
        F.when(valid, F.col("_q")).cast("bigint").alias("quantity"),
        F.when(valid, F.col("_i")).cast("bigint").alias("id"),
        valid.alias("valid"),
        "error",
        *tail,
    )


def extract_prices(df: DataFrame, data: str = "data") -> DataFrame:
    """Ticker and price the way the sliding-minimum job reads a trade payload.

    A record decodes when it is a UTF-8 JSON object holding both ``tickerSymbol``
    and ``price``. The ticker is the field's text (a number as its decimal text,
    JSON null as ``null``); the price is a number or numeric text as a double,
    with JSON null or other text giving 0.0, as a lenient JSON tree read does.
    Adds ``ticker``, ``price``, ``valid`` and ``error``.
    """
    p = _parse(df, data, with_keys=False)
    tk, pk = _kind("tickerSymbol"), _kind("price")
    ticker = (
        F.when(tk == "null", F.lit("null"))
        .when(tk.isin("object", "array"), F.lit(""))
        .otherwise(_value("tickerSymbol"))
    )
    price = (
        F.when(pk.isin("number", "string"), F.coalesce(_value("price"), F.lit(0.0)))
        .when(pk == "boolean", F.when(variant_text(v("price")) == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    error = (
        F.when(F.col("_text").isNull(), F.lit("payload is not valid UTF-8"))
        .when(~F.col("_obj"), F.lit("payload is not a JSON object"))
        .when(tk == "missing", F.lit("tickerSymbol is missing"))
        .when(pk == "missing", F.lit("price is missing"))
    )
    staged = p.select(*df.columns, error.alias("error"), ticker.alias("_t"), price.alias("_p"))
    valid = F.col("error").isNull()
    return staged.select(
        *df.columns,
        F.when(valid, F.col("_t")).alias("ticker"),
        F.when(valid, F.col("_p")).cast("double").alias("price"),
        valid.alias("valid"),
        "error",
    )


def trade_json(ticker: Column, side: Column, price: Column, quantity: Column, trade_id: Column) -> Column:
    """Compact trade JSON in field order, null written as null, price in shortest form."""
    return compact_json_text([
        ("tickerSymbol", ticker, "string"),
        ("tradeType", side, "string"),
        ("price", price, "double"),
        ("quantity", quantity, "integer"),
        ("id", trade_id, "integer"),
    ])


def describe_trades(df: DataFrame) -> DataFrame:
    """One description line per trade: ``ID 7: BUY 25 shares of VRKQ for $12.50``."""
    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    description = F.concat(
        F.lit("ID "), text(F.col("id")), F.lit(": "), text(F.col("tradeType")), F.lit(" "),
        text(F.col("quantity")), F.lit(" shares of "), text(F.col("tickerSymbol")),
        F.lit(" for $"), F.coalesce(two_decimals(F.col("price")), F.lit("null")),
    )
    return df.select("id", description.alias("description"))
