"""Plain-Python models of the record rules, used as brute-force checks in tests."""

from __future__ import annotations

import decimal
import json
import re

TRADE_FIELDS = ["tickerSymbol", "tradeType", "price", "quantity", "id"]
_NUMERIC_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _strict_json(text: str):
    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constants)


def parse_object(data: bytes):
    """The JSON object in ``data``, or None when it is not UTF-8 JSON holding an object."""
    try:
        text = data.decode("utf-8")
        obj = _strict_json(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _number(value, integral: bool):
    """(ok, value) for a lenient numeric field."""
    if value is None:
        return True, 0 if integral else 0.0
    if isinstance(value, bool):
        return False, None
    if isinstance(value, (int, float)):
        return True, (int(decimal.Decimal(repr(value)) if isinstance(value, float) else value) if integral else float(value))
    if isinstance(value, str) and _NUMERIC_TEXT.match(value):
        d = decimal.Decimal(value.strip())
        return True, (int(d) if integral else float(value))
    return False, None


def decode_trade(data: bytes, strict: bool = False):
    """Decoded trade tuple or None when rejected."""
    obj = parse_object(data)
    if obj is None:
        return None
    if strict and any(k not in TRADE_FIELDS for k in obj):
        return None
    ticker, side = obj.get("tickerSymbol"), obj.get("tradeType")
    if not isinstance(ticker, str) or side not in ("BUY", "SELL") or not isinstance(side, str):
        return None
    ok_p, price = _number(obj.get("price"), False)
    ok_q, qty = _number(obj.get("quantity"), True)
    ok_i, tid = _number(obj.get("id"), True)
    if not (ok_p and ok_q and ok_i):
        return None
    return ticker, side, price, qty, tid


def shortest(x: float) -> str:
    return repr(float(x))


def trade_json(t) -> str:
    ticker, side, price, qty, tid = t
    return ("{" + '"tickerSymbol":' + json.dumps(ticker, ensure_ascii=False) + ',"tradeType":' + json.dumps(side)
            + ',"price":' + shortest(price) + ',"quantity":' + str(qty) + ',"id":' + str(tid) + "}")


def validate(doc, schema, path="$"):
    """Failing paths of ``doc`` under a JSON Schema using type, properties, items and required."""
    kinds = {
        "object": lambda v: isinstance(v, dict), "array": lambda v: isinstance(v, list),
        "string": lambda v: isinstance(v, str), "boolean": lambda v: isinstance(v, bool),
        "null": lambda v: v is None,
        "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
        "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and float(v).is_integer(),
    }
    t = schema.get("type")
    if t is not None:
        types = t if isinstance(t, list) else [t]
        if not any(kinds[x](doc) for x in types):
            return {path}
    out = set()
    if isinstance(doc, dict):
        for k, sub in (schema.get("properties") or {}).items():
            if k in doc:
                out |= validate(doc[k], sub, f"{path}.{k}")
        for k in schema.get("required") or []:
            if k not in doc:
                out.add(f"{path}.{k}")
    if isinstance(doc, list) and isinstance(schema.get("items"), dict):
        for i, e in enumerate(doc):
            out |= validate(e, schema["items"], f"{path}[{i}]")
    return out


def parse_body(body):
    """A request body as a Python value, or a marker when it is null, empty, not JSON or repeats a key."""
    if body is None or body == "":
        return _INVALID

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(items)
    try:
        return json.loads(body, object_pairs_hook=pairs, parse_constant=lambda n: (_ for _ in ()).throw(ValueError(n)))
    except ValueError:
        return _INVALID


_INVALID = object()


def is_invalid(value) -> bool:
    return value is _INVALID
