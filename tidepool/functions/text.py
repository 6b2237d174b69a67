"""UTF-8 handling and the exact text forms that jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.json import is_one_json_value

# JSON insignificant whitespace, and a token that is either a JSON string or such whitespace. The string
# part never gives back what it matched, so long strings need no stack.
_JSON_WS_OR_STRING = r'("(?:[^"\\]|\\.)*+")|[ \t\r\n]+'


def utf8_or_null(data: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else NULL."""
    return F.try_validate_utf8(data.cast("string"))


def utf8_repaired(data: Column) -> Column:
    """Bytes as text with each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def two_decimals(x: Column) -> Column:
    """A number with two decimals rounded half up (``12.5`` -> ``12.50``); NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def double_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double (``0`` -> ``0.0``).

    Spark prints doubles of 1e7 and above (and below 1e-3) in E-notation; those
    are rewritten as plain decimals up to 1e16, the range where a plain decimal
    is also the shortest form.
    """
    plain = F.regexp_replace(
        x.cast("string").cast("decimal(38,18)").cast("string"), r"0+$", ""
    )
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    ax = F.abs(x)
    use_plain = ((ax >= F.lit(1e7)) & (ax < F.lit(1e16))) | ((ax > 0) & (ax < F.lit(1e-3)) & (ax >= F.lit(1e-4)))
    return F.when(x.isNull(), F.lit(None)).when(use_plain, plain).otherwise(x.cast("string"))


def json_string(s: Column) -> Column:
    """A JSON string literal for ``s`` (quoted, escaped), or ``null``."""
    wrapped = F.to_json(F.array(s))
    return F.when(s.isNull(), F.lit("null")).otherwise(
        wrapped.substr(F.lit(2), F.length(wrapped) - 2)
    )


def json_number(x: Column, integral: bool) -> Column:
    """A JSON number literal for ``x`` or ``null``; doubles use :func:`double_text`."""
    text = x.cast("string") if integral else double_text(x)
    return F.coalesce(text, F.lit("null"))


def compact_json_text(fields: list[tuple[str, Column, str]]) -> Column:
    """Compact JSON object text with keys in the given order.

    ``fields`` holds ``(key, column, kind)`` with kind ``string``, ``double`` or
    ``integer``; NULL values are written as ``null``.
    """
    parts: list[Column] = []
    for i, (key, col, kind) in enumerate(fields):
        parts.append(F.lit(("{" if i == 0 else ",") + '"' + key + '":'))
        if kind == "string":
            parts.append(json_string(col))
        else:
            parts.append(json_number(col, integral=(kind == "integer")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def single_line_payload(text: Column) -> Column:
    """One line for a payload: trailing line breaks dropped, multi-line JSON compacted.

    A payload that still spans several lines and is JSON loses the whitespace
    outside its strings; everything else is kept byte for byte.
    """
    trimmed = F.regexp_replace(text, r"[\r\n]+$", "")
    compacted = F.regexp_replace(trimmed, _JSON_WS_OR_STRING, "$1")
    return F.when(trimmed.rlike(r"[\r\n]") & is_one_json_value(trimmed), compacted).otherwise(trimmed)
