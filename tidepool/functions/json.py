"""Decode JSON object text into named fields without losing the JSON type.

Payloads are parsed once with ``from_json`` into a struct whose fields are
``VARIANT``: the value keeps its JSON type (string, number, null, ...), a
repeated key keeps its last value, and a missing key is SQL NULL while a JSON
``null`` is a variant null. Text that is not a single JSON object lands in the
``_corrupt_record`` field instead, so one parse answers both "is this an
object?" and "what does each field hold?".
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CORRUPT = "_corrupt_record"
_MARK = "_end_of_text"
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def json_fields(text: str, names: list[str]) -> str:
    """SQL that parses the column ``text`` as a JSON object into a struct of variant fields ``names``.

    The struct also carries ``_corrupt_record`` (the raw text when it is not a
    JSON object). Empty or blank text gives a NULL struct. It is SQL text so
    that views can hold it.
    """
    ddl = ", ".join(f"`{n}` VARIANT" for n in names) + f", `{_CORRUPT}` STRING"
    options = ", ".join(f"'{k}', '{v}'" for k, v in _STRICT_JSON.items())
    return f"from_json({text}, '{ddl}', map({options}))"


def json_document(text: Column, names: list[str]) -> Column:
    """A struct of variant fields ``names``, NULL unless ``text`` is one JSON object and nothing else.

    The parser stops after the first value. The text is therefore read as the
    first element of an array that ends with a mark of its own: text after the
    object, or a second object, keeps the mark from being the second element.
    """
    array = "array<struct<" + ", ".join(f"`{n}`: VARIANT" for n in [*names, _MARK]) + ">>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":0}}]')), array, _STRICT_JSON)
    alone = F.transform(F.array(parsed), lambda a: F.when((F.size(a) == 2) & F.get(a, F.lit(1))[_MARK].isNotNull(), F.get(a, F.lit(0))))
    return F.get(alone, F.lit(0))


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value of any kind and nothing else, repeated keys allowed.

    Read as the first element of an array with a mark after it, as in :func:`json_document`.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')), "array<string>", _STRICT_JSON)
    alone = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)) == _MARK)
    return F.coalesce(alone & (F.get(parsed, F.lit(0)).isNotNull() | text.rlike(r"^\s*null\s*$")), F.lit(False))


def objects_in_line(line: str | None) -> list[tuple[str, bool]]:
    """The complete JSON objects that ``line`` starts with, then the text left over, if any.

    Each part comes with True for an object and False for the text left over,
    which is kept as it stands. White space alone is no such text.
    """
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    # Numbers stay text, since only the end of each object matters.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=refuse)
    parts, at, line = [], 0, line or ""
    while True:
        start = len(line) - len(line[at:].lstrip(" \t\r\n"))
        if start == len(line):
            return parts
        try:
            end = decoder.raw_decode(line, start)[1] if line[start] == "{" else start
        except (ValueError, RecursionError):
            end = start
        if end == start:
            return [*parts, (line[at:], False)] if line[at:].strip() else parts
        parts.append((line[start:end], True))
        at = end


def is_json_object(parsed: Column) -> Column:
    """True when a :func:`json_document` came from a JSON object (never NULL)."""
    return parsed.isNotNull()


def top_level_keys(text: Column) -> Column:
    """All keys of the outermost object, repeated keys included, or NULL."""
    return F.json_object_keys(text)


def variant_schema(v: Column) -> Column:
    """``schema_of_variant`` of a field; compute it once in its own projection."""
    return F.schema_of_variant(v)


def kind_of(v: Column, schema: Column) -> Column:
    """JSON type from a field and its :func:`variant_schema`:
    missing, null, string, number, boolean, object, array or other."""
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("DECIMAL") | schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
              F.lit("number"))
        .otherwise(F.lit("other"))
    )


def variant_kind(v: Column) -> Column:
    """JSON type of a variant field (see :func:`kind_of`) in one expression."""
    return kind_of(v, variant_schema(v))


def with_kinds(df: DataFrame, struct_col: str, names: list[str], prefix: str = "_kind_") -> DataFrame:
    """Add ``<prefix><name>``: the JSON type of each field of a parsed struct.

    The schema of each value is computed once in one projection and classified
    in the next, so no expression is evaluated twice per row.
    """
    sch = df.select(F.col("*"), *[variant_schema(F.col(struct_col)[n]).alias(f"_sch_{n}") for n in names])
    return sch.select(
        *df.columns,
        *[kind_of(F.col(struct_col)[n], F.col(f"_sch_{n}")).alias(f"{prefix}{n}") for n in names],
    )


def variant_text(v: Column) -> Column:
    """The value as text: a string as is, a number as its decimal text."""
    return F.try_variant_get(v, "$", "string")


def number_from_text(text: Column, to: str) -> Column:
    """The number that ``text`` spells in decimal digits, as type ``to``; else NULL.

    An optional sign, fraction and exponent are read. Whole types drop the
    fraction toward zero. Other spellings that a cast would take, such as
    ``NaN`` or a type suffix, are no numbers.
    """
    trimmed = F.trim(text)
    spelled = trimmed.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$")
    if to == "double":
        return F.when(spelled, trimmed.try_cast("double"))
    whole = F.regexp_extract(trimmed, "^[+-]?[0-9]*", 0)
    return (F.when(spelled & trimmed.rlike("[eE]"), trimmed.try_cast("decimal(38,18)").try_cast(to))
            .when(spelled & whole.rlike("[0-9]"), whole.try_cast(to)).when(spelled, F.lit(0).cast(to)))
