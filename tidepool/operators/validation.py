"""Validate JSON documents against JSON Schema models (type, properties, items, required).

A model is a small rule, not data: the rules table is read on the driver and
each schema is compiled into one Spark expression over the parsed document
(a VARIANT). The expression returns the sorted, distinct JSONPath-like paths
of failing values, so validating billions of documents is a single
projection with no join, shuffle or Python.

Paths: ``$`` is the root, ``$.key`` an object member and ``$[i]`` an array
element (0-based), nested alike. A missing required key reports its own path;
inside a value of the wrong type nothing more is checked.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json import variant_kind

_MARK = "end of text"
_SCALAR_TYPES = {"string", "boolean", "null", "object", "array"}


def _type_ok(node: Column, kind: Column, expected: str) -> Column:
    if expected in _SCALAR_TYPES:
        return kind == expected
    if expected == "number":
        return kind == "number"
    if expected == "integer":
        value = F.try_variant_get(node, "$", "decimal(38,9)")
        as_double = F.try_variant_get(node, "$", "double")
        whole = F.coalesce(value == F.floor(value), as_double == F.floor(as_double))
        return (kind == "number") & F.coalesce(whole, F.lit(False))
    raise ValueError(f"unsupported JSON Schema type {expected!r}")


def _member(node: Column, key: str) -> Column:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(node, f"$['{escaped}']", "variant")


def compile_schema(schema: dict, node: Column, path: Column) -> Column:
    """Expression giving the array of failing paths of ``node`` (a variant) under ``schema``."""
    kind = variant_kind(node)
    checks: list[Column] = []
    props = schema.get("properties") or {}
    for key, sub in props.items():
        child = _member(node, key)
        child_path = F.concat(path, F.lit("." + key))
        nested = compile_schema(sub, child, child_path)
        checks.append(F.when((kind == "object") & child.isNotNull(), nested).otherwise(F.array().cast("array<string>")))
    for key in schema.get("required") or []:
        child = _member(node, key)
        checks.append(F.when((kind == "object") & child.isNull(), F.array(F.concat(path, F.lit("." + key))))
                      .otherwise(F.array().cast("array<string>")))
    items = schema.get("items")
    if isinstance(items, dict):
        elements = F.try_variant_get(node, "$", "array<variant>")
        per_element = F.transform(
            elements,
            lambda e, i: compile_schema(items, e, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))),
        )
        checks.append(F.when(kind == "array", F.flatten(per_element)).otherwise(F.array().cast("array<string>")))
    inner = F.flatten(F.array(*checks)) if checks else F.array().cast("array<string>")
    expected = schema.get("type")
    if expected is None:
        return inner
    types = expected if isinstance(expected, list) else [expected]
    ok = F.lit(False)
    for t in types:
        ok = ok | _type_ok(node, kind, t)
    return F.when(ok, inner).otherwise(F.array(path))


def model_rules(models: DataFrame, name: str = "model_name", schema: str = "schema_json") -> dict[str, dict]:
    """Read the (small) rules table: model name -> parsed JSON Schema."""
    rows = models.select(name, schema).collect()
    return {r[0]: json.loads(r[1]) for r in rows if r[0] is not None and r[1] is not None}


def validate_documents(docs: DataFrame, rules: dict[str, dict], model: str = "model_name", body: str = "body") -> DataFrame:
    """Add ``valid`` and ``violations`` for each document against the model it names.

    Both are NULL when the document names no known model. A body that is NULL,
    empty, not JSON or repeats a key gives ``[$]``.
    """
    # Read as the first of two elements: a body followed by anything else is not one document.
    read = docs.withColumn("_all", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{_MARK}"]'))))
    alone = (F.try_variant_get("_all", "$[1]", "string") == _MARK) & F.try_variant_get("_all", "$[2]", "variant").isNull()
    parsed = read.withColumn("_doc", F.when(alone, F.try_variant_get("_all", "$[0]", "variant"))).drop("_all")
    root = F.lit("$")
    per_model = F.lit(None).cast("array<string>")
    for name, schema in rules.items():
        checked = F.when(F.col("_doc").isNull(), F.array(root)).otherwise(compile_schema(schema, F.col("_doc"), root))
        per_model = F.when(F.col(model) == F.lit(name), F.sort_array(F.array_distinct(checked))).otherwise(per_model)
    out = parsed.withColumn("violations", per_model).drop("_doc")
    return out.withColumn("valid", F.when(F.col("violations").isNotNull(), F.size("violations") == 0))
